"""Packing of tokenized examples into training sequences by vector bin packing.

An example is a vector: its tokens, its segment and its loss-bearing tokens.  A
sequence has a limit for each.  The next example of a sequence is the one that
fits and whose vector has the largest dot product with the room left, so examples
that use what is plentiful come first.  When none fits, one is cut to fill the
rest.  Each task packs its own part of the input from a pool of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.memory import tidy
from streamlens.llm.tables import texts_to_python
from streamlens.llm.text import record_slices
from streamlens.llm.tokens import encoder, separate

SCHEMA = ("doc_id long, start long, length long, loss_tokens long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
POOL = 1024
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def bearing(piece: tuple, n: int) -> int:
    """How many of the first ``n`` tokens of a piece bear loss."""
    _, at, _, _, prompt = piece
    return max(0, at + n - max(at, prompt))


class Packer:
    """Places pieces of examples in sequences numbered from ``sequence`` on."""

    def __init__(self, limits: Limits, sequence: int = 0):
        self.limits, self.sequence = limits, sequence
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.need = np.zeros((POOL, 3))  # of the pieces waiting: tokens, segments, loss-bearing tokens
        self.pieces: list[tuple] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, prompt: int = 0) -> None:
        """An example: its ids, of which the first ``prompt`` bear no loss."""
        total, at, size = len(ids) // 4, 0, self.limits.tokens
        while total - at >= size and min(size, total - max(at, prompt)) <= self.limits.loss_tokens:
            self.place((doc_id, at, ids, total, prompt), size, 0)
            self.sequence += 1
            at += size
        if at < total:
            self.wait((doc_id, at, ids, total, prompt))
        while len(self.pieces) >= POOL:
            self.fill(size)

    def wait(self, piece: tuple) -> None:
        _, at, _, total, prompt = piece
        self.need[len(self.pieces)] = total - at, 1, total - max(at, prompt)
        self.pieces.append(piece)
        self.tokens += total - at

    def place(self, piece: tuple, n: int, offset: int) -> None:
        doc_id, at, ids, total, _ = piece
        self.rows.append((doc_id, at, n, bearing(piece, n), ids[4 * at:4 * (at + n)], total,
                          self.sequence, offset))

    def fill(self, size: int) -> None:
        """One sequence of at most ``size`` tokens from the pool.

        One that a limit other than that on tokens ends early stops at a power of
        two, which needs no padding; what it leaves waits on.
        """
        room, taken = self.most.copy(), []
        room[0] = size
        while self.pieces and room[0] and room[1]:
            need = self.need[:len(self.pieces)]
            fits = (need <= room).all(axis=1)
            if fits.any():
                i = int(np.argmax(np.where(fits, need @ (room / self.most**2), -1.0)))
                n = int(need[i, 0])
            else:
                some = np.minimum(room[0], need[:, 0] - need[:, 2] + room[2])
                i = int(np.argmax(np.minimum(some, need[:, 0])))
                n = int(some[i])
                if n <= 0:
                    break
            piece = self.pieces[i]
            taken.append((piece, n))
            room -= n, 1, bearing(piece, n)
            self.tokens -= int(need[i, 0])
            last = self.pieces.pop()
            if i < len(self.pieces):
                self.pieces[i], self.need[i] = last, self.need[len(self.pieces)]
        used, offset = size - int(room[0]), 0
        end = used if used == size else 1 << (used.bit_length() - 1)
        for piece, n in taken:
            n = min(n, end - offset)
            if n:
                self.place(piece, n, offset)
                offset += n
            if piece[1] + n < piece[3]:
                self.wait((piece[0], piece[1] + n, *piece[2:]))
        self.sequence += 1

    def finish(self) -> None:
        """Pack what waits; the last tokens go to sequences of powers of two, which need no padding."""
        while self.pieces:
            self.fill(min(self.limits.tokens, 1 << (self.tokens.bit_length() - 1)))


def pack_examples(examples: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Pack the texts of ``examples`` (``doc_id``, ``text`` and, if there, ``prompt``) into sequences.

    An example is the ids of its prompt, which bear no loss, those of its text and
    ``end_id``.  Null texts are empty.  Returns a row per piece: ``doc_id``,
    ``start`` (ids of its example before it), ``length``, ``loss_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence.  Equal rows are separate examples.
    """
    texts_to_python(examples.sparkSession)
    end = end_id.to_bytes(4, "little")
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 36)

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(names)
            packer.rows = []
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for part in record_slices(batch, ["text", "prompt"], SLICE_BYTES):
                before, own = (separate(*encoder(tokenizer).encode(part[c])) for c in ("prompt", "text"))
                for doc_id, p, t in zip(part["doc_id"].to_pylist(), before, own):
                    packer.add(doc_id, p + t + end, len(p) // 4)
                yield placed()
        packer.finish()
        yield placed()

    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string")
    return examples.select(F.col("doc_id").cast("long").alias("doc_id"), "text", prompt.alias("prompt")).mapInArrow(
        tidy(packed), SCHEMA)
