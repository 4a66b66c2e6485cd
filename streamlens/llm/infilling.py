"""Fill-in-the-middle: a document's middle is moved behind its end, between marks.

Documents are cut between units, a run of letters or any other character.  A text
is divided where a rolling hash of its bytes says so; equal passages are thus
divided alike wherever they stand, and a piece is read once and then looked up by
its whole content.  The counts of the pieces tell which of them holds a cut, and
only that one is read again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.memory import tidy
from streamlens.llm.tables import texts_to_python
from streamlens.llm.text import mix, record_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Units of UTF-8 text; bytes that go on with a character start none.
UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xbf][\x80-\xbf]*")
#: A piece ends where this many bits of a hash of the last 32 bytes are zero: every 1,024 bytes on average.
PIECE_BITS = 10
#: Bytes of the longest piece that is remembered, and of all that a worker remembers.
LONGEST_KEPT, MEMORY = 1 << 14, 64 << 20
SLICE_BYTES = 4 << 20
GEAR = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Shares:
    """How many documents of 100 are transformed, and how many of those have the suffix first."""

    transformed: int = 90
    suffix_first: int = 20


def piece_ends(data: bytes) -> list[int]:
    """Where the pieces of a text end."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # each step doubles the bytes that a value covers
        h[step:] = h[step:] + (h[:-step] << np.uint64(step))
    ends = np.flatnonzero(h >> np.uint64(64 - PIECE_BITS) == 0) + 1
    return [*ends[ends < len(data)].tolist(), len(data)]


@dataclass
class Pieces:
    """What is known of the pieces that this worker has met."""

    known: dict[bytes, tuple[int, bool, bool]] = field(default_factory=dict)
    size: int = 0

    def summary(self, piece: bytes) -> tuple[int, bool, bool]:
        """The units that start in a piece taken by itself, and whether it starts and ends with a letter."""
        found = self.known.get(piece)
        if found is None:
            found = len(UNIT.findall(piece)), piece[:1].isalpha(), piece[-1:].isalpha()
            if len(piece) <= LONGEST_KEPT:
                if self.size > MEMORY:
                    self.known, self.size = {}, 0
                self.known[piece] = found
                self.size += len(piece) + 200
        return found


class Divided:
    """A text with the number of units before each of its pieces."""

    def __init__(self, data: bytes, pieces: Pieces):
        self.data, self.starts, self.before, self.joined = data, [0], [0], []
        letters = False
        for end in piece_ends(data) if data else []:
            n, first, last = pieces.summary(data[self.starts[-1]:end])
            self.joined.append(letters and first)  # then its first unit began in the piece before
            self.before.append(self.before[-1] + n - self.joined[-1])
            self.starts.append(end)
            letters = last
        self.units = self.before[-1]

    def place(self, units: int) -> int:
        """The byte at which the first ``units`` units end."""
        if units == self.units:
            return len(self.data)
        i = bisect_right(self.before, units) - 1
        for n, unit in enumerate(UNIT.finditer(self.data, self.starts[i]), self.before[i] - self.joined[i]):
            if n == units:
                return unit.start()
        raise AssertionError("a unit is missing")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and the id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def transform(text: str, doc_id: int | None, pieces: Pieces, seed: int, shares: Shares) -> tuple:
    """Units, form, characters of prefix and middle, and output of one text."""
    first, second, drawn, order = draws(doc_id, seed)
    whole = Divided(text.encode(), pieces)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or drawn % 100 >= shares.transformed:
        return whole.units, "plain", None, None, text
    a, b = (whole.place(n) for n in sorted((first % (whole.units + 1), second % (whole.units + 1))))
    prefix, middle, suffix = (part.decode() for part in (whole.data[:a], whole.data[a:b], whole.data[b:]))
    if order % 100 < shares.suffix_first:
        return whole.units, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return whole.units, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


_pieces = Pieces()


def infill(docs: DataFrame, seed: int = 1, shares: Shares = Shares()) -> DataFrame:
    """Each text of ``docs`` (``doc_id``, ``text``) in fill-in-the-middle form.

    Returns ``doc_id``, ``n`` (units), ``form`` (``psm``: prefix, suffix, middle;
    ``spm``: suffix first; ``plain``: as it was), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  Null texts are empty.  Texts
    that are empty or hold a mark stay plain.  Where a text is cut follows from
    the seed and the id, so rows with equal ids draw alike; a null id draws like
    an empty one.
    """
    texts_to_python(docs.sparkSession)
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kinds = [pa.string() if n in ("form", "output") else pa.int64() for n in names]

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in record_slices(batch, ["text"], SLICE_BYTES):
                rows = [(i, *transform(t or "", i, _pieces, seed, shares))
                        for i, t in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(transformed), SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    head, middle = (F.split_part(output, F.lit(MIDDLE), F.lit(i)) for i in (1, 2))

    def parts(second: str) -> tuple[Column, Column]:
        return tuple(F.split_part(F.substring(head, len(PREFIX) + 1, 2**31 - 1), F.lit(second), F.lit(i)) for i in (1, 2))

    (prefix, suffix), (late_suffix, late_prefix) = parts(SUFFIX), parts(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output))
