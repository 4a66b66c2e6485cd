"""Words of a text and hashes of any span of them, computed in whole arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = re.compile(r"\w+")
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
NEWLINE = 10
#: Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE = " \t\n\x0b\x0c\r"


def words_of(text: str | None) -> str:
    """The lower-case words of a text, one space between them."""
    return " ".join(WORD.findall(text.lower())) if text else ""


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``most`` bytes each, one row at least."""
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def record_slices(batch: pa.RecordBatch, columns: list[str], most: int) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch where its text columns have reached about ``most`` bytes, before they become strings."""
    sizes = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    for part in slices(sizes.tolist(), most):
        yield batch.slice(part.start, part.stop - part.start)


class SpanHasher:
    """Hashes of byte spans of one buffer of lines, each from two prefix sums.

    ``lines`` are joined by newlines.  ``starts``, ``ends`` and ``line`` give
    the place of every word and the number of its line.  Equal spans get equal
    hashes wherever they stand.
    """

    def __init__(self, lines: list[str]):
        data = np.frombuffer(("\n".join(lines) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
        stops = np.flatnonzero(data <= 32)
        starts = np.concatenate(([0], stops[:-1] + 1))
        breaks = data[stops] == NEWLINE
        line = np.cumsum(breaks) - breaks
        full = stops > starts
        self.starts, self.ends, self.line = starts[full], stops[full], line[full]
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers(BASE, len(data)), out=self.prefix[1:])
        self.back = self.powers(BASE_INVERSE, len(data))

    _tables: dict[int, np.ndarray] = {}

    @classmethod
    def powers(cls, base: int, n: int) -> np.ndarray:
        """The first ``n`` powers of ``base``, kept for the next buffer of that size."""
        table = cls._tables.get(base)
        if table is None or len(table) < n:
            table = np.full(n, base, np.uint64)
            table[0] = 1
            np.cumprod(table, out=table)
            if n <= 1 << 23:
                cls._tables[base] = table
        return table[:n]

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the spans from word ``first`` to word ``last``, inclusive."""
        a, b = self.starts[first], self.ends[last]
        return mix((self.prefix[b] - self.prefix[a]) * self.back[a] + (b - a).astype(np.uint64))


def shingles(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word shingles of each text: row number, 48-bit hash, count.

    A text of fewer than ``size`` words is one shingle; a text without words
    has none.  At most 65,536 texts at a time.
    """
    h = SpanHasher([words_of(t) for t in texts])
    n = np.bincount(h.line, minlength=len(texts))
    end = np.cumsum(n)[h.line] - 1
    i = np.arange(len(h.line))
    full = (i + size - 1 <= end) | (i == end - n[h.line] + 1)
    i, last = i[full], np.minimum(i + size - 1, end)[full]
    key = np.sort((h.line[full].astype(np.uint64) << np.uint64(48)) | (h.spans(i, last) >> np.uint64(16)))
    new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.array([], int)
    return ((key[new] >> np.uint64(48)).astype(np.int64), key[new] & np.uint64(2**48 - 1),
            np.diff(np.append(new, len(key))))
