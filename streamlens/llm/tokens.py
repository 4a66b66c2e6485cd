"""Token ids of many texts: each distinct word of a batch is encoded once, the rest is whole-array work."""

from __future__ import annotations

import os
import struct
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Kinds of bytes: white space, letters and digits, punctuation; 0 for all others.
SPACE, ALNUM, PUNCTUATION = 1, 2, 3
KIND = np.zeros(256, np.uint8)
KIND[[*range(9, 14), 32]] = SPACE
KIND[33:127] = PUNCTUATION
KIND[[i for i in range(128) if chr(i).isalnum()]] = ALNUM
#: Words remembered at most; those not met again for half as many new ones are forgotten.
MEMORY = 300_000


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a word starts at each byte of UTF-8 text, for byte-level vocabularies.

    Their split pattern always parts tokens where letters, digits or punctuation
    end at white space, where letters or digits end at punctuation, where
    punctuation other than an apostrophe ends at letters or digits, and after a
    lone line break or tab.  So a text's ids are those of its words, one after
    another.  Of other characters, those of two bytes from U+00C0 on are known to
    be no white space.
    """
    kind = KIND[data]
    before, here = kind[:-1], kind[1:]
    start = np.zeros(len(data), bool)
    start[1:] = (((before > SPACE) & (here == SPACE)) | ((before == ALNUM) & (here == PUNCTUATION))
                 | ((before == PUNCTUATION) & (here == ALNUM) & (data[:-1] != ord("'"))))
    start[2:] |= (here[1:] == SPACE) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    start[1:] |= start[:-1] & (before == SPACE) & (here > SPACE) & (data[:-1] != ord(" "))
    return start


class Encoder:
    """Encodes texts with a vocabulary file; each word once while it is remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # words are remembered here, so none comes twice
        self.by_word = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        self.control = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's end (from 0 on); null texts have none."""
        texts = pa.concat_arrays([pc.fill_null(texts, "")])
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        if not len(data):
            return np.array([], "<u4"), np.zeros(len(texts) + 1, np.int64)
        start = word_starts(data) if self.by_word else np.zeros(len(data), bool)
        for control in self.control:  # a text that spells out a control token stays whole
            for i in np.flatnonzero(pc.match_substring(texts, control)):
                start[ends[i]:ends[i + 1]] = False
        start[ends[:-1][ends[:-1] < len(data)]] = True
        at = np.append(np.flatnonzero(start), len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        own = self.ids_of(words.dictionary.to_pylist())
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        flat = np.frombuffer(b"".join(own), "<u4")
        code = words.indices.to_numpy()
        stops = np.concatenate(([0], np.cumsum(size[code])))
        ids = flat[np.repeat((np.cumsum(size) - size)[code] - stops[:-1], size[code]) + np.arange(stops[-1])]
        return ids, stops[np.searchsorted(at, ends)]

    def ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, as little-endian unsigned 32-bit integers."""
        if len(self.known) > MEMORY // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = [w for w in words if w not in known]
        known.update({w: older[w] for w in new if w in older})
        new = iter([w for w in new if w not in known])
        while part := list(islice(new, 4096)):
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            for w, ids in zip(part, [e.ids for e in found]):
                known[w] = struct.pack(f"<{len(ids)}I", *ids)
        return [known[w] for w in words]


def separate(ids: np.ndarray, stops: np.ndarray) -> list[bytes]:
    """Each text's ids on their own, as little-endian unsigned 32-bit integers."""
    data = ids.tobytes()
    return [data[4 * a:4 * b] for a, b in zip(stops.tolist(), stops[1:].tolist())]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this Python process for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
