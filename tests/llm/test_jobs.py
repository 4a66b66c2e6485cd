"""Whole-table results against plain Python over the same tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamlens.llm import jobs
from streamlens.llm.tokens import vocabulary
from streamlens.session import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_archive_describes_every_page(spark, tables):
    pages = read_table(spark, tables, "pages").collect()
    latest = {}
    for p in pages:
        latest[p.html or ""] = max(latest.get(p.html or "", -1), p.page_id)
    wanted = []
    for p in pages:
        raw, first = (p.html or "").encode(), latest[p.html or ""]
        wanted.append((p.page_id, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                       *(("response", -1) if first == p.page_id else ("revisit", first))))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.refers_to is None else r.refers_to)
           for r in jobs.archived_pages(spark, tables).collect()]
    assert sorted(got) == sorted(wanted)


def test_token_files_hold_all_ids_in_order(spark, tables, encode):
    docs = sorted(((d.doc_id, d.text or "") for d in read_table(spark, tables, "documents").collect()))
    wanted, start = [], 0
    for doc_id, text in docs:
        ids = [*encode(text), 2]
        wanted.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_file_index(spark, tables).collect())) == sorted(wanted)


def test_packed_pieces_cover_all_documents(spark, tables, encode):
    rows = jobs.packed_documents(spark, tables).collect()
    left = defaultdict(int)
    for d in read_table(spark, tables, "documents").collect():
        left[d.doc_id, len(encode(d.text)) + 1] += 1
    ids = {d.doc_id: [*encode(d.text), 0] for d in read_table(spark, tables, "documents").collect()}
    tokens, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        tokens[r.doc_id, r.doc_tokens] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        if len(ids[r.doc_id]) == r.doc_tokens and list(left).count((r.doc_id, r.doc_tokens)) == 1:
            assert checksum(ids[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
    assert tokens == {k: n * k[1] for k, n in left.items()}
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert 0 < end <= 1024
        padding += 0 if end & (end - 1) == 0 else 1024 - end
    assert padding <= 0.01 * sum(tokens.values())


def vectors(spark, tables, scale=None):
    """The distinct usable vectors by id."""
    out = {}
    for r in read_table(spark, tables, "embeddings").collect():
        v = r.embedding
        if v is not None and r.vec_id is not None and all(x is not None and np.isfinite(x) for x in v):
            x = np.array(v, float)
            out[r.vec_id] = np.floor(scale * x) if scale else x
    return out


def test_nearest_equal_brute_force(spark, tables):
    data = {i: v for i, v in vectors(spark, tables).items() if v.any()}
    wanted = []
    for q in (i for i in data if i % 100 == 0):
        best = sorted((float(np.sqrt(((v - data[q]) ** 2).sum())), i) for i, v in data.items() if i != q)[:10]
        wanted += [(q, n + 1, i, round(s, 9)) for n, (s, i) in enumerate(best)]
    got = [(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in jobs.nearest_embeddings(spark, tables).collect()]
    assert sorted(got) == sorted(wanted)


def test_best_products_equal_brute_force(spark, tables):
    data = vectors(spark, tables, 256)
    wanted = []
    for q in (i for i in data if i % 50 == 0):
        best = sorted((-int(v @ data[q]), i) for i, v in data.items() if i != q)[:5]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, jobs.best_embedding_products(spark, tables).collect())) == sorted(wanted)


def test_mix_meets_its_targets(spark, tables):
    docs = read_table(spark, tables, "documents").collect()
    words = re.compile(r"[^\x20\x09-\x0D]+")
    sizes = defaultdict(int)
    for d in docs:
        sizes[d.source] += len(words.findall(d.text or ""))
    source = {d.doc_id: d.source for d in docs}
    rows = jobs.source_mix(spark, tables).collect()
    assert len(rows) == len(docs)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.source_size == sizes[source[r.doc_id]]
    for s, x in target.items():
        assert x <= 2 * sizes[s] + 1e-6 and abs(taken[s] - x) <= 1
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    again = jobs.source_mix(spark, tables).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
