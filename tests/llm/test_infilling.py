import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.llm import jobs
from streamlens.llm.infilling import Divided, Pieces, Shares, infill, piece_ends, restored
from streamlens.session import read_table


def wanted(doc_id, text):
    """Units, form, characters of prefix and middle, output."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_equal_plain_python(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = []
    for d in read_table(spark, tables, "documents").collect():
        *counts, output = wanted(d.doc_id, d.text)
        rows.append((d.doc_id, *counts, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, d.text or ""))))
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}
    assert sorted(map(repr, map(tuple, jobs.infilled_documents(spark, tables).collect()))) == sorted(map(repr, rows))


def test_odd_texts_come_back(spark):
    texts = [None, "", "a", " ", "é", "<", "<P", "<S><", "<<S>", "word", "a<b>c<P d", "x" * 50_000, "é\U0001f600漢 " * 5_000,
             "".join(chr(i) for i in range(1, 600)), ("the same passage " * 40 + "\n") * 300]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts * 6)] + [(None, "no id", "clash", 1), (None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    out = infill(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.back) for r in out) == Counter((i, t or "") for i, t, *_ in rows)
    assert Counter(tuple(r)[:-1] for r in out) == Counter((i, *wanted(i, t)) for i, t, *_ in rows)
    assert infill(docs.limit(0)).count() == 0


def test_all_suffix_first(spark):
    docs = spark.range(50).selectExpr("id doc_id", "concat('one two three ', id) text")
    assert {r.form for r in infill(docs, seed=7, shares=Shares(100, 100)).collect()} == {"spm"}
    assert {r.form for r in infill(docs, seed=7, shares=Shares(0, 100)).collect()} == {"plain"}


def test_pieces_follow_content():
    passage = "".join(f"line {i * i} of a passage that two texts share\n" for i in range(400)).encode()
    first, second = (b"one start " * 30 + passage, b"x" * 77 + passage)
    ends = [{len(t) - e for e in piece_ends(t)} for t in (first, second)]
    assert len(ends[0] & ends[1]) > 0.8 * len(ends[1])
    pieces = Pieces()
    Divided(first, pieces)
    before = len(pieces.known)
    Divided(second, pieces)
    assert len(pieces.known) - before <= 3
