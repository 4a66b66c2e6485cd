import hashlib
import os
from collections import defaultdict

import pytest

from streamlens.llm import jobs
from streamlens.llm.repeated_lines import remove_shared_lines
from streamlens.session import read_table

WHITE = " \t\n\x0b\x0c\r"
CAPITALS = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, line string, key long"


def wanted(docs, least_chars=20, least_documents=3):
    """Lines left, lines before and lines dropped of each (id, text)."""
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[line.strip(WHITE).translate(CAPITALS)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(WHITE).translate(CAPITALS)
            if i is None or len(key) < least_chars or len(holders[key]) < least_documents or i == max(holders[key]):
                kept.append(line)
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_equal_plain_python(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = [(d.doc_id, d.text) for d in read_table(spark, tables, "documents").collect()]
    rows = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, gone in wanted(docs)]
    assert sum(r[2] for r in rows) > 0
    assert sorted(map(tuple, jobs.documents_without_shared_lines(spark, tables).collect())) == sorted(rows)


def test_odd_rows(spark):
    same = "Call us now on this number"
    docs = [
        (1, f"{same}\nown\n\n"), (2, f" {same.upper()}\r\n{same}\t"), (3, same), (4, f"x\n{same}\n{same}"),
        (5, "nineteen characters"), (6, "nineteen characters"), (7, "nineteen characters"),  # too short
        (8, "only two documents have it"), (9, "only two documents have it"),
        (10, "É stays as it is in this line"), (11, "é stays as it is in this line"), (12, "é stays as it is in this line"),
        (13, None), (14, ""), (None, same), (None, None), (15, "a row that is there three times"),
        (15, "a row that is there three times"), (15, "a row that is there three times"), (15, f"{same}\nanother text of that id"),
        (16, "\n".join([same] * 30_000)), (17, f"{'long ' * 50_000}\n{same}"),
    ]
    rows = remove_shared_lines(spark.createDataFrame([(*d, "clash", 1) for d in docs], SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, wanted(docs)))
    assert remove_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
