from collections import defaultdict

from tokenizers import Tokenizer

from streamlens.llm.packing import Limits, pack_examples
from streamlens.llm.tokens import vocabulary

SCHEMA = "doc_id long, text string, prompt string, start string"


def sequences(rows):
    """The pieces of each sequence in order, without gaps between them."""
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(p.length for p in out[r.sequence_id])
        out[r.sequence_id].append(r)
    return list(out.values())


def test_short_examples_need_no_padding(spark):
    docs = spark.range(0, 5000, 1, 2).selectExpr("id doc_id", "'a b' text")
    packed = sequences(pack_examples(docs, vocabulary(), 0).collect())
    used = [sum(p.length for p in s) for s in packed]
    assert sum(used) == 15_000 and all(n & (n - 1) == 0 for n in used)
    assert max(len(s) for s in packed) <= Limits().segments and len(packed) < 1.3 * 15_000 / 256


def test_all_limits_hold_and_every_id_is_placed_once(spark):
    rows = [(i, "word " * (i % 90), "ask " * (i * 7 % 50) if i % 3 else None, "clash") for i in range(700)]
    rows += [(None, None, None, None), (5, "", "", ""), (9000, "long " * 30_000, "prompt " * 3000, "x"), (1, "same", None, "x"), (1, "same", None, "x")]
    limits = Limits(tokens=256, segments=6, loss_tokens=100)
    packed = pack_examples(spark.createDataFrame(rows, SCHEMA), vocabulary(), 0, limits).collect()
    for s in sequences(packed):
        used = sum(p.length for p in s)
        assert used == 256 or used & (used - 1) == 0 and used < 256
        assert len(s) <= 6 and sum(p.loss_tokens for p in s) <= 100
    tokenizer = Tokenizer.from_file(vocabulary())

    def ids(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    placed = defaultdict(dict)
    for p in packed:
        if p.doc_id == 9000 or (p.doc_id or 0) > 10:
            placed[p.doc_id][p.start] = p
    for doc_id, text, prompt, _ in rows:
        if doc_id in placed:
            pieces = [placed[doc_id][k] for k in sorted(placed[doc_id])]
            own = b"".join(bytes(p.ids) for p in pieces)
            assert own == b"".join(i.to_bytes(4, "little") for i in [*ids(prompt), *ids(text), 0])
            assert sum(p.loss_tokens for p in pieces) == len(ids(text)) + 1
    assert sum(p.length for p in packed) == sum(len(ids(t)) + len(ids(p)) + 1 for _, t, p, _ in rows)


def test_empty_table(spark):
    assert pack_examples(spark.createDataFrame([], SCHEMA), vocabulary(), 0).count() == 0
