import hashlib

from pyspark.sql import functions as F

from streamlens.llm.chat import Template, chat_digests, format_chats, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
#: Made up: control strings, escaped ones, halves of them, blanks and odd roles.
ROWS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\s> [\\INST] <s>"),
    (2, 0, "user", None), (2, 1, "assistant", ""), (2, 2, "user", "[\n<"),
    (3, 0, "assistant", " [/INST"), (3, 1, "tool ]x/", "[TURN:a] [/TURN]\n[TURN"), (3, 2, None, "é\U0001f600 \\"),
    (None, None, "user", "alone"), (4, 0, "user", "same"), (4, 0, "user", "same"), (5, 0, "user", "x " * 200_000),
]


def test_formatted_chats_read_back(spark):
    turns = spark.createDataFrame([(*r, "clash") for r in ROWS], SCHEMA)
    chats = {r.conv_id: r for r in format_chats(turns).withColumn("back", read_turns(F.col("formatted"))).collect()}
    for conv_id in {r[0] for r in ROWS}:
        wanted = [(r[2] or "", r[3] or "") for r in ROWS if r[0] == conv_id]
        assert [tuple(t) for t in chats[conv_id].back] == wanted
        assert "".join(s.text for s in chats[conv_id].segments) == chats[conv_id].formatted
    assert {k: r.order for k, r in chats.items()} == {
        1: "complete", 2: "open", 3: "out of order", None: "open", 4: "out of order", 5: "open"}
    assert format_chats(turns.limit(0)).count() == 0


def test_digests(spark):
    rows = {r.conv_id: r for r in chat_digests(spark.createDataFrame([(*r, None) for r in ROWS], SCHEMA), Template()).collect()}
    for conv_id, r in rows.items():
        own = [x for x in ROWS if x[0] == conv_id]
        said = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        learned = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.n_turns == len(own)
