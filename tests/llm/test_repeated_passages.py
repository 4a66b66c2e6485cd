import random

from streamlens.llm.repeated_passages import SENTENCE, remove_repeated_passages, strip_repeated_passages

SCHEMA = "doc_id long, text string, removed string, n_chars long"


def test_repeated_passages_go_from_all_but_the_first(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + ". "
    text = lambda n: "".join(sentence(rng.randint(1, 15)) for _ in range(n))
    passage, long_sentence = "".join(sentence(n) for n in (12, 3, 20, 1, 14, 2)), sentence(60)
    own = [text(20) for _ in range(8)]
    docs = [
        (1, own[0] + passage + own[1]), (2, own[2] + passage), (3, passage + own[3]), (4, own[4] + long_sentence + own[5]),
        (5, long_sentence + "And. Of. " + own[6]), (6, "And. Of. " + own[7]), (7, own[7]), (8, passage.upper() + passage),
        (9, None), (10, ""), (None, passage), (11, "?!\n\n"), (11, "?!\n\n"),
    ]
    wanted = [
        (1, docs[0][1]), (2, own[2]), (3, own[3]), (4, docs[3][1]), (5, "And. Of. " + own[6]), (6, docs[5][1]), (7, ""),
        (8, ""), (9, None), (10, ""), (None, passage), (11, "?!\n\n"), (11, "?!\n\n")]
    df = spark.createDataFrame([(i, t, None, 5) for i, t in docs], SCHEMA)
    got = [(r.doc_id, r.text) for r in remove_repeated_passages(df).collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)
    rows = strip_repeated_passages(df).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5, 6, 9, 10, 11, None}
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_sentences_make_up_the_text():
    for text in ("", "a", "a.b", "\n\n a?! b\n", "... \n. x"):
        assert "".join(SENTENCE.findall(text)) == text
