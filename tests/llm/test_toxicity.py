import random

from streamlens.llm.toxicity import Model, drop_toxic, fit, train


def made_up_texts(n, seed):
    """Invented words; toxic texts hold two invented insults, one of them a stem with varying ends."""
    rng = random.Random(seed)
    word = lambda k=5: "".join(rng.choice("abcdefgh") for _ in range(k))
    out = []
    for i in range(n):
        words = [word() for _ in range(60)]
        if i % 5 == 0:
            words[10], words[40] = "zorp", "quix" + word(3)
        out.append((" ".join(words) + ".", int(i % 5 == 0)))
    return out


def test_learned_insults_and_stems_carry_over():
    texts, toxic = zip(*made_up_texts(400, 1))
    model = fit(list(texts), list(toxic))
    assert "zorp" in model.insults and "quix*" in model.insults
    scorer = model.scorer()
    assert all((scorer.score(t) >= 0.7) == bool(y) for t, y in made_up_texts(200, 2))


def test_clauses_weigh_by_what_they_do():
    scorer = Model({"zorp": 1.0}).scorer()
    plain, aimed, denied, reported, clean = map(scorer.score, (
        "such a zorp", "you zorp", "he is not a zorp", "she said he is a zorp", "nothing here"))
    assert aimed > plain > denied > clean and plain > reported > clean
    assert scorer.score(None) == scorer.score("") == clean


def test_training_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (None, "words", None)], "doc_id long, text string, score string")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.insults == {} and drop_toxic(docs, model).count() == 3
    assert train(docs, spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")).insults == {}
