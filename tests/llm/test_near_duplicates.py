import random

import numpy as np
import pytest

from streamlens.llm import near_duplicates
from streamlens.llm.near_duplicates import (
    bands_of, drop_near_duplicates, group_near_duplicates, sketch, weights)
from streamlens.llm.text import shingles

SCHEMA = "doc_id long, text string, group_id string, lang string"


def word_shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def made_up_documents(seed=3):
    """Invented words: groups of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    docs = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(60, 200))]
        docs.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    return docs + ["", "", None, "!!!", "!!!", "one two", "one two", "one three", docs[0], docs[0].upper()]


@pytest.mark.parametrize("tile_chars", [near_duplicates.TILE_CHARS, 3_000])
def test_groups_equal_brute_force(spark, monkeypatch, tile_chars):
    monkeypatch.setattr(near_duplicates, "TILE_CHARS", tile_chars)
    texts = made_up_documents()
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [word_shingles(t or "") for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if texts[i] and (texts[i] == texts[j] or a & b and len(a & b) / len(a | b) >= 0.8):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    got = {r.doc_id: r.group_id for r in group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    kept = drop_near_duplicates(spark.createDataFrame(rows + rows[:3], SCHEMA))
    assert kept.columns == ["doc_id", "text", "group_id", "lang"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i in range(len(texts))})


def test_sketch_estimates_probability_jaccard():
    rng = random.Random(5)
    w = [f"w{rng.randrange(60)}" for _ in range(400)]
    a, b = " ".join(w[:300]), " ".join(w[60:] + w[:20] * 3)
    doc, element, count = shingles([a, b], 5)
    kept = sketch(doc, element, weights(count), 2, 20_000)
    x, y = doc == 0, doc == 1
    v, u = dict(zip(element[x], weights(count[x]))), dict(zip(element[y], weights(count[y])))
    exact = sum(1 / sum(max(v.get(j, 0) / v[i], u.get(j, 0) / u[i]) for j in v | u) for i in v.keys() & u)
    assert abs(np.mean(kept[0] == kept[1]) - exact) < 0.02


def test_empty_tables_and_wordless_texts(spark):
    assert bands_of([None, "", "?!"]) == [None, None, None]
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert drop_near_duplicates(spark.createDataFrame([(None, "a b", None, None), (1, None, None, None)], SCHEMA)).count() == 2
