from streamlens.llm.mixing import cheapest_flow, mix_sources, mixed_documents, quotas

SCHEMA = "doc_id long, text string, source string, size string, n_chars long"


def test_quotas_share_what_full_sources_leave():
    assert quotas({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 150, 2) == {
        "a": 20, "b": 130 / 3, "c": 260 / 3}


def test_overlapping_sources_use_everything_once_before_repeating():
    flow = cheapest_flow({("a",): 10, ("a", "b"): 30, ("b",): 10}, {"a": 25, "b": 25}, 2)
    assert sum(flow.values()) == 50
    assert sum(w for (k, _), w in flow.items() if k == ("a", "b")) == 30
    assert sum(w for (_, s), w in flow.items() if s == "a") == 25


def test_mixed_documents_are_repeated_and_cut(spark):
    rows = [(1, "one two three", "a", None, 0), (2, "four\tfive  six seven", "b", None, 0), (3, None, None, None, 0),
            (4, "", "b", None, 0), (None, "eight nine", None, None, 0), (5, "same", "a", None, 0), (5, "same", "a", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mix_sources(docs).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in taken)
    mixed = mixed_documents(docs).collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - sum(r.taken for r in taken)) <= 1
    for r in mixed:
        assert r.n_chars == len(r.text) and any(r.doc_id == i and t and t.startswith(r.text) for i, t, *_ in rows)
    assert mixed_documents(docs.limit(0)).count() == 0
