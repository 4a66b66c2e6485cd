"""Removal of passages that an earlier document already has.

Every run of consecutive sentences that just reaches a minimum of words is
hashed, once for each sentence it can start at and once for each it can end at;
so a repeated passage of twice that length is covered to its last sentence.  A
run's first place is that in the document with the smallest id, and there the
earliest.  Sentences that any other place of a run covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.memory import tidy
from streamlens.llm.tables import Workspace, texts_to_python
from streamlens.llm.text import SpanHasher, slices, words_of

#: Half the length from which a repeated passage is sure to be removed whole.
RUN_WORDS = 25
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+$")
SLICE_BYTES = 1 << 20


def runs(texts: list[str | None], least: int = RUN_WORDS) -> tuple[np.ndarray, ...]:
    """All runs of the texts: row number, first and last sentence, hash.

    A run has as few sentences as reach ``least`` words from its first sentence
    on, or from its last sentence back; one long sentence can be a run.
    """
    own = [SENTENCE.findall(t or "") for t in texts]
    row = np.repeat(np.arange(len(own)), [len(s) for s in own])
    number = np.concatenate([np.arange(len(s)) for s in own]) if own else np.array([], int)
    h = SpanHasher([words_of(s) for part in own for s in part])
    # The runs are made of sentences with words; the words before each are summed up.
    full, first_word, words = np.unique(h.line, return_index=True, return_counts=True)
    row, number = row[full], number[full]
    before = np.concatenate(([0], np.cumsum(words)))
    i = np.arange(len(full))
    ahead = np.searchsorted(before, before[:-1] + least) - 1
    back = np.searchsorted(before, before[1:] - least, side="right") - 1
    a, b = np.concatenate((i, back)), np.concatenate((ahead, i))
    ok = (a >= 0) & (b < len(full))
    a, b = a[ok], b[ok]
    ok = row[a] == row[b]
    a, b = np.unique(np.stack((a[ok], b[ok])), axis=1) if ok.any() else (a[:0], b[:0])
    # Sentences are parted by a newline and words by a blank: equal runs are cut alike.
    key = h.spans(first_word[a], first_word[b] + words[b] - 1) if len(a) else np.array([], np.uint64)
    return row[a], number[a], number[b], key.astype(np.int64)


def without(text: str, spans) -> str:
    """``text`` without the sentences of ``spans`` (first, last)."""
    sentences = SENTENCE.findall(text)
    for a, b in spans:
        sentences[a:b + 1] = [""] * (b + 1 - a)
    return "".join(sentences)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for x in batches:
        for part in slices([len(t or "") for t in x.text], SLICE_BYTES):
            own = x.iloc[part]
            row, first, last, key = runs(list(own.text))
            found = pd.DataFrame({"run": key, "doc_id": own.doc_id.to_numpy()[row], "row": row, "first": first, "last": last})
            found["again"] = found.duplicated(["run", "row"])
            yield found.drop(columns="row")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the sentence ranges ``a`` to ``b`` that repeat a passage, for documents with any.

    Rows with equal ids count as one document, of which none repeats the other;
    rows with a null id or text have no part.
    """
    texts_to_python(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    work = Workspace(docs.sparkSession, "repeated-passages")
    found = work.keep(
        docs.where("doc_id is not null and text is not null").mapInPandas(
            tidy(_listed), "run long, doc_id long, first int, last int, again boolean"), "runs")
    repeated = (found.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"),
                                         F.max("again").alias("twice"))
                .where("owner < latest or twice").select("run", "owner"))
    # Read back, the two sides meet in a join of their own, in which Spark splits a very common passage.
    repeated = work.keep(repeated, "repeated")
    return (found.join(repeated, "run").where("doc_id > owner or again").groupBy("doc_id")
            .agg(F.collect_set(F.struct(F.col("first").alias("a"), F.col("last").alias("b"))).alias("removed")))


def _text_without(text: str, removed: str) -> Column:
    """The column ``text`` without the sentence ranges of the column ``removed``."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or r is None else without(t, [(x["a"], x["b"]) for x in r])
                          for t, r in zip(texts, ranges)], dtype=object)

    return cut(text, removed)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with every repeat of a passage removed from ``text``.

    Returns ``doc_id``, ``text`` and ``removed``, the sentence ranges taken out,
    null where none was.  Every row stays, also one whose text is then empty;
    null texts stay null, and rows with a null id keep their text.
    """
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(repeated_runs(docs), "doc_id", "left")
    return joined.select("doc_id", _text_without("text", "removed").alias("text"), "removed")


def strip_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, repeats of passages removed; documents that lose all their text go.

    ``n_chars``, where there is one, is counted anew.
    """
    runs_of = repeated_runs(docs).select(F.col("doc_id").alias("__id"), F.col("removed").alias("__removed"))
    rows = docs.join(runs_of, docs["doc_id"] == F.col("__id"), "left")
    rows = rows.withColumn("text", _text_without("text", "__removed")).where("__removed is null or trim(text) <> ''")
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
