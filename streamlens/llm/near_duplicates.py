"""Groups of near-duplicate documents by ProbMinHash sketches of weighted shingles.

Every distinct shingle of a document sends arrivals of a Poisson process whose
rate is its weight, each to a random one of the sketch's places; a place keeps
the shingle that arrived first.  Two documents agree in a place with the
probability Jaccard similarity of their weighted shingles.  A document's process
ends as soon as no later arrival can come first anywhere.

Sketches are cut into bands; documents equal in a band are candidates, and those
reached from each other over candidates are a family.  Texts are then brought
together once, by family, and linked where their full shingles are similar.
Exact copies are one node throughout.  A family too large for a task is cut into
chunks, and each chunk meets each other one, so no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components
from streamlens.llm.memory import tidy
from streamlens.llm.tables import Workspace, texts_to_python
from streamlens.llm.text import mix, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
SLICE_BYTES = 1 << 20
#: Characters of a tile of families, or of a chunk of a large one.
TILE_CHARS = 4_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def weights(counts: np.ndarray) -> np.ndarray:
    """Repeats count, but a line repeated a thousand times doesn't drown the rest."""
    return 1 + np.log(counts)


def sketch(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, places: int) -> np.ndarray:
    """The first element to arrive in each of ``places``, for each of ``docs`` documents."""
    first = np.full(docs * places, np.inf)
    kept = np.zeros(docs * places, np.uint64)
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step = (step + int(GOLDEN)) % 2**64
        draw = mix(element + np.uint64(step))
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53) / weight
        place = doc * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        kept[place[won]] = element[won]
        on = time < first.reshape(docs, places).max(axis=1)[doc]
        doc, element, weight, time = doc[on], element[on], weight[on], time[on]
    return kept.reshape(docs, places)


def bands_of(texts: list[str | None]) -> list[np.ndarray | None]:
    """A hash for each band of each text's sketch; none for a text without words."""
    out: list[np.ndarray | None] = []
    for part in slices([len(t or "") for t in texts], SLICE_BYTES):
        own = texts[part]
        doc, element, count = shingles(own, SHINGLE_WORDS)
        kept = sketch(doc, element, weights(count), len(own), BANDS * BAND_ROWS).reshape(len(own), BANDS, BAND_ROWS)
        key = np.arange(BANDS, dtype=np.uint64)[None, :] * GOLDEN
        for i in range(BAND_ROWS):
            key = mix(key + kept[:, :, i])
        some = np.isin(np.arange(len(own)), doc)
        out.extend(k.astype(np.int64) if s else None for k, s in zip(key, some))
    return out


def linked(start: np.ndarray, codes: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all sets reached from each other over similarities of 0.8 or more.

    Set i is ``codes[start[i]:start[i + 1]]``, small whole numbers.  Each set is
    compared at once with all that no link has reached yet.
    """
    out, todo = [], []
    size, marks = np.diff(start), np.zeros(codes.max(initial=0) + 1, np.int32)
    rest, flat = np.arange(len(size)), codes
    while len(rest):
        if todo:
            one, near = todo.pop(), None
        else:
            one, near = rest[0], np.arange(len(rest)) == 0
        own = codes[start[one]:start[one + 1]]
        marks[own] = 1
        both = np.add.reduceat(marks[flat], np.cumsum(size[rest]) - size[rest])
        marks[own] = 0
        alike = both >= SIMILARITY * (size[one] + size[rest] - both)
        found = rest[alike if near is None else alike & ~near]
        out += [(int(one), int(i)) for i in found]
        todo += found.tolist()
        gone = alike if near is None else alike | near
        if gone.any():
            flat, rest = flat[np.repeat(~gone, size[rest])], rest[~gone]
    return out


def link_families(rows: pd.DataFrame) -> pd.DataFrame:
    """The links ``a``, ``b`` among the nodes of one tile of families (``family``, ``node``, ``text``)."""
    rows = rows.sort_values(["family", "node"], ignore_index=True)
    parts = [shingles(list(rows.text[part]), SHINGLE_WORDS) for part in slices([len(t) for t in rows.text], SLICE_BYTES)]
    counts = np.concatenate([np.bincount(doc, minlength=part.stop - part.start) for (doc, _, _), part in
                             zip(parts, slices([len(t) for t in rows.text], SLICE_BYTES))])
    element = np.concatenate([e for _, e, _ in parts])
    start = np.concatenate(([0], np.cumsum(counts)))
    edge = np.flatnonzero(np.concatenate(([True], rows.family.to_numpy()[1:] != rows.family.to_numpy()[:-1], [True])))
    pairs = []
    for i, j in zip(edge, edge[1:]):
        if j - i > 1:
            codes = np.unique(element[start[i]:start[j]], return_inverse=True)[1]
            pairs += [(rows.node[i + a], rows.node[i + b]) for a, b in linked(start[i:j + 1] - start[i], codes)]
    return pd.DataFrame(pairs, columns=["a", "b"])


def families(rows: DataFrame, work: Workspace) -> DataFrame:
    """``code`` (a hash of the node) and ``family`` of every node that shares a band with another.

    Two nodes with one code only make a family larger.
    """
    bucket = rows.where("bands is not null").select(F.xxhash64("node").alias("code"), "bands").distinct()
    bucket = work.keep(bucket.select("code", F.explode("bands").alias("bucket")), "buckets")
    first = (bucket.groupBy("bucket").agg(F.min("code").alias("a"), F.max("code").alias("most"))
             .where("a < most").select("bucket", "a"))
    pairs = work.keep(bucket.join(first, "bucket").where("a <> code").select("a", F.col("code").alias("b")).distinct(),
                      "candidates")
    return components(pairs, work).select(F.col("node").alias("code"), F.col("component").alias("family"))


def tiles(texts: DataFrame) -> DataFrame:
    """Deal ``texts`` (``family``, ``node``, ``text``) into tiles of bounded size; adds ``tile``.

    Small families share tiles.  A large one is cut into chunks, and there is a
    tile for each two of them.
    """
    sizes = texts.groupBy("family").agg(F.sum(F.length("text") + 100).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    chunks = F.ceil(F.col("size") / TILE_CHARS).cast("int")
    whole = F.array(F.struct(F.lit(0).alias("i"), F.pmod(F.xxhash64("family"), F.lit(total // TILE_CHARS + 1)).cast("int").alias("j")))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = texts.join(sizes.select("family", chunks.alias("chunks")), "family")
    one = F.col("chunks") == 1
    return dealt.withColumn("at", F.explode(F.when(one, whole).otherwise(pairs))).select(
        "family", "node", "text", F.struct(F.when(one, 0).otherwise(F.col("family")).alias("family"), "at").alias("tile"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its text's digest ``node`` and ``group_id``.

    ``group_id`` is the smallest id in the document's group: the documents
    reached from it over links of similarity 0.8 or more between texts.  Texts
    that are equal are always in one group.  A null text or one without words
    links to nothing but, unless null or empty, its exact copies; such a null or
    empty text has its own id as group.  Rows with equal ids are separate rows;
    a null id stays null unless the group has another.
    """
    spark = docs.sparkSession
    texts_to_python(spark)
    work = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("node", F.when(F.length("text") > 0, F.unhex(F.md5("text"))))

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"doc_id": x.doc_id, "node": x.node, "bands": bands_of(list(x.text))})

    rows = work.keep(docs.mapInPandas(tidy(sketched), "doc_id long, node binary, bands array<long>"), "sketches")
    texts = (docs.where("node is not null").withColumn("code", F.xxhash64("node")).join(families(rows, work), "code")
             .groupBy("node").agg(F.first("family").alias("family"), F.first("text").alias("text")))
    links = tiles(work.keep(texts, "texts")).groupBy("tile").applyInPandas(link_families, "a binary, b binary")
    groups = components(work.keep(links, "links"), work)
    member = rows.select("doc_id", "node").join(groups, "node", "left").select(
        "doc_id", "node", F.coalesce("component", "node").alias("component"))
    least = member.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return member.join(least, "component", "left").select(
        "doc_id", "node", F.coalesce("group_id", "doc_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Null and empty texts, and rows with a null id, stay.  Equal rows count as one.
    """
    first = (group_near_duplicates(docs).where("node is not null and doc_id = group_id")
             .groupBy("doc_id").agg(F.min("node").alias("node")))
    digest = F.unhex(F.md5("text"))
    free = docs.where("doc_id is null or text is null or text = ''")
    held = docs.where("doc_id is not null and text <> ''").withColumn("__node", digest)
    held = held.join(first.select(F.col("doc_id").alias("__id"), F.col("node").alias("__node")), "__node")
    held = held.where("doc_id = __id").select(*docs.columns).dropDuplicates(["doc_id"])
    return held.unionByName(free)
