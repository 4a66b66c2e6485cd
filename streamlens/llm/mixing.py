"""Mixing sources to target weights by min-cost flow.

Documents are summed up by the set of sources they belong to.  Each set's words
can flow to the quota of any of its sources, at a cost that rises with every
repetition; the cheapest flow that fills the quotas says how many words each set
gives to each source.  Documents are then selected in a seeded order.  Only the
sums by set of sources reach the driver.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.tables import Workspace, small_table

#: Parts of the seeded order, whose sums are added up before those of their documents.
PARTS = 4096


def quotas(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and the others share the excess."""
    full: dict = {}
    while True:
        rest, weight = total - sum(full.values()), sum(w for s, w in weights.items() if s not in full)
        shares = {s: rest * w / weight for s, w in weights.items() if s not in full}
        above = {s: most * sizes[s] for s, x in shares.items() if x > most * sizes[s]}
        if not above:
            return full | shares
        full |= above


def cheapest_flow(supply: dict[tuple, int], quota: dict, repeats: int) -> dict[tuple, int]:
    """Words that each set of sources gives to each source: ``{(set, source): words}``.

    The n-th repetition of a set's words costs 3 ** n a word, so everything is
    used once before anything is used twice.  Successive cheapest paths over the
    sets and sources; whole numbers throughout.
    """
    arcs: list[list] = []
    out: dict = {}

    def arc(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([x, y, r, c])

    for sources, words in supply.items():
        for n in range(repeats):
            arc("from", ("set", sources), words, 3 ** n)
        for s in sources:
            arc(("set", sources), ("source", s), words * repeats, 0)
    for s, words in quota.items():
        arc(("source", s), "to", words, 0)
    while True:
        cost, via, todo = {"from": 0}, {}, deque(["from"])
        while todo:
            x = todo.popleft()
            for i in out.get(x, ()):
                _, y, room, c = arcs[i]
                if room > 0 and cost[x] + c < cost.get(y, float("inf")):
                    cost[y], via[y] = cost[x] + c, i
                    todo.append(y)
        if "to" not in cost:
            break
        path, y = [], "to"
        while y != "from":
            path.append(via[y])
            y = arcs[via[y]][0]
        room = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= room
            arcs[i ^ 1][2] += room
    return {(a[1], b[1]): arcs[i ^ 1][2] for i, (a, b, _, _) in enumerate(arcs)
            if not i % 2 and a[0] == "set" and b[0] == "source" and arcs[i ^ 1][2]}


def select_documents(docs: DataFrame, flow: dict[tuple, int], sizes: dict[tuple, int], seed: int) -> DataFrame:
    """Adds ``taken``, the words the mix takes of each row of ``docs`` (``sources``, ``size``, ``key``).

    A set's flow is so many whole passes over its documents and a rest, which the
    first documents of the seeded order fill; the last of them is cut to fit.
    The order is dealt into parts, so no task holds a whole source.
    """
    given = dict.fromkeys(sizes, 0)
    for (sources, _), words in flow.items():
        given[sources] += words
    plan = small_table(docs.sparkSession, [(list(k), given[k] // max(n, 1), given[k] % max(n, 1)) for k, n in sizes.items()],
                       {"sources": pa.list_(pa.string()), "passes": pa.int64(), "rest": pa.int64()})
    order = F.xxhash64("key", F.lit(seed))
    docs = docs.withColumn("order", order).withColumn("part", F.pmod(F.shiftrightunsigned("order", 20), F.lit(PARTS)))
    earlier = Window.partitionBy("sources").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part = (docs.groupBy("sources", "part").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .join(F.broadcast(plan), "sources").drop("words"))
    earlier = Window.partitionBy("sources", "part").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    extra = F.greatest(F.lit(0), F.least("size", F.col("rest") - before))
    return (docs.join(part, ["sources", "part"])
            .withColumn("taken", (F.col("passes") * F.col("size") + extra).cast("long"))
            .drop("order", "part", "before", "passes", "rest"))


WORDS = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                seed: int = 7) -> DataFrame:
    """How many words a mix takes of each document of ``docs`` (``doc_id``, ``text``, ``source``).

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words, each at most ``repeats`` times its own.  ``source``
    may be a list, for documents that belong to several sources.  Returns
    ``doc_id``, ``key`` (a hash of id and text), ``size`` (words; null text: 0),
    ``source_size``, ``target`` and ``taken``; for a document of several sources,
    the sums of theirs.  Of equal rows, a quota that ends between them takes one.
    """
    work = Workspace(docs.sparkSession, "mixing")
    listed = docs.schema["source"].dataType.typeName() == "array"
    sources = F.array_sort(F.array_distinct("source")) if listed else F.array("source")
    docs = work.keep(docs.select("doc_id", row_key().alias("key"), sources.alias("sources"), F.coalesce(
        F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = {tuple(r.sources or ()): r.words for r in docs.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    own = {s: sum(n for k, n in sizes.items() if s in k) for k in sizes for s in k}
    names = sorted(own, key=lambda s: (s is None, s or ""))
    target = quotas(own, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), repeats)
    flow = cheapest_flow(sizes, {s: round(x) for s, x in target.items()}, repeats)
    facts = small_table(docs.sparkSession, [(list(k), sum(own[s] for s in k), float(sum(target[s] for s in k))) for k in sizes],
                        {"sources": pa.list_(pa.string()), "source_size": pa.int64(), "target": pa.float64()})
    return select_documents(docs, flow, sizes, seed).join(F.broadcast(facts), "sources").select(
        "doc_id", "key", "size", "source_size", "target", "taken")


def row_key():
    """A hash of a document's id and text."""
    return F.xxhash64("doc_id", "text")


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: a row of ``docs`` for every time its text is taken, the last cut to the words taken.

    Documents without words are in no mix.  Equal rows are taken alike.
    """
    taken = (mix_sources(docs, **how).groupBy(F.col("doc_id").alias("__id"), F.col("key").alias("__key"))
             .agg(F.max("size").alias("__size"), F.floor(F.avg("taken")).alias("__taken")).where("__taken > 0"))
    rows = docs.withColumn("__key", row_key()).join(taken, "__key")
    rows = rows.where(F.col("doc_id").eqNullSafe(F.col("__id"))).withColumn(
        "__words", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.col("__taken") - 1) / F.col("__size"))),
                                         lambda n: F.least("__size", F.col("__taken") - n * F.col("__size")))))
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.concat_ws("", F.slice(pieces, F.lit(1), F.col("__words").cast("int")))
    rows = rows.withColumn("text", F.when(F.col("__words") < F.col("__size"), cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
