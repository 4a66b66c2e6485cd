"""When a windowed result is emitted: early results every n rows, a final
result at window end, chunks of n rows, window-to-date values at fixed
ticks, and disjoint count windows.

Each is stated over a window's rows in a caller order, so a batch run
reproduces exactly the sequence of results a triggered streaming window
would have emitted.  Row positions come from a window function partitioned
by (keys, window), whose size is bounded by one window of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.time import floor_micros, micros_to_ts
from streamlens.operators.joins import with_window_start
from streamlens.operators.sequences import keyed_ordinal

_US = 1_000_000


def _positions(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
               order: Sequence[str], value: str) -> DataFrame:
    with_ws = with_window_start(df, ts, size_s)
    w = Window.partitionBy(*keys, "window_start").orderBy(*order)
    return (with_ws.withColumn("k", F.row_number().over(w).cast("long"))
                   .withColumn("_run", F.sum(value).over(
                       w.rowsBetween(Window.unboundedPreceding, 0))))


def emit_every_n(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                 order: Sequence[str], value: str, n: int, final: bool = False,
                 out: str = "total") -> DataFrame:
    """The running sum of ``value`` after every ``n``-th row of each window.

    With ``final``, each window also gives one row at its end (``is_final``
    true, ``k`` = its row count), even when that repeats the last early row.
    """
    pos = _positions(df, keys, ts, size_s, order, value)
    early = pos.where(F.col("k") % n == 0).select(
        *keys, "window_start", "k", F.lit(False).alias("is_final"), F.col("_run").alias(out))
    if not final:
        return early.drop("is_final")
    last = (with_window_start(df, ts, size_s).groupBy(*keys, "window_start")
            .agg(F.count(F.lit(1)).alias("k"), F.sum(value).alias(out))
            .select(*keys, "window_start", "k", F.lit(True).alias("is_final"), out))
    return early.unionByName(last)


def chunk_by_count(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                   order: Sequence[str], value: str, n: int, out: str = "total") -> DataFrame:
    """Each window cut into consecutive chunks of ``n`` rows (the last may be
    shorter): ``chunk_no``, ``row_count`` and the sum of ``value``."""
    pos = _positions(df, keys, ts, size_s, order, value)
    return (pos.withColumn("chunk_no", F.floor((F.col("k") - 1) / n) + 1)
               .groupBy(*keys, "window_start", "chunk_no")
               .agg(F.count(F.lit(1)).alias("row_count"), F.sum(value).alias(out)))


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 n: int, aggs: Sequence[Column], block: Column | None = None) -> DataFrame:
    """Disjoint groups of ``n`` consecutive rows per key; only full groups
    emit.  ``group_no`` numbers them from 1; ``block`` spreads a hot key."""
    pos = keyed_ordinal(df, keys, order, block, "_pos")
    groups = (pos.withColumn("group_no", F.floor((F.col("_pos") - 1) / n) + 1)
                 .groupBy(*keys, "group_no")
                 .agg(F.count(F.lit(1)).alias("_n"), *aggs))
    return groups.where(F.col("_n") == n).drop("_n")


def cumulate(df: DataFrame, keys: Sequence[str], ts: str, size_s: int, tick_s: int,
             aggs: dict[str, Column]) -> DataFrame:
    """Window-to-date sums at every tick: for each key and ``size_s`` window,
    the sums over rows before each ``tick_s`` boundary ``T``, from the first
    boundary after the window's first row to the first after its last.
    Ticks without new rows repeat the previous values.

    ``aggs`` maps output names to per-row values to sum.
    """
    tick_us, size_us = tick_s * _US, size_s * _US
    per_tick = (df.withColumn("_w", floor_micros(F.col(ts), size_us))
                  .withColumn("_t", floor_micros(F.col(ts), tick_us) + tick_us)
                  .groupBy(*keys, "_w", "_t")
                  .agg(*[F.sum(v).alias(f"_{k}") for k, v in aggs.items()]))
    span = per_tick.groupBy(*keys, "_w").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    ticks = span.select(*keys, "_w", F.explode(F.sequence(
        "_lo", "_hi", F.lit(tick_us).cast("long"))).alias("_t"))
    w = Window.partitionBy(*keys, "_w").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    return (ticks.join(per_tick, [*keys, "_w", "_t"], "left")
                 .select(*keys, micros_to_ts(F.col("_w")).alias("window_start"),
                         micros_to_ts(F.col("_t")).alias("tick"),
                         *[F.sum(F.coalesce(f"_{k}", F.lit(0))).over(w).alias(k)
                           for k in aggs]))


def sliding_sum(df: DataFrame, keys: Sequence[str], ts: str, size_s: int, slide_s: int,
                value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and sliding window, from per-pane partial sums."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    n, slide_us = size_s // slide_s, slide_s * _US
    panes = (df.withColumn("_pane", floor_micros(F.col(ts), slide_us))
               .groupBy(*keys, "_pane").agg(F.sum(value).alias("_s")))
    spread = panes.withColumn("_ws", F.explode(F.sequence(
        F.col("_pane") - F.lit((n - 1) * slide_us), F.col("_pane"), F.lit(slide_us).cast("long"))))
    return (spread.groupBy(*keys, "_ws").agg(F.sum("_s").alias(out))
                  .select(*keys, micros_to_ts(F.col("_ws")).alias("window_start"),
                          micros_to_ts(F.col("_ws") + F.lit(size_s * _US)).alias("window_end"),
                          out))
