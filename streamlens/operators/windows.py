"""Event-time windows: tumbling, sliding (via panes) and sessions.

Windows are epoch-aligned and half-open ``[start, end)``.  Sliding windows
are built from panes: rows are first aggregated per key and ``slide``-wide
pane (a tumbling, map-side-combined aggregate), and only the pane totals are
copied into the ``size / slide`` windows that contain them.  ``F.window``
with a slide would instead copy every input row ``size / slide`` times
before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.time import floor_micros, micros_to_ts
from streamlens.session import tasks_for

_US = 1_000_000


def with_event_time(df: DataFrame, ts: Column, name: str = "ts",
                    delay: str | None = None) -> DataFrame:
    """Attach an event-time column; on a stream also a watermark ``delay``."""
    out = df.withColumn(name, ts.cast("timestamp"))
    if delay is not None and out.isStreaming:
        out = out.withWatermark(name, delay)
    return out


def tumble(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
           aggs: Sequence[Column], offset_s: float = 0) -> DataFrame:
    """Aggregate per key and fixed window; adds ``window_start``/``window_end``."""
    size_us = int(size_s * _US)
    start_us = floor_micros(F.col(ts), size_us, int(offset_s * _US))
    return (df.withColumn("_ws", start_us)
              .groupBy(*keys, "_ws").agg(*aggs)
              .withColumn("window_start", micros_to_ts(F.col("_ws")))
              .withColumn("window_end", micros_to_ts(F.col("_ws") + F.lit(size_us)))
              .drop("_ws"))


def sliding_count(df: DataFrame, keys: Sequence[str], ts: str, size_s: int,
                  slide_s: int, out: str = "count") -> DataFrame:
    """Rows per key and sliding window, from per-pane partial counts.

    Each row lands in exactly ``size_s / slide_s`` windows.  Output columns:
    keys, ``window_start``, ``window_end``, ``out``.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    n = size_s // slide_s
    slide_us = slide_s * _US
    panes = (df.withColumn("_pane", floor_micros(F.col(ts), slide_us))
               .groupBy(*keys, "_pane").agg(F.count(F.lit(1)).alias("_n")))
    spread = panes.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    spread = spread.withColumn("_ws", F.col("_pane") - F.col("_i") * F.lit(slide_us).cast("long"))
    return (spread.groupBy(*keys, "_ws").agg(F.sum("_n").alias(out))
                  .select(*keys,
                          micros_to_ts(F.col("_ws")).alias("window_start"),
                          micros_to_ts(F.col("_ws") + F.lit(size_s * _US)).alias("window_end"),
                          F.col(out)))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_s: int) -> DataFrame:
    """Sessions per key: rows at most ``gap_s`` apart join one session.

    Returns keys, ``session_start`` (first row), ``session_end`` (last row +
    gap), ``first_ts``, ``last_ts``, ``row_count`` and ``cumulative_count``,
    the running total of rows over the key's sessions so far.  Sessions are
    first found within each hour of a key; then those that go on in the next
    hour are joined.  So one task sees a key's sessions, never all its rows.
    The number of tasks follows the number of rows, so their memory does not.
    """
    gap = F.expr(f"INTERVAL {gap_s} SECONDS")
    keys, at = list(keys), F.col("last_ts")
    hour = F.floor(F.unix_seconds("last_ts") / 3600)
    tasks = tasks_for(df)
    rows = df.select(*keys, F.col(ts).alias("last_ts")).withColumn("_hour", hour).repartition(tasks, *keys, "_hour")
    moments = rows.groupBy(*keys, "_hour", "last_ts").agg(F.count(F.lit(1)).alias("row_count"))
    in_hour = _begun(moments, [*keys, "_hour"], at, at, gap)
    parts = in_hour.groupBy(*keys, "_hour", "first_ts").agg(F.max("last_ts").alias("last_ts"),
                                                            F.sum("row_count").alias("row_count"))
    parts = parts.repartition(tasks, *keys)
    so_far = Window.partitionBy(*keys).orderBy("last_ts")
    joined = _begun(parts.withColumn("cumulative_count", F.sum("row_count").over(so_far)), keys, F.col("first_ts"), at, gap)
    whole = joined.groupBy(*keys, "first_ts").agg(F.max("last_ts").alias("last_ts"), F.sum("row_count").alias("row_count"),
                                                  F.max("cumulative_count").alias("cumulative_count"))
    return whole.select(*keys, F.col("first_ts").alias("session_start"), (at + gap).alias("session_end"),
                        "first_ts", "last_ts", "row_count", "cumulative_count")


def _begun(spans: DataFrame, keys: Sequence[str], start: Column, end: Column, gap: Column) -> DataFrame:
    """``first_ts``: where the run of spans at most ``gap`` apart began, per key."""
    order = Window.partitionBy(*keys).orderBy(end)
    before = F.lag(end).over(order)
    begins = spans.withColumn("_begin", F.when(before.isNull() | (start > before + gap), start))
    return begins.withColumn("first_ts", F.max("_begin").over(order)).drop("_begin")


def with_arrival_time(df: DataFrame, column: str | None = None, name: str = "arrival_ts") -> DataFrame:
    """Attach processing time: the source's own arrival column when it has one
    (a topic's message timestamp, a feed's receive clock), else the time the
    query runs, stamped once per query (ingestion time)."""
    value = F.col(column).cast("timestamp") if column else F.current_timestamp()
    return df.withColumn(name, value)
