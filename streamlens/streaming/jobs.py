"""Structured Streaming forms of the jobs.

Each function takes streaming DataFrames (from ``readStream``) and either
returns a streaming DataFrame or starts a query with a checkpoint, so a
stopped job resumes with its source positions and operator state.  Sinks
written from ``foreachBatch`` key their output by batch id and write it once,
so a replayed batch neither adds rows nor rewrites committed output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import floor_micros, micros_to_ts
from streamlens.operators.ranking import top_n
from streamlens.plans.clicks import WINDOW_S, abandoned_of, basket_events, first_seen_items_of, item_window_counts
from streamlens.sinks.hours import add_to_hours, read_hours, touched_hours
from streamlens.sinks.once import write_once

_US = 1_000_000


def run_resumable(stream: DataFrame, sink: Callable[[DataFrame, int], None],
                  checkpoint: str, trigger: dict | None = None, output_mode: str = "append"):
    """Start ``stream`` with a checkpoint and a per-batch ``sink(df, batch_id)``.

    The checkpoint records source offsets and state after each batch, so a
    restarted query continues where it stopped; the sink must be idempotent
    per batch id because the last batch may run again.
    """
    writer = (stream.writeStream.outputMode(output_mode)
                    .option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"availableNow": True})))
    return writer.foreachBatch(sink).start()


def batch_folder_sink(out_dir: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A sink writing each batch once to ``out_dir/batch=<id>``; a replayed
    batch finds its committed folder and writes nothing."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_once(df, f"{out_dir}/batch={batch_id:012d}", fmt)
    return sink


def hot_items_stream(spark: SparkSession, clicks: DataFrame, out_dir: str, checkpoint: str, n: int = 3,
                     delay_s: int = 300, trigger: dict | None = None):
    """Rank the ``n`` most viewed items of every sliding window as soon as it is complete.

    A window is complete once a click ``delay_s`` past its end has come.  Its ranks
    go to ``out_dir/ranked``, and again if a later click still belongs to it.
    Counts are kept by hour in ``out_dir/counts``: each batch adds its own and reads
    the hours of the windows that it completes or changes.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        counts = item_window_counts(batch).select("item_id", "window_end", "view_count").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            add_to_hours(counts, "window_end", f"{out_dir}/counts", batch_id)
            # The newest click lies in the window that ends last, and in its first part.
            newest = counts.agg(F.max(F.unix_seconds("window_end")) - WINDOW_S).first()[0]
            before = spark.read.parquet(clock(batch_id - 1)).first()[0] if batch_id else None
            latest = max((t for t in (newest, before) if t is not None), default=None)
            write_once(spark.range(1).select(F.lit(latest).cast("long").alias("latest")), clock(batch_id))
            if latest is None:
                return
            until, since = latest - delay_s, (latest if before is None else before) - delay_s
            hours = [touched_hours(counts, "window_end"), range(since // 3600, until // 3600 + 1)]
            complete = read_hours(spark, f"{out_dir}/counts", hours, counts).where(F.unix_seconds("window_end") <= until)
            due = (complete.where(F.unix_seconds("window_end") > since).select("window_end")
                   .unionByName(counts.select("window_end")).distinct())
            write_once(top_items(complete.join(due, "window_end", "left_semi"), n), f"{out_dir}/ranked/batch={batch_id:012d}")
        finally:
            counts.unpersist()

    def clock(batch_id: int) -> str:
        return f"{out_dir}/clock/batch={batch_id:012d}"

    return run_resumable(clicks, step, checkpoint, trigger)


def top_items(counts: DataFrame, n: int) -> DataFrame:
    """The top ``n`` items per window of counts that are still in parts."""
    whole = counts.groupBy("item_id", "window_end").agg(F.sum("view_count").alias("view_count"))
    ranked = top_n(whole, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "item_id", "view_count")


def ranked_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest ranks of every window that the stream has completed."""
    rows = spark.read.parquet(f"{out_dir}/ranked")
    newest = rows.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["window_end", "batch"]).drop("batch")


def hot_items_so_far(spark: SparkSession, out_dir: str, n: int = 3) -> DataFrame:
    """The top ``n`` items of every window, those still open included."""
    return top_items(spark.read.parquet(f"{out_dir}/counts"), n)


def stage_first_seen(clicks: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write each batch's first row per user and item, one folder per batch.

    ``first_seen_so_far`` takes the first of these, so a row that arrives late
    still wins, however much later its batch comes.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        write_once(first_seen_items_of(batch), f"{out_dir}/batch={batch_id:012d}")

    return run_resumable(clicks, step, checkpoint, trigger)


def first_seen_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each user's first row with each item among all staged batches."""
    return first_seen_items_of(spark.read.parquet(out_dir))


def stage_baskets(clicks: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep what basket reminders need of each batch: basket and purchase times, and the newest second."""
    def step(batch: DataFrame, batch_id: int) -> None:
        write_once(basket_events(batch), f"{out_dir}/events/batch={batch_id:012d}")
        write_once(batch.agg(F.max("epoch_s").alias("latest")), f"{out_dir}/clock/batch={batch_id:012d}")

    return run_resumable(clicks, step, checkpoint, trigger)


def abandoned_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reminders due by the newest click; purchases that came late still cancel theirs."""
    latest = spark.read.parquet(f"{out_dir}/clock").agg(F.max("latest")).first()[0]
    return abandoned_of(spark.read.parquet(f"{out_dir}/events").drop("batch").distinct(), latest)


def window_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], size_s: float,
                       left_ts: str, right_ts: str, how: str = "inner",
                       delay: str = "0 seconds") -> DataFrame:
    """Stream-stream join of rows sharing keys and a ``size_s`` window.

    Only the window start carries the watermark, so join state per window is
    dropped once both inputs' watermarks pass it.  ``how``: ``inner``,
    ``left_only`` / ``right_only`` (rows whose window has no partner,
    emitted when the window closes) or ``full``.
    """
    size_us = int(size_s * _US)

    def windowed(df, ts, flag):
        return (df.withColumn("window_start", micros_to_ts(floor_micros(F.col(ts), size_us)))
                  .withWatermark("window_start", delay).withColumn(flag, F.lit(True)))

    lw, rw = windowed(left, left_ts, "_left"), windowed(right, right_ts, "_right")
    on = [*keys, "window_start"]
    if how == "inner":
        return lw.join(rw, on, "inner").drop("_left", "_right")
    if how == "left_only":
        return lw.join(rw, on, "leftOuter").where(rw["_right"].isNull()) \
                 .select(*on, *[lw[c] for c in left.columns if c not in on])
    if how == "right_only":
        return lw.join(rw, on, "rightOuter").where(lw["_left"].isNull()) \
                 .select(*on, *[rw[c] for c in right.columns if c not in on])
    if how == "full":
        return lw.join(rw, on, "fullOuter")
    raise ValueError(f"unknown join kind {how!r}")


def windowed_counts_stream(events: DataFrame, ts: str, size_s: int, delay: str,
                           allowed: str | None = None) -> DataFrame:
    """Per-window event counts on a stream.

    Without ``allowed``, run in append mode: one final count per window;
    rows behind the watermark whose window closed are dropped (Spark reports
    them as ``numRowsDroppedByWatermark``).  With ``allowed``, the
    watermark delay is ``delay + allowed`` and the query is meant for update
    mode: a late row within the allowance re-emits its window's count.
    """
    total = delay if allowed is None else f"{_seconds(delay) + _seconds(allowed)} seconds"
    return (events.withWatermark(ts, total)
                  .groupBy(F.window(ts, f"{size_s} seconds").alias("w")).count()
                  .select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"),
                          F.col("count").alias("event_count")))


def _seconds(text: str) -> int:
    value, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600,
             "hours": 3600, "day": 86400, "days": 86400}[unit]
    return int(float(value) * scale)


def counter_totals_stream(mutations: DataFrame) -> DataFrame:
    """Running increment totals per counter cell (for update mode).

    The totals live in the checkpointed state store: a batch replayed after
    a failure is recomputed from the state of the previous batch, so it
    adds nothing twice.
    """
    delta = F.when(F.col("value").rlike(r"^[+-]?[0-9]+\z"), F.col("value").try_cast("long"))
    incs = mutations.where(F.col("kind") == "increment").withColumn("_d", delta) \
                    .where(F.col("_d").isNotNull())
    return (incs.groupBy("row_key", "family", "qualifier")
                .agg(F.sum("_d").alias("total"), F.count(F.lit(1)).alias("increments")))


def cumulate_stream(stream: DataFrame, keys: Sequence[str], ts: str, size_s: int,
                    aggs: dict, delay: str = "0 seconds") -> DataFrame:
    """Window-to-date sums on a stream, for update mode with a processing-time
    trigger: every trigger re-emits the current totals of the windows that
    changed, and a window's state is dropped once the watermark passes it."""
    return (stream.withWatermark(ts, delay)
                  .groupBy(*keys, F.window(ts, f"{size_s} seconds").alias("w"))
                  .agg(*[F.sum(v).alias(k) for k, v in aggs.items()])
                  .select(*keys, F.col("w.start").alias("window_start"), *aggs))
