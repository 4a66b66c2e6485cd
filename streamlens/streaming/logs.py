"""The rule-driven log job on a stream, with rules reloaded every batch.

Per micro-batch: decode the messages (quarantining the undecodable), match
them with the rule documents as they stand now (a new usable version
replaces the old one for messages arriving after its fetch time; an
unusable one changes nothing), add their minute totals to those stored by event
hour, then publish the period metrics of every window the batch touched; for that
it reads the hours around its own events and no others.
Every output folder is keyed by batch id and written once, so a restarted
job repeats messages at most, never alters them.  Consumers keep
the latest message per (key, window end).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.time import micros_to_ts
from streamlens.operators.rules import match_rules, minute_metrics, period_rollup
from streamlens.sinks.hours import add_to_hours, read_hours, touched_hours
from streamlens.sinks.once import write_once
from streamlens.sinks.topic import to_messages, write_topic
from streamlens.sources.logs import EVENT_COLUMNS, decode_logs
from streamlens.sources.rules import rule_sets_in_force

HORIZON_S = 3600


def _batch(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:012d}"


def run_log_metrics_stream(spark: SparkSession, messages: DataFrame, rule_docs_path: str,
                           out_dir: str, checkpoint: str, mode: str = "last",
                           trigger: dict | None = None, target: str | dict | None = None):
    """Start the streaming log job; returns the query.

    ``out_dir`` receives ``quarantine/``, ``matches/``, ``minutes/`` (totals by
    hour) and ``metrics/`` (the published rows); messages go to ``target`` (a folder
    or Kafka options), by default ``out_dir/messages``.
    """
    target = target or f"{out_dir}/messages"

    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_logs(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(decoded.where(F.col("reject_reason").isNotNull())
                              .select("topic_partition", "msg_offset", "value", "reject_reason"),
                       _batch(f"{out_dir}/quarantine", batch_id))
            events = decoded.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)
            rules = rule_sets_in_force(spark.read.parquet(rule_docs_path))
            write_once(match_rules(events, rules, mode), _batch(f"{out_dir}/matches", batch_id))
        finally:
            decoded.unpersist()
        minutes = minute_metrics(spark.read.parquet(_batch(f"{out_dir}/matches", batch_id)))
        add_to_hours(minutes, "minute", f"{out_dir}/minutes", batch_id)
        hours = touched_hours(minutes, "minute")
        if not hours:
            return
        # A minute counts towards the boundaries of the hour after it.
        near = read_hours(spark, f"{out_dir}/minutes", [{h + i for h in hours for i in (-1, 0, 1)}], minutes)
        ends = minutes.select("minute").distinct().select(F.explode(F.sequence(
            F.unix_micros("minute") + F.lit(60 * 1_000_000),
            F.unix_micros("minute") + F.lit(HORIZON_S * 1_000_000),
            F.lit(60 * 1_000_000).cast("long"))).alias("_e")).distinct() \
            .select(micros_to_ts(F.col("_e")).alias("window_end"))
        metrics = period_rollup(minute_metrics(near)).join(ends, "window_end", "left_semi")
        metrics = metrics.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_once(metrics, _batch(f"{out_dir}/metrics", batch_id))
        published = spark.read.parquet(_batch(f"{out_dir}/metrics", batch_id)).drop("batch_id")
        if isinstance(target, dict):
            write_topic(to_messages(published, "out_key"), target)
        else:
            write_once(to_messages(published, "out_key"), _batch(target, batch_id))

    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(step).start()


def latest_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published row per rule key, period and window end."""
    from pyspark.sql import Window
    rows = spark.read.parquet(f"{out_dir}/metrics")
    key = ["rule_id", "dims", "periods", "period_s", "window_end"]
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .drop("_rn", "batch_id", "batch"))


def run_log_ingest_stream(spark: SparkSession, messages: DataFrame, out_dir: str,
                          checkpoint: str, trigger: dict | None = None):
    """Decode the topic continuously: typed events to ``out_dir/events``,
    undecodable messages (partition, offset, raw value, reason) to
    ``out_dir/quarantine``, one folder per batch id."""
    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_logs(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(decoded.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS),
                       _batch(f"{out_dir}/events", batch_id))
            write_once(decoded.where(F.col("reject_reason").isNotNull())
                              .select("topic_partition", "msg_offset", "value", "reject_reason"),
                       _batch(f"{out_dir}/quarantine", batch_id))
        finally:
            decoded.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(step).start()
