"""Streaming loads of page views into the daily warehouse table and cells."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.cells import to_cells
from streamlens.plans.pages import CELL_MAPPING, page_view_cells, widen_page_views
from streamlens.sinks.once import write_once
from streamlens.sources.page_views import REQUIRED, decode_messages, rejected_messages, valid_views
from streamlens.streaming.jobs import run_resumable
from streamlens.streaming.stateful import use_rocksdb


def ingest_page_views_stream(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Decode the page-view topic continuously: typed rows to ``out_dir/views``, the rest to ``out_dir/quarantine``.

    Each batch decodes its messages once and has one folder on either side.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_once(valid_views(decoded), f"{out_dir}/views/batch={batch_id:012d}")
            write_once(rejected_messages(decoded), f"{out_dir}/quarantine/batch={batch_id:012d}")
        finally:
            decoded.unpersist()

    return run_resumable(messages, step, checkpoint, trigger)


def decodable(views: DataFrame) -> DataFrame:
    """Drop messages that lack a field every warehouse row needs."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return views.where(cond)


def insert_warehouse_rows(spark: SparkSession, rows: DataFrame, table_dir: str) -> None:
    """Append rows whose (nginx_date, event_id) the table lacks.

    The table is partitioned by date and only the dates present in ``rows``
    are read back for the check.  Re-running the same rows appends nothing.
    """
    if holds_files(spark, table_dir):
        existing = spark.read.parquet(table_dir).select("nginx_date", "event_id")
        # Joining on the partition column lets dynamic partition pruning read
        # only the dates present in the batch.
        existing = existing.join(rows.select("nginx_date").distinct(), "nginx_date", "left_semi")
        rows = rows.join(existing, ["nginx_date", "event_id"], "left_anti")
    rows.write.mode("append").partitionBy("nginx_date").parquet(table_dir)


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write has left anything at ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(place)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(place))


def load_page_views_stream(spark: SparkSession, views: DataFrame, table_dir: str,
                           checkpoint: str, trigger: dict | None = None):
    """Continuously insert distinct page views into the warehouse table.

    An event repeated within a batch is inserted once, and one that the table
    has is skipped; no event is too late.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        insert_warehouse_rows(spark, widen_page_views(batch.dropDuplicates(["event_id"])), table_dir)

    writer = decodable(views).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(step).start()


def load_cells_stream(views: DataFrame, cells_dir: str, checkpoint: str, trigger: dict | None = None,
                      forget_after: str | None = None):
    """Continuously write the cells of each new event, one folder per batch.

    Which events are known is checkpointed state, so no batch reads what earlier
    ones wrote.  A batch that was left half written is worked out again from the
    state before it and replaces what it left.  With ``forget_after`` (such as
    ``"2 days"``), an event id is forgotten when server time has moved on so far;
    its cells would then be put again, with equal values.
    """
    use_rocksdb(views)
    views = decodable(views)
    if forget_after is None:
        new = views.dropDuplicates(["event_id"])
    else:
        timed = views.withColumn("_ts", F.timestamp_millis("nginx_time_ms")).withWatermark("_ts", forget_after)
        new = timed.dropDuplicatesWithinWatermark(["event_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        write_once(to_cells(batch, "event_id", CELL_MAPPING), f"{cells_dir}/batch={batch_id:012d}")

    return run_resumable(new, step, checkpoint, trigger)


def fan_out_page_views(views: DataFrame, archive_dir: str, cells_dir: str) -> None:
    """Read the page views once and send every row to both sinks: the
    archive (Parquet files) and the cell loader (cells as the cell job
    builds them)."""
    from streamlens.sinks.fanout import write_fan_out
    write_fan_out(views, {
        "archive": lambda df: write_once(df, archive_dir),
        "cells": lambda df: write_once(page_view_cells(df), cells_dir),
    })
