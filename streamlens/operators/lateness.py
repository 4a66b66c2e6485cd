"""Lateness audit of an arrival log against a bounded-disorder watermark.

Within each source partition, arrival order is the message offset.  Before
each event the watermark is the largest event time seen earlier in the
partition minus a delay.  An event is late only when its window has already
closed (``window_end - 1 ms <= watermark``), matching how a streaming
window operator drops rows.  The running maximum is computed in offset
blocks so a busy partition spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.time import floor_micros, micros_to_ts
from streamlens.operators.sequences import keyed_prefix

OFFSET_BLOCK = 1 << 16


def lateness_labels(events: DataFrame, ts: str = "event_ts", partition: str = "topic_partition",
                    offset: str = "msg_offset", window_s: int = 60,
                    delay_s: int = 10) -> DataFrame:
    """Events with ``window_end``, ``watermark`` and ``is_late``."""
    prev = keyed_prefix(events, [partition], [offset],
                        F.floor(F.col(offset) / OFFSET_BLOCK), F.unix_micros(ts), "max",
                        inclusive=False, out="_prev_max")
    end_us = floor_micros(F.col(ts), window_s * 1_000_000) + window_s * 1_000_000
    wm_us = F.col("_prev_max") - F.lit(delay_s * 1_000_000)
    return (prev.withColumn("_end_us", end_us)
                .withColumn("window_end", micros_to_ts(F.col("_end_us")))
                .withColumn("watermark", micros_to_ts(wm_us))
                .withColumn("is_late", F.coalesce(F.col("_end_us") - 1000 <= wm_us, F.lit(False)))
                .drop("_prev_max", "_end_us"))


def late_window_updates(labelled: DataFrame, allowed_s: int = 120, window_s: int = 60,
                        ts: str = "event_ts", order=("msg_ts", "topic_partition",
                                                     "msg_offset")) -> DataFrame:
    """Per-window counts with one revision per accepted late event.

    Revision 0 is the count of on-time events, emitted when the window
    closes.  A late event whose window closed less than ``allowed_s`` before
    the watermark is accepted and re-emits the window with the updated
    count (revision 1, 2, ... in arrival order); later ones are dropped.
    """
    allowed_us = allowed_s * 1_000_000
    lab = labelled.withColumn(
        "_accepted", F.col("is_late") & (
            F.unix_micros("window_end") - 1000 + allowed_us > F.unix_micros("watermark")))
    base = (lab.where(~F.col("is_late"))
               .groupBy("window_end").agg(F.count(F.lit(1)).alias("_on_time")))
    late = lab.where("_accepted")
    w = Window.partitionBy("window_end").orderBy(*order)
    revisions = (late.withColumn("revision", F.row_number().over(w).cast("long"))
                     .join(base, "window_end", "left")
                     .select("window_end", "revision",
                             (F.coalesce("_on_time", F.lit(0)) + F.col("revision"))
                             .alias("event_count"),
                             F.lit(True).alias("is_late_update"), "topic_partition",
                             "msg_offset"))
    finals = base.select("window_end", F.lit(0).cast("long").alias("revision"),
                         F.col("_on_time").alias("event_count"),
                         F.lit(False).alias("is_late_update"),
                         F.lit(None).cast("int").alias("topic_partition"),
                         F.lit(None).cast("long").alias("msg_offset"))
    out = finals.unionByName(revisions)
    start = micros_to_ts(F.unix_micros("window_end") - window_s * 1_000_000)
    return out.select(start.alias("window_start"), "window_end", "revision", "event_count",
                      "is_late_update", "topic_partition", "msg_offset")
