"""Car telemetry jobs: distance-triggered top speed, speed per three
readings, a rolling 100 ms buffer report, and the text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.emission import count_window
from streamlens.operators.triggers import delta_trigger_rows
from streamlens.session import read_table, work_dir
from streamlens.sinks.text import read_text_export, write_text
from streamlens.sources.cars import ingest_car_lines

ORDER = ["epoch_ms", "distance"]


def load_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "car_readings")


def top_speed_reports(cars: DataFrame, metres: float = 50, lookback_ms: int = 10_000) -> DataFrame:
    """Each time a car has gone more than ``metres`` since its last report,
    its fastest reading of the last ``lookback_ms`` (earliest on ties).

    The triggers are found in hours of each car (see ``operators.triggers``).
    The fastest reading of each report's range is a band join on
    ``lookback_ms`` time blocks: a trigger meets the readings of its own and
    the previous block, so the work spreads over every block of every car.
    """
    moving = cars.where(F.col("speed").isNotNull())
    narrow = moving.select("car_id", "epoch_ms", "distance")
    fired = delta_trigger_rows(narrow, "car_id", ORDER, "distance", metres,
                               F.floor(F.col("epoch_ms") / 3_600_000))
    block = F.floor(F.col("epoch_ms") / lookback_ms)
    triggers = fired.select("car_id", F.col("epoch_ms").alias("report_epoch_ms"),
                            F.col("distance").alias("_trigger_distance"),
                            F.explode(F.array(block, block - 1)).alias("_blk"))
    readings = moving.select("car_id", "epoch_ms", "distance", "speed",
                             block.alias("_blk"))
    in_range = ((F.col("epoch_ms") > F.col("report_epoch_ms") - lookback_ms)
                & (F.col("epoch_ms") <= F.col("report_epoch_ms")))
    pairs = triggers.join(readings, ["car_id", "_blk"]).where(in_range)
    best = F.max_by(F.struct("speed", "epoch_ms", "distance"),
                    F.struct("speed", -F.col("epoch_ms"), -F.col("distance")))
    return (pairs.groupBy("car_id", "report_epoch_ms", "_trigger_distance")
                 .agg(best.alias("_best"))
                 .select("car_id", "report_epoch_ms", F.col("_best.speed").alias("top_speed"),
                         F.col("_best.epoch_ms").alias("top_epoch_ms"),
                         F.col("_best.distance").alias("top_distance")))


def car_top_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_speed_reports(load_readings(spark, sf_dir))


def export_top_speed(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Write the reports as text lines joined by ', '; the new run replaces
    what readers of the export see."""
    write_text(car_top_speed(spark, sf_dir), path)


def speed_every_n(cars: DataFrame, n: int = 3) -> DataFrame:
    """Truncated mean speed of each ``n`` consecutive readings per car."""
    moving = cars.where(F.col("speed").isNotNull())
    hour_block = F.floor(F.col("epoch_ms") / 3_600_000)
    groups = count_window(moving, ["car_id"], ORDER, n,
                          [F.sum("speed").alias("_sum"), F.max("epoch_ms").alias("last_epoch_ms")],
                          hour_block)
    return groups.select("car_id", "group_no", (F.col("_sum") / n).cast("int").alias("avg_speed"),
                         "last_epoch_ms")


def car_speed_every_three(spark: SparkSession, sf_dir: str) -> DataFrame:
    return speed_every_n(load_readings(spark, sf_dir), 3)


def recent_buffer(cars: DataFrame, tick_ms: int = 100, keep_ms: int = 100) -> DataFrame:
    """Every tick, each car's buffer size and oldest reading, evicting after
    each report the readings at least ``keep_ms`` older than the newest.

    A tick reports when its slot ``[T - tick, T)`` holds a reading.  After
    the report at the previous reporting tick, readings up to that slot's
    newest time minus ``keep_ms`` are gone, so the buffer at ``T`` is the
    readings in ``(M_prev - keep_ms, T)``.  With ``keep_ms <= tick_ms`` a
    reading can sit in at most three buffers: its own slot's tick and the
    next two reporting ticks, so each reading is copied to those candidates,
    tested, and the buffers are plain aggregates.
    """
    if keep_ms > tick_ms:
        raise ValueError("keep_ms must not exceed tick_ms")
    slot = F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(tick_ms)) + tick_ms
    rows = cars.withColumn("tick_ms", slot)
    slots = next_slots(rows.groupBy("car_id", "tick_ms").agg(F.max("epoch_ms").alias("_m")))
    joined = rows.join(slots, ["car_id", "tick_ms"])
    cand = F.array(
        F.col("tick_ms"),
        F.when(F.col("epoch_ms") > F.col("_m") - keep_ms, F.col("_t1")),
        F.when(F.col("epoch_ms") > F.col("_m1") - keep_ms, F.col("_t2")))
    spread = joined.select("car_id", "epoch_ms", "distance", "speed",
                           F.explode(F.array_compact(cand)).alias("report_tick"))
    return (spread.groupBy("car_id", "report_tick")
                  .agg(F.count(F.lit(1)).alias("buffer_size"),
                       F.min(F.struct("epoch_ms", "distance", "speed")).alias("_first"))
                  .select("car_id", F.col("report_tick").alias("tick_ms"), "buffer_size",
                          F.col("_first.epoch_ms").alias("first_epoch_ms"),
                          F.col("_first.speed").alias("first_speed")))


def next_slots(slots: DataFrame, block_ms: int = 3_600_000) -> DataFrame:
    """For each car's slot (``tick_ms``, newest time ``_m``), the next two
    slots' ticks (``_t1``, ``_t2``) and the next slot's newest time (``_m1``).

    The leads are taken per (car, hour block), so a car's slots spread over
    many tasks; a block's last two slots take theirs from the first two
    slots after the block, found with a small window over per-block heads.
    """
    b = slots.withColumn("_blk", F.floor(F.col("tick_ms") / block_ms))
    w = Window.partitionBy("car_id", "_blk").orderBy("tick_ms")
    local = b.select("car_id", "_blk", "tick_ms", "_m",
                     F.lead("tick_ms", 1).over(w).alias("_t1"),
                     F.lead("tick_ms", 2).over(w).alias("_t2"),
                     F.lead("_m", 1).over(w).alias("_m1"))
    heads = (b.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
              .groupBy("car_id", "_blk")
              .agg(F.sort_array(F.collect_list(F.struct("tick_ms", "_m"))).alias("_h")))
    wb = Window.partitionBy("car_id").orderBy("_blk")
    empty = F.array().cast("array<struct<tick_ms:bigint,_m:bigint>>")
    after = F.slice(F.concat(F.coalesce(F.lead("_h", 1).over(wb), empty),
                             F.coalesce(F.lead("_h", 2).over(wb), empty)), 1, 2)
    heads = heads.select("car_id", "_blk", after.alias("_after"))
    first = F.try_element_at("_after", F.lit(1))
    second = F.try_element_at("_after", F.lit(2))
    joined = local.join(heads, ["car_id", "_blk"])
    return joined.select(
        "car_id", "tick_ms", "_m",
        F.coalesce("_t1", first["tick_ms"]).alias("_t1"),
        F.when(F.col("_t1").isNull(), second["tick_ms"])
         .otherwise(F.coalesce("_t2", first["tick_ms"])).alias("_t2"),
        F.coalesce("_m1", first["_m"]).alias("_m1"))


def car_recent_buffer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return recent_buffer(load_readings(spark, sf_dir))


def car_readings_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write readings as text lines (a new run replaces what readers see) and
    read them back."""
    path = work_dir(spark, "car_readings_text")
    write_text(load_readings(spark, sf_dir).select("car_id", "speed", "distance", "epoch_ms"), path)
    return read_text_export(spark, path)


def car_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed readings of the raw car feed."""
    return ingest_car_lines(read_table(spark, sf_dir, "car_lines"))[0]


def car_feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of the car feed that cannot be read, with the reason."""
    return ingest_car_lines(read_table(spark, sf_dir, "car_lines"))[1]
