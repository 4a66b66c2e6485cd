import os

import pandas as pd
import pytest

from streamlens.plans import cars, pages
from streamlens.plans.sql import statement
from streamlens.sinks.batches import write_batches
from tests.oracle import assert_same, rows_of, spark_pdf

SQL_CHECKED = {
    "app_views_sliding": pages.app_views_sliding,
    "five_minute_page_views": pages.five_minute_page_views,
    "daily_app_views_local": pages.daily_app_views_local,
    "page_views_to_warehouse": pages.page_views_to_warehouse,
    "page_views_to_cells": pages.page_views_to_cells,
    "page_view_batches": pages.page_view_batches,
    "page_views_fan_out": pages.page_views_fan_out,
    "car_speed_every_three": cars.car_speed_every_three,
    "car_readings_text_export": cars.car_readings_text_export,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_matches_sql(spark, sf, name):
    assert_same(SQL_CHECKED[name](spark, sf), statement(name), sf)


def brute_top_speed(df: pd.DataFrame) -> pd.DataFrame:
    out = []
    df = df[df.speed.notna()].sort_values(["car_id", "epoch_ms", "distance"])
    for car, g in df.groupby("car_id"):
        anchor = None
        for r in g.itertuples():
            if anchor is None:
                anchor = r.distance
                continue
            if r.distance > anchor + 50:
                win = g[(g.epoch_ms > r.epoch_ms - 10000) & (g.epoch_ms <= r.epoch_ms)]
                best = win.sort_values(["speed", "epoch_ms", "distance"],
                                       ascending=[False, True, True]).iloc[0]
                out.append((car, r.epoch_ms, int(best.speed), best.epoch_ms, best.distance))
                anchor = r.distance
    return pd.DataFrame(out, columns=["car_id", "report_epoch_ms", "top_speed",
                                      "top_epoch_ms", "top_distance"])


def brute_buffer(df: pd.DataFrame) -> pd.DataFrame:
    out = []
    for car, g in df.sort_values(["car_id", "epoch_ms", "distance"]).groupby("car_id"):
        recs = list(g.itertuples())
        ticks = sorted({r.epoch_ms - r.epoch_ms % 100 + 100 for r in recs})
        buf, i = [], 0
        for t in ticks:
            while i < len(recs) and recs[i].epoch_ms < t:
                buf.append(recs[i])
                i += 1
            first = min(buf, key=lambda r: (r.epoch_ms, r.distance))
            speed = None if pd.isna(first.speed) else int(first.speed)
            out.append((car, t, len(buf), first.epoch_ms, speed))
            newest = max(r.epoch_ms for r in buf)
            buf = [r for r in buf if r.epoch_ms > newest - 100]
    return pd.DataFrame(out, columns=["car_id", "tick_ms", "buffer_size", "first_epoch_ms",
                                      "first_speed"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_speed_matches_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_pdf(cars.car_top_speed(spark, folder))
    want = brute_top_speed(pd.read_parquet(os.path.join(folder, "car_readings.parquet")))
    assert len(want) > 0
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recent_buffer_matches_simulation(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_pdf(cars.car_recent_buffer(spark, folder))
    want = brute_buffer(pd.read_parquet(os.path.join(folder, "car_readings.parquet")))
    assert rows_of(got) == rows_of(want)


def test_top_speed_example(spark):
    rows = [(1, 50, 0.0, 0), (1, 60, 30.0, 4000), (1, 55, 50.0, 8000), (1, 40, 51.0, 12000),
            (1, 45, 90.0, 16000), (1, 30, 102.0, 22000)]
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, epoch_ms long")
    out = cars.top_speed_reports(df).orderBy("report_epoch_ms").collect()
    assert [(r.report_epoch_ms, r.top_speed) for r in out] == [(12000, 60), (22000, 45)]


def test_every_three_example(spark):
    rows = [(1, s, float(i), i * 1000) for i, s in enumerate([3, 5, 7, 4, 2])]
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, epoch_ms long")
    assert [r.avg_speed for r in cars.speed_every_n(df, 3).collect()] == [5]


def test_write_batches_writes_each_batch_once(spark, scratch):
    out_dir = scratch

    def writer(key, batch_no, rows):
        with open(os.path.join(out_dir, f"{key[0]}-{batch_no}"), "w") as fh:
            fh.write("\n".join(str(r["n"]) for r in rows))

    df = spark.range(2500).selectExpr("id % 2 AS app", "id AS n")
    write_batches(df, ["app"], ["n"], 1000, writer)
    sizes = {f: len(open(os.path.join(out_dir, f)).read().split("\n"))
             for f in os.listdir(out_dir)}
    assert sizes == {"0-1": 1000, "0-2": 250, "1-1": 1000, "1-2": 250}


def test_slot_leads_do_not_depend_on_block_size(spark, sf):
    from pyspark.sql import functions as F
    rows = spark.read.parquet(os.path.join(sf, "car_readings.parquet"))
    slots = rows.withColumn("tick_ms", F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(100)) + 100) \
        .groupBy("car_id", "tick_ms").agg(F.max("epoch_ms").alias("_m"))
    small = spark_pdf(cars.next_slots(slots, block_ms=1000))
    large = spark_pdf(cars.next_slots(slots))
    assert rows_of(small) == rows_of(large)


def test_text_export_second_write_replaces_first(spark, scratch):
    from streamlens.sinks.text import read_text_export, write_text
    first = spark.createDataFrame([(1, None, 2.5, 10)], "a int, b int, c double, d long")
    second = spark.createDataFrame([(7, 8, 30.0, 9)], "a int, b int, c double, d long")
    write_text(first, scratch + "/export")
    assert [r.line for r in read_text_export(spark, scratch + "/export").collect()] == \
        ["1, null, 2.5, 10"]
    write_text(second, scratch + "/export")
    assert [r.line for r in read_text_export(spark, scratch + "/export").collect()] == \
        ["7, 8, 30.0, 9"]
