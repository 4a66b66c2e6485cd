import os

import pytest
from streamlens.plans import cars
from streamlens.streaming.jobs import batch_folder_sink, run_resumable
from streamlens.streaming.stateful import (count_window_stream,
                                           
                                           top_speed_stream, volume_every_n_stream)
from tests.oracle import rows_of, spark_pdf
from tests.test_streaming import split_into_files

ORDER = ["epoch_s", "item_id", "category_id", "behavior"]


def _stream(spark, src, folder, column):
    split_into_files(src, column, folder)
    return spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1) \
        .parquet(folder + "/part*")


def _run(spark, stream, scratch):
    out = scratch + "/out"
    q = run_resumable(stream, batch_folder_sink(out), scratch + "/ck")
    q.awaitTermination()
    return spark.read.parquet(out).drop("batch")


def test_top_speed_stream_equals_batch(spark, sf, scratch):
    src = spark.read.parquet(os.path.join(sf, "car_readings.parquet"))
    got = _run(spark, top_speed_stream(_stream(spark, src, scratch + "/in", "epoch_ms")),
               scratch)
    want = cars.car_top_speed(spark, sf)
    assert rows_of(spark_pdf(got.select(*want.columns))) == rows_of(spark_pdf(want))


def test_count_window_stream_equals_batch(spark, sf, scratch):
    src = spark.read.parquet(os.path.join(sf, "car_readings.parquet"))
    stream = count_window_stream(_stream(spark, src, scratch + "/in", "epoch_ms"), "car_id",
                                 "speed", ["epoch_ms", "distance"], "epoch_ms", 3)
    got = _run(spark, stream, scratch).selectExpr(
        "key AS car_id", "group_no", "CAST(total DIV 3 AS INT) AS avg_speed",
        "last AS last_epoch_ms")
    assert rows_of(spark_pdf(got)) == rows_of(spark_pdf(cars.car_speed_every_three(spark, sf)))


def test_every_n_and_final_stream_equals_batch(spark, sf, scratch):
    from streamlens.plans import market
    trades = market.load_trades(spark, sf)
    split_into_files(trades, "trade_ts", scratch + "/in")
    # A far-future trade closes every window of the real data.
    spark.sql("SELECT -1L AS code, timestamp'2030-01-01 00:00:00' AS trade_ts, 0L AS seq, "
              "0L AS idx, 0L AS price, 0L AS volume, 0L AS turnover, 0 AS bs_flag, "
              "'0' AS function_code, CAST(NULL AS TIMESTAMP) AS local_ts") \
        .write.parquet(scratch + "/in/part9")
    stream = spark.readStream.schema(trades.schema).option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/part*")
    got = _run(spark, volume_every_n_stream(stream, 3), scratch).where("code <> -1")
    want = market.volume_every_n(trades, 3, final=True)
    assert rows_of(spark_pdf(got)) == rows_of(spark_pdf(want.select(*got.columns)))


def test_recent_buffer_stream_equals_batch(spark, sf, scratch):
    from streamlens.streaming.stateful import recent_buffer_stream
    src = spark.read.parquet(os.path.join(sf, "car_readings.parquet"))
    split_into_files(src, "epoch_ms", scratch + "/in")
    # A far-future reading moves the watermark past every real tick.
    spark.createDataFrame([(-1, 0, 0.0, 9_000_000_000_000)], src.schema) \
        .write.parquet(scratch + "/in/part9")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/part*")
    got = _run(spark, recent_buffer_stream(stream), scratch).where("car_id <> -1")
    want = cars.car_recent_buffer(spark, sf)
    assert rows_of(spark_pdf(got.select(*want.columns))) == rows_of(spark_pdf(want))


def test_chunk_by_count_or_time_stream(spark, scratch):
    import time
    from streamlens.streaming.stateful import chunk_by_count_or_time_stream
    spark.createDataFrame([(1, i, i) for i in range(1, 8)], "k long, n long, v long") \
        .write.parquet(scratch + "/in/a")
    stream = spark.readStream.schema("k long, n long, v long").parquet(scratch + "/in/*")
    out = chunk_by_count_or_time_stream(stream, "k", "v", ["n"], 3, 1000)
    q = out.writeStream.format("memory").queryName("chunks").outputMode("append") \
        .option("checkpointLocation", scratch + "/ck").trigger(processingTime="200 milliseconds") \
        .start()
    deadline = time.time() + 30
    while time.time() < deadline and spark.sql("SELECT * FROM chunks").count() < 3:
        time.sleep(0.5)
    q.stop()
    got = [(r.total, r.reason) for r in spark.sql("SELECT * FROM chunks ORDER BY chunk_no").collect()]
    assert got == [(6, "count"), (15, "count"), (7, "time")]


def test_cumulate_stream_final_values(spark, sf, scratch):
    from pyspark.sql import functions as F
    from streamlens.plans import market
    from streamlens.streaming.jobs import cumulate_stream
    trades = market.load_trades(spark, sf)
    split_into_files(trades, "trade_ts", scratch + "/in")
    stream = spark.readStream.schema(trades.schema).option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/part*")
    agg = cumulate_stream(stream, ["code"], "trade_ts", 86400,
                          {"turnover": F.coalesce("turnover", F.lit(0))}, delay="30 days")
    q = agg.writeStream.format("memory").queryName("cum").outputMode("complete") \
        .option("checkpointLocation", scratch + "/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT code, to_date(window_start) AS day, turnover FROM cum")
    want = market.day_to_date(trades).groupBy("code", "day").agg(F.max("turnover").alias("turnover"))
    assert rows_of(spark_pdf(got)) == rows_of(spark_pdf(want))
