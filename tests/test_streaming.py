import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamlens.plans import cells, pages, words
from streamlens.sinks.hours import add_to_hours, read_hours
from streamlens.streaming.jobs import (counter_totals_stream,
                                        run_resumable,
                                        window_join_stream,
                                       windowed_counts_stream)
from streamlens.streaming.pages import (decodable, ingest_page_views_stream, load_cells_stream,
                                        load_page_views_stream)
from tests.conftest import data_dir
from tests.oracle import rows_of, spark_pdf


def split_into_files(df, column, folder, parts=3):
    """Write ``df`` as ``parts`` files cut at quantiles of ``column``."""
    numeric = F.col(column)
    if df.schema[column].dataType.simpleString() == "timestamp":
        numeric = F.unix_micros(column)
    qs = df.select(numeric.alias("_q")).approxQuantile("_q", [i / parts for i in range(1, parts)],
                                                       0.0)
    bounds = [None, *qs, None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (numeric > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (numeric <= bounds[i + 1])
        if i == 0:
            cond = cond | numeric.isNull()
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part{i}")


def split_in_arrival_order(spark, table, folder, parts=4):
    """Write a one-file table as ``parts`` files, cut in the order of its rows."""
    rows = pq.read_table(table)
    size = -(-rows.num_rows // parts)
    for i in range(parts):
        os.makedirs(f"{folder}/part{i}")
        pq.write_table(rows.slice(i * size, size), f"{folder}/part{i}/rows.parquet")
    schema = spark.read.parquet(table).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")


def stop_after_a_batch(query):
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    assert query.exception() is None
    query.stop()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_view_streams_equal_their_batch_jobs(spark, scratch, scale):
    tables = data_dir(scale)
    viewed = split_in_arrival_order(spark, f"{tables}/page_views.parquet", scratch + "/in")
    load_page_views_stream(spark, viewed, scratch + "/table", scratch + "/c1").awaitTermination()
    load_cells_stream(viewed, scratch + "/cells", scratch + "/c2", forget_after="9 days").awaitTermination()
    source = decodable(spark.read.parquet(f"{tables}/page_views.parquet"))
    events = spark.read.parquet(scratch + "/table")
    assert events.count() == events.select("event_id").distinct().count() == source.select("event_id").distinct().count()
    wanted = pages.page_view_cells(source)
    assert rows_of(spark_pdf(spark.read.parquet(scratch + "/cells").select(*wanted.columns))) == rows_of(spark_pdf(wanted))


def test_cells_stream_replaces_a_half_written_batch(spark, sf, scratch):
    viewed = split_in_arrival_order(spark, f"{sf}/page_views.parquet", scratch + "/in")
    stop_after_a_batch(load_cells_stream(viewed, scratch + "/cells", scratch + "/ck", {"processingTime": "0 seconds"}))
    done = max(int(n.removeprefix("batch=")) for n in os.listdir(scratch + "/cells"))
    # A crash in the batch after that: some of its cells are there, the marker of a finished write is not.
    wanted = pages.page_view_cells(decodable(spark.read.parquet(f"{sf}/page_views.parquet")))
    written = spark.read.parquet(scratch + "/cells").select("row_key")
    half = f"{scratch}/cells/batch={done + 1:012d}"
    wanted.join(written, "row_key", "left_anti").limit(100).select(*wanted.columns).write.parquet(half)
    os.rename(f"{half}/_SUCCESS", f"{scratch}/marker")
    load_cells_stream(viewed, scratch + "/cells", scratch + "/ck").awaitTermination()
    got = spark.read.parquet(scratch + "/cells").select(*wanted.columns)
    assert rows_of(spark_pdf(got)) == rows_of(spark_pdf(wanted))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_view_message_stream_resumes_and_equals_its_batch_jobs(spark, scratch, scale):
    tables = data_dir(scale)
    messages = split_in_arrival_order(spark, f"{tables}/page_view_messages.parquet", scratch + "/in")
    stop_after_a_batch(ingest_page_views_stream(messages, scratch + "/out", scratch + "/ck", {"processingTime": "0 seconds"}))
    ingest_page_views_stream(messages, scratch + "/out", scratch + "/ck").awaitTermination()
    for side, wanted in (("views", pages.page_view_ingest(spark, tables)), ("quarantine", pages.page_view_quarantine(spark, tables))):
        got = spark.read.parquet(f"{scratch}/out/{side}").select(*wanted.columns)
        assert wanted.count() > 0 and rows_of(spark_pdf(got)) == rows_of(spark_pdf(wanted))


def _ticks(spark, folder, side, secs, closing=False):
    t0 = dt.datetime(2026, 3, 2, 13, 0, 0)
    rows = [(1, i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    if closing:
        rows.append((9, 99, t0 + dt.timedelta(hours=5)))
    spark.createDataFrame(rows, "code long, n long, ts timestamp").write.parquet(
        f"{folder}/{side}/{'z' if closing else 'a'}")


@pytest.mark.parametrize("how,expected", [
    ("inner", 7), ("left_only", 2), ("right_only", 2)])
def test_window_join_stream_example(spark, scratch, how, expected):
    trades = [1.82, 1.26, 2.98, 3.12, 4.33, 5.57, 5.99, 14, 20]
    quotes = [1, 4, 7, 16]
    _ticks(spark, scratch, "l", trades)
    _ticks(spark, scratch, "r", quotes)

    def read(side):
        return spark.readStream.schema("code long, n long, ts timestamp").parquet(
            f"{scratch}/{side}/*")

    joined = window_join_stream(read("l"), read("r"), ["code"], 3, "ts", "ts", how)
    q = joined.writeStream.format("memory").queryName("j_" + how) \
        .option("checkpointLocation", scratch + "/ck").start()
    q.processAllAvailable()
    _ticks(spark, scratch, "l", [], closing=True)
    _ticks(spark, scratch, "r", [], closing=True)
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    assert spark.sql(f"SELECT * FROM j_{how} WHERE code = 1").count() == expected


def test_late_rows_dropped_only_when_window_closed(spark, scratch):
    t0 = dt.datetime(2026, 3, 2)
    # Spark drops a row only when it is behind the watermark of the previous
    # micro-batch, so one batch (26) separates the jump to 25 from the late row 2.
    for i, s in enumerate([1, 25, 26, 2, 21]):
        spark.createDataFrame([(t0 + dt.timedelta(seconds=s),)], "ts timestamp") \
            .coalesce(1).write.parquet(f"{scratch}/in/f{i}")
        # Distinct modification times fix the order in which the stream reads the files.
        for name in os.listdir(f"{scratch}/in/f{i}"):
            os.utime(f"{scratch}/in/f{i}/{name}", (1_700_000_000 + 10 * i,) * 2)
    stream = spark.readStream.schema("ts timestamp").option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/f*")
    counts = windowed_counts_stream(stream, "ts", 10, "0 seconds")
    q = counts.writeStream.format("memory").queryName("late_counts").outputMode("update") \
        .option("checkpointLocation", scratch + "/ck").start()
    q.processAllAvailable()
    q.stop()
    got = {r.window_start.second: r.event_count
           for r in spark.sql("SELECT * FROM late_counts").collect()}
    assert got[0] == 1 and got[20] == 3


def test_counter_stream_replay_adds_nothing(spark, sf, scratch):
    src = spark.read.parquet(os.path.join(sf, "cell_mutations.parquet"))
    split_into_files(src, "mutation_id", scratch + "/in")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/part*")

    def sink(df, batch_id):
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{scratch}/out/b={batch_id:06d}")

    first = {"processingTime": "0 seconds"}
    q = run_resumable(counter_totals_stream(stream), sink, scratch + "/ck", first, "update")
    q.processAllAvailable()
    q.stop()
    q = run_resumable(counter_totals_stream(stream), sink, scratch + "/ck", None, "update")
    q.awaitTermination()
    from pyspark.sql import Window
    rows = spark.read.parquet(scratch + "/out")
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.col("batch_id").desc())
    final = rows.withColumn("_r", F.row_number().over(w)).where("_r = 1") \
        .select("row_key", "family", "qualifier", "total", "increments")
    assert rows_of(spark_pdf(final)) == rows_of(spark_pdf(cells.cell_counters(spark, sf)))


def test_a_batch_reads_only_its_hours(spark, scratch):
    like = spark.sql("select timestamp_seconds(0) ts, 1L n")
    for batch, hours in enumerate([(1, 2), (2, 3), (2, 3)]):
        add_to_hours(spark.createDataFrame([(dt.datetime(1970, 1, 1, h), batch) for h in hours], like.schema), "ts", scratch + "/h", batch)
    # A batch that runs again replaces its own part alone.
    add_to_hours(spark.createDataFrame([(dt.datetime(1970, 1, 1, 2), 50)], like.schema), "ts", scratch + "/h", 1)
    read = read_hours(spark, scratch + "/h", [[2], range(7, 10**12)], like)
    assert sorted(r.n for r in read.collect()) == [0, 2, 50]
    assert all("hour=2" in f for f in read.inputFiles())
    assert read_hours(spark, scratch + "/none", [[2]], like).count() == 0


def test_warehouse_stream_inserts_each_event_once(spark, sf, scratch):
    src = spark.read.parquet(os.path.join(sf, "page_views.parquet"))
    split_into_files(src, "nginx_time_ms", scratch + "/in")
    # The first part again: every event in it is already in the table.
    spark.read.parquet(scratch + "/in/part0").write.parquet(scratch + "/in/part3")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/part*")
    q = load_page_views_stream(spark, stream, scratch + "/table", scratch + "/ck")
    q.awaitTermination()
    got = spark.read.parquet(scratch + "/table").select(*pages.page_views_to_warehouse(
        spark, sf).columns)
    assert rows_of(spark_pdf(got)) == rows_of(spark_pdf(pages.page_views_to_warehouse(spark, sf)))


def test_filtered_union_sql_on_streams(spark, sf, scratch):
    src = spark.read.parquet(os.path.join(sf, "lineitem.parquet"))
    split_into_files(src, "l_orderkey", scratch + "/in")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1) \
        .parquet(scratch + "/in/part*")
    out = words.filtered_union_of(spark, stream)
    q = out.writeStream.format("memory").queryName("fu").option(
        "checkpointLocation", scratch + "/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT * FROM fu")
    assert rows_of(spark_pdf(got)) == rows_of(spark_pdf(words.filtered_union_sql(spark, sf)))
