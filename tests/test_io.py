import os
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.plans import pages
from streamlens.sinks.cells import write_mutations, write_puts
from streamlens.sinks.external import enrich_async, write_concurrent
from streamlens.sources.delimited import ingest_delimited
from streamlens.sources.market import TRADE_SCHEMA, ingest_trades, read_lines, read_trade_csv
from streamlens.streaming.pages import fan_out_page_views


def slow_square(key):
    # A stand-in service made up for the test: slow, and failing on 13.
    time.sleep(0.01)
    if key == 13:
        raise RuntimeError("service error")
    return str(key * key)


def test_enrich_async_ordered_and_failures_null(spark):
    df = spark.range(40).selectExpr("id AS k")
    out = enrich_async(df, "k", lambda: slow_square, capacity=20).collect()
    assert [r.k for r in out] == list(range(40))
    assert {r.k: r.result for r in out}[13] is None
    assert {r.k: r.result for r in out}[7] == "49"
    unordered = enrich_async(df, "k", lambda: slow_square, ordered=False).collect()
    assert sorted(r.k for r in unordered) == list(range(40))


def test_write_concurrent_skip_and_fail(spark, scratch):
    df = spark.range(30).selectExpr("id AS k").repartition(3)

    def make_client():
        def write(row):
            # A stand-in store made up for the test: one file per key.
            if row["k"] == 5:
                raise IOError("write refused")
            with open(os.path.join(scratch, str(row["k"])), "w") as fh:
                fh.write("x")
        return write

    counts = write_concurrent(df, make_client, capacity=4, on_error="skip")
    assert counts == {"written": 29, "skipped": 1}
    assert len(os.listdir(scratch)) == 29
    with pytest.raises(Exception):
        write_concurrent(df, make_client, capacity=4, on_error="fail")


def test_puts_one_per_row_key(spark, sf, scratch):
    cells = pages.page_views_to_cells(spark, sf)

    def make_writer():
        def put(row_key, row_cells):
            with open(os.path.join(scratch, row_key), "w") as fh:
                fh.write(str(len(row_cells)))
        return put

    write_puts(cells, make_writer)
    assert len(os.listdir(scratch)) == cells.select("row_key").distinct().count()


def test_mutations_in_order_per_row(spark, sf, scratch):
    muts = spark.read.parquet(os.path.join(sf, "cell_mutations.parquet"))

    def make_writer():
        def send(m):
            with open(os.path.join(scratch, m["row_key"]), "a") as fh:
                fh.write(f"{m['ts_ms']},{m['mutation_id']}\n")
        return send

    write_mutations(muts, make_writer)
    for name in os.listdir(scratch):
        seen = [tuple(map(int, x.split(","))) for x in open(os.path.join(scratch, name))]
        assert seen == sorted(seen)
    total = sum(len(open(os.path.join(scratch, n)).readlines()) for n in os.listdir(scratch))
    assert total == muts.where(F.col("kind").isNotNull()).count()


def test_delimited_lines(spark):
    schema = T.StructType([T.StructField("code", T.StringType()),
                           T.StructField("ts", T.LongType()),
                           T.StructField("price", T.DoubleType())])
    lines = spark.createDataFrame([("(a,1,2.5,extra)",), ("(b,x,3)",)], "line string")
    out = ingest_delimited(lines, ",", schema, strip="()").collect()
    assert [tuple(r) for r in out] == [("a", 1, 2.5), ("b", None, 3.0)]
    words = spark.createDataFrame([("k1 17",)], "line string")
    kv = ingest_delimited(words, r"\W+", T.StructType([T.StructField("w", T.StringType()),
                                                       T.StructField("n", T.IntegerType())]))
    assert tuple(kv.first()) == ("k1", 17)


def test_trade_csv_round_trip_and_quarantine(spark, sf, scratch):
    raw = spark.read.parquet(os.path.join(sf, "trades.parquet"))
    raw.write.csv(scratch + "/feed")
    back = read_trade_csv(spark, scratch + "/feed")
    assert back.schema == TRADE_SCHEMA
    good, bad = ingest_trades(back)
    good0, bad0 = ingest_trades(raw)
    assert good.count() == good0.count() and bad.count() == bad0.count()
    assert good.count() + bad.count() == raw.count()


def test_quote_lines_from_text(spark, scratch):
    spark.createDataFrame([(" 600000,20260302,93001250,100 \r",), ("#heartbeat",)], "value string") \
        .coalesce(1).write.text(scratch + "/q")
    lines = read_lines(spark, scratch + "/q")
    assert lines.columns == ["line"] and lines.count() == 2


def test_fan_out_writes_both_sinks(spark, sf, scratch):
    views = spark.read.parquet(os.path.join(sf, "page_views.parquet"))
    fan_out_page_views(views, scratch + "/archive", scratch + "/cells")
    assert spark.read.parquet(scratch + "/archive").count() == views.count()
    assert spark.read.parquet(scratch + "/cells").count() == \
        pages.page_views_to_cells(spark, sf).count()


def test_a_slow_request_is_null_at_its_own_deadline(spark):
    import time

    def service():
        def answer(k):
            time.sleep(30 if k == 3 else 0.05)
            return str(k)
        return answer

    start = time.monotonic()
    df = spark.range(40).coalesce(1).selectExpr("id as k")
    out = enrich_async(df, "k", service, capacity=2, timeout_s=1.0).collect()
    assert [r.result for r in out] == [None if k == 3 else str(k) for k in range(40)]
    assert time.monotonic() - start < 25


def test_large_distances_are_written_in_plain_digits(spark):
    from streamlens.sinks.text import text_line
    rows = [(12345678.9, "12345678.9"), (1e7, "10000000.0"), (0.00012, "0.00012"), (5.25, "5.25"), (None, "null")]
    got = spark.createDataFrame(rows, "d double, wanted string")
    assert all(r.line == r.wanted for r in got.select(text_line(got.select("d")).alias("line"), "wanted").collect())
