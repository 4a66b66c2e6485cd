import datetime as dt

from pyspark.sql import functions as F

from streamlens.operators.emission import (chunk_by_count, count_window, cumulate,
                                           emit_every_n, sliding_sum)


def _rows(spark, values, step_s=1):
    t0 = dt.datetime(2026, 3, 2, 13, 0, 0)
    rows = [(1, i, t0 + dt.timedelta(seconds=i * step_s), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key long, n long, ts timestamp, v long")


def test_emission_examples(spark):
    df = _rows(spark, range(1, 8))
    early = emit_every_n(df, ["key"], "ts", 60, ["n"], "v", 3)
    final = emit_every_n(df, ["key"], "ts", 60, ["n"], "v", 3, final=True)
    chunks = chunk_by_count(df, ["key"], "ts", 60, ["n"], "v", 3)
    groups = count_window(df, ["key"], ["n"], 3, [F.sum("v").alias("total")])
    assert [r.total for r in early.orderBy("k").collect()] == [6, 21]
    assert [r.total for r in final.orderBy("k", "is_final").collect()] == [6, 21, 28]
    assert [r.total for r in chunks.orderBy("chunk_no").collect()] == [6, 15, 7]
    assert [r.total for r in groups.orderBy("group_no").collect()] == [6, 15]


def test_cumulate_repeats_quiet_ticks(spark):
    df = _rows(spark, [5, 7, 11], step_s=250)
    out = cumulate(df, ["key"], "ts", 86400, 300, {"total": F.col("v")}).orderBy("tick").collect()
    # Rows at 13:00:00, 13:04:10 and 13:08:20.
    assert [(r.tick.strftime("%H:%M"), r.total) for r in out] == [("13:05", 12), ("13:10", 23)]
    df2 = _rows(spark, [5, 7], step_s=1000)
    out2 = cumulate(df2, ["key"], "ts", 86400, 300, {"total": F.col("v")}).orderBy("tick").collect()
    # Rows at 13:00:00 and 13:16:40: quiet ticks repeat the total.
    assert [r.total for r in out2] == [5, 5, 5, 12]


def test_sliding_sum_counts_each_row_in_every_window(spark):
    df = _rows(spark, [1] * 100)
    out = sliding_sum(df, ["key"], "ts", 60, 5, "v")
    assert out.agg(F.sum("total")).first()[0] == 100 * 12
