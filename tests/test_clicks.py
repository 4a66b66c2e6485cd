import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from streamlens.sources.clicks import CLICK_SCHEMA, read_click_log


def test_sessions_example(spark):
    df = spark.createDataFrame([(1, 1, 1, "pv", t) for t in (0, 6, 13)], CLICK_SCHEMA)
    df = df.selectExpr("*", "timestamp_seconds(epoch_s) AS ts")
    from streamlens.operators.windows import sessions
    out = sessions(df, ["user_id"], "ts", 6).orderBy("session_start").collect()
    assert [(r.session_start.timestamp(), r.session_end.timestamp(), r.cumulative_count)
            for r in out] == [(0, 12, 2), (13, 19, 3)]


def test_click_csv_round_trip(spark, scratch):
    rows = [Row(user_id=1, item_id=2, category_id=None, behavior="pv", epoch_s=3),
            Row(user_id=4, item_id=5, category_id=6, behavior=" pv", epoch_s=None)]
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    (df.write.mode("overwrite").option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).csv(scratch + "/clicks"))
    back = read_click_log(spark, scratch + "/clicks")
    assert sorted(back.collect()) == sorted(df.collect())


def test_sessions_go_on_over_the_hour(spark):
    from streamlens.operators.windows import sessions
    times = [3590, 3596, 3602, 3602, 3608, 7199, 7205, 7212]
    df = spark.createDataFrame([(None, t) for t in times], "k long, t long").selectExpr("k", "timestamp_seconds(t) AS ts")
    out = sessions(df, ["k"], "ts", 6).orderBy("session_start").collect()
    assert [(r.first_ts.timestamp(), r.last_ts.timestamp(), r.row_count, r.cumulative_count) for r in out] == \
        [(3590, 3608, 5, 5), (7199, 7205, 2, 7), (7212, 7212, 1, 8)]


def test_sessions_of_more_rows_take_more_tasks(spark, monkeypatch):
    from streamlens.operators.windows import sessions
    monkeypatch.setattr("streamlens.session.TASK_ROWS", 50)
    df = spark.range(2000).selectExpr("id % 500 AS k", "timestamp_seconds(id * 5) AS ts")
    tasks = sessions(df, ["k"], "ts", 6).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000
    assert len(tasks) > 30 and max(r["count"] for r in tasks) < 200


def lists_between(rows: list[tuple]) -> list[tuple]:
    """The lists found by a walk through each user's rows, where no value comes first."""
    out, open_items = [], {}
    for user, item, _, behavior, at in sorted(rows, key=lambda r: [(v is not None, v) for v in (r[0], r[4], r[1], r[2], r[3])]):
        items = open_items.setdefault(user, [])
        if behavior != "buy":
            items.append(item)
        elif items:
            out.append((user, at, item, items, len(items)))
            open_items[user] = []
    return sorted((r for r in out if r[0] is not None), key=str)
