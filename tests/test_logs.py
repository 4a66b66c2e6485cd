import datetime as dt

import pytest

from streamlens.operators.lateness import lateness_labels


def _events(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(0, 1, t0 + dt.timedelta(seconds=10), {"url": "/a", "status": "200", "rt": "50"}),
            (0, 2, t0 + dt.timedelta(seconds=40), {"url": "/a", "status": "500", "rt": "150"}),
            (0, 3, t0 + dt.timedelta(seconds=65), {"url": "/a", "status": "200", "rt": "200"}),
            (0, 4, t0 + dt.timedelta(seconds=90), {"status": "404"})]
    return spark.createDataFrame(
        [(p, o, ts, ts, c) for p, o, ts, c in rows],
        "topic_partition int, msg_offset long, msg_ts timestamp, event_ts timestamp, "
        "content map<string,string>")


def _rules(spark, filters, groupby, periods):
    return spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 1), None, 1, groupby, filters, periods)],
        "version long, valid_from timestamp, valid_to timestamp, rule_id int, "
        "groupby array<string>, filters array<struct<name:string,operation:string,"
        "value:string>>, periods array<long>")


def test_lateness_example(spark):
    rows = [(0, i, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s))
            for i, s in enumerate([1, 25, 2, 21])]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, event_ts timestamp")
    out = lateness_labels(df, window_s=10, delay_s=0).orderBy("msg_offset").collect()
    assert [r.is_late for r in out] == [False, False, True, False]


MINUTE_TOTALS = ("rule_id int, dims array<string>, periods array<long>, minute timestamp, key_hash string, rt double, "
                 "cnt long, success_count long")
