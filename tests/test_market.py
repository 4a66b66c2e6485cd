import datetime as dt
from decimal import Decimal

import pytest

from streamlens.plans import market

SQL_CHECKED = {
    "trade_ingest": market.trade_ingest,
    "quote_ingest": market.quote_ingest,
    "trade_minute_volume": market.trade_minute_volume,
    "trade_vwap": market.trade_vwap,
    "minute_bars": market.minute_bars,
    "vwap_deviation": market.vwap_deviation,
    "trade_quote_band_join": market.trade_quote_band_join,
    "fund_flow": market.fund_flow,
    "trade_quote_window_join": market.trade_quote_window_join,
    "trades_without_quotes": market.trades_without_quotes,
    "quotes_without_trades": market.quotes_without_trades,
    "trade_quote_cogroup": market.trade_quote_cogroup,
    "quote_window_summary": market.quote_window_summary,
    "trade_volume_every_n": market.trade_volume_every_n,
    "trade_volume_every_n_and_final": market.trade_volume_every_n_and_final,
    "trade_volume_chunks": market.trade_volume_chunks,
    "turnover_day_to_date": market.turnover_day_to_date,
    "trade_volume_per_ten_rows": market.trade_volume_per_ten_rows,
    "largest_trade_per_minute": market.largest_trade_per_minute,
    "total_traded_volume": market.total_traded_volume,
}


def test_feed_time_example(spark):
    from pyspark.sql import functions as F
    from streamlens.functions.time import feed_timestamp
    row = spark.createDataFrame([("20160728", "93001250"), ("20260230", "93001250"),
                                 ("2026-03-02", "93001250"), ("20160728", "240000000")],
                                "day string, time string") \
        .select(feed_timestamp(F.col("day"), F.col("time")).alias("ts")).collect()
    assert row[0].ts == dt.datetime(2016, 7, 28, 9, 30, 1, 250000)
    assert [r.ts for r in row[1:]] == [None, None, None]


def test_vwap_half_up(spark):
    from pyspark.sql import functions as F
    from streamlens.functions.numeric import ratio_half_up
    out = spark.createDataFrame([(1005, 1000), (1005, 0), (-1005, 1000)], "t long, v long") \
        .select(ratio_half_up(F.col("t"), F.col("v"), 2, 20).alias("r")).collect()
    assert [r.r for r in out] == [Decimal("1.01"), None, Decimal("-1.01")]


def test_ratio_half_up_is_exact_for_large_volumes(spark):
    from pyspark.sql import functions as F
    from streamlens.functions.numeric import ratio_half_up
    pairs = [(21015007, 3000001), (7 * 10**14 + 1, 99_999_989), (35 * 10**7 + 5, 10**8)]
    pairs += [(v * k // 200 + e, v) for v in (30_000_001, 77_777_777) for k in (1401, 999) for e in (-1, 0, 1)]
    out = spark.createDataFrame(pairs, "t long, v long").select(ratio_half_up(F.col("t"), F.col("v"), 2, 20).alias("r"))
    assert [int(r.r * 100) for r in out.collect()] == [(200 * t + v) // (2 * v) for t, v in pairs]


def test_vwap_deviation_example(spark):
    bars = spark.createDataFrame(
        [(1, dt.date(2026, 3, 2), "0920", 50, Decimal("9"), Decimal("9")),
         (1, dt.date(2026, 3, 2), "0925", 100, Decimal("10"), Decimal("10")),
         (1, dt.date(2026, 3, 2), "0930", 100, Decimal("12"), Decimal("11")),
         (1, dt.date(2026, 3, 2), "0931", 200, Decimal("11"), Decimal("11"))],
        "code long, day date, hhmm string, volume long, vwap decimal(24,4), "
        "cumulative_vwap decimal(24,4)")
    out = market.vwap_deviation_of(bars).orderBy("hhmm").collect()
    assert [r.deviation for r in out] == [Decimal("0.0000"), Decimal("0.0000"),
                                          Decimal("1.0000"), Decimal("0.7071")]


def test_fund_flow_example(spark):
    base = dt.datetime(2026, 3, 2, 13, 0, 0)
    def sec(s):
        return base + dt.timedelta(seconds=s)
    trades = [(1, sec(1), 100, 10), (2, sec(2), 99, 20), (3, sec(3), 100, 30), (4, sec(4), 101, 40)]
    quotes = [(1, sec(1), 100), (2, sec(4), 102)]
    t = spark.createDataFrame([(7, s, ts, p, 1, tv, 0, "0", None) for s, ts, p, tv in trades],
                              "code long, seq long, trade_ts timestamp, price long, "
                              "volume long, turnover long, bs_flag int, function_code string, "
                              "local_ts timestamp").withColumn("idx", __import__(
                                  "pyspark.sql.functions", fromlist=["col"]).col("seq"))
    q = spark.createDataFrame([(n, 7, ts, p) for n, ts, p in quotes],
                              "line_no long, code long, quote_ts timestamp, price long")
    out = market.fund_flow_of(market.band_pairs(t, q)).collect()
    assert [(r.first_trade_ts, r.last_trade_ts, r.inflow, r.outflow) for r in out] == \
        [(sec(1), sec(4), 50, 90)]


def test_every_n_examples(spark):
    base = dt.datetime(2026, 3, 2, 13, 0, 0)
    rows = [(1, i, base + dt.timedelta(seconds=i), i, base + dt.timedelta(seconds=i))
            for i in range(1, 8)]
    t = spark.createDataFrame(rows, "code long, seq long, trade_ts timestamp, volume long, "
                                    "local_ts timestamp").selectExpr("*", "seq AS idx")
    early = [r.volume for r in market.volume_every_n(t, 3).orderBy("k").collect()]
    both = [(r.volume, r.is_final) for r in
            market.volume_every_n(t, 3, final=True).orderBy("k", "is_final").collect()]
    chunks = [r.volume for r in market.volume_chunks(t, 3).orderBy("chunk_no").collect()]
    assert early == [6, 21]
    assert both == [(6, False), (21, False), (28, True)]
    assert chunks == [6, 15, 7]
