"""Market jobs over the trade and quote feeds.

Trades are the valid rows of the trade feed (repeats kept); quotes the valid
quote lines.  Windows are epoch-aligned and half-open.  Arrival order within
a feed is ``idx, seq``.  Money ratios are exact decimals rounded half-up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.numeric import ratio_half_up
from streamlens.functions.time import utc_date, utc_hhmm
from streamlens.operators.emission import chunk_by_count, cumulate, emit_every_n
from streamlens.operators.joins import window_cogroup, window_join, with_window_start
from streamlens.operators.ranking import max_row_by
from streamlens.operators.sequences import global_ordinal, keyed_prefix
from streamlens.operators.windows import tumble
from streamlens.session import read_table, stored, work_dir
from streamlens.sources.market import TRADE_COLUMNS, ingest_quotes, ingest_trades, parse_trades

ARRIVAL = ["idx", "seq"]


def load_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_trades(read_table(spark, sf_dir, "trades"))[0]


def load_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_quotes(read_table(spark, sf_dir, "quote_lines"))[0]


def trade_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed trades with event and arrival timestamps."""
    return load_trades(spark, sf_dir)


def quote_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quotes parsed from raw lines."""
    return load_quotes(spark, sf_dir)


def trade_minute_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Volume per code and minute, labelled with the first-arrived trade's time."""
    out = tumble(load_trades(spark, sf_dir), ["code"], "trade_ts", 60,
                 [F.sum("volume").alias("volume"),
                  F.min_by("trade_ts", F.struct(*ARRIVAL)).alias("first_trade_ts")])
    return out.select("code", F.col("window_start").alias("minute_start"), "volume",
                      "first_trade_ts")


def trade_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """VWAP per code over 15-second windows of the arrival clock."""
    trades = load_trades(spark, sf_dir).where(
        F.col("local_ts").isNotNull() & F.col("turnover").isNotNull())
    out = tumble(trades, ["code"], "local_ts", 15,
                 [F.sum("turnover").alias("turnover"), F.sum("volume").alias("volume")])
    return out.select("code", "window_start", "window_end", "turnover", "volume",
                      ratio_half_up(F.col("turnover"), F.col("volume"), 2, 20).alias("vwap"))


def minute_bars_of(trades: DataFrame, by_code: bool = False) -> DataFrame:
    """One-minute bars per code and day with minute and day-to-date VWAP.

    ``by_code`` shuffles the (few) bars once by code, which then serves every
    later window keyed by code, as the deviation job needs.
    """
    bars = (trades.where(F.col("turnover").isNotNull())
                  .groupBy("code", utc_date(F.col("trade_ts")).alias("day"),
                           utc_hhmm(F.col("trade_ts")).alias("hhmm"))
                  .agg(F.sum("volume").alias("volume"), F.sum("turnover").alias("_turnover")))
    if by_code:
        bars = bars.repartition("code")
    day = Window.partitionBy("code", "day").orderBy("hhmm").rowsBetween(
        Window.unboundedPreceding, 0)
    return bars.select(
        "code", "day", "hhmm", "volume",
        ratio_half_up(F.col("_turnover"), F.col("volume"), 4, 24).alias("vwap"),
        ratio_half_up(F.sum("_turnover").over(day), F.sum("volume").over(day), 4, 24)
        .alias("cumulative_vwap"))


def minute_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return minute_bars_of(load_trades(spark, sf_dir))


def vwap_deviation_of(bars: DataFrame) -> DataFrame:
    """Volume-weighted deviation of bar VWAPs around the current cumulative VWAP.

    A pre-open bar (before 09:30) restarts the history.  The deviation uses
    running sums of v, v*d and v*d^2 with d the bar VWAP minus the history's
    first VWAP, which keeps the subtraction well conditioned.
    """
    by_code = Window.partitionBy("code").orderBy("day", "hhmm")
    pre = F.col("hhmm") < "0930"
    seg = bars.withColumn("_seg", F.sum(F.when(pre, 1).otherwise(0)).over(
        by_code.rowsBetween(Window.unboundedPreceding, 0)))
    hist = Window.partitionBy("code", "_seg").orderBy("day", "hhmm").rowsBetween(
        Window.unboundedPreceding, 0)
    p = F.col("vwap").cast("double")
    v = F.when(F.col("vwap").isNotNull(), F.col("volume")).cast("double")
    seg = seg.withColumn("_c", F.first(p, ignorenulls=True).over(hist))
    d = p - F.col("_c")
    sv = F.sum(v).over(hist)
    svd = F.sum(v * d).over(hist)
    svdd = F.sum(v * d * d).over(hist)
    a = F.col("cumulative_vwap").cast("double") - F.col("_c")
    var = (F.col("_svdd") - F.lit(2) * a * F.col("_svd") + a * a * F.col("_sv")) / F.col("_sv")
    dev = F.round(F.sqrt(F.greatest(var, F.lit(0.0))), 4).cast("decimal(24,4)")
    out = (seg.withColumn("_sv", sv).withColumn("_svd", svd).withColumn("_svdd", svdd)
              .withColumn("deviation",
                          F.when(pre, F.lit(0).cast("decimal(24,4)"))
                           .when((F.col("_sv") > 0) & F.col("cumulative_vwap").isNotNull(), dev)))
    return out.select("code", "day", "hhmm", "deviation")


def vwap_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vwap_deviation_of(minute_bars_of(load_trades(spark, sf_dir), by_code=True))


def _trade_side(trades: DataFrame) -> DataFrame:
    return trades.select("code", "seq", "trade_ts", F.col("price").alias("trade_price"),
                         "turnover")


def _quote_side(quotes: DataFrame) -> DataFrame:
    return quotes.select("code", "line_no", "quote_ts", F.col("price").alias("quote_price"))


PAIR_COLUMNS = ["code", "window_start", "seq", "trade_ts", "trade_price", "turnover",
                "line_no", "quote_ts", "quote_price"]


def band_pairs(trades: DataFrame, quotes: DataFrame, size_s: int = 10,
               band_s: int = 3) -> DataFrame:
    """Every quote of the same code and window at most ``band_s`` before a trade."""
    lag = F.unix_micros("trade_ts") - F.unix_micros("quote_ts")
    pairs = window_join(_trade_side(trades), _quote_side(quotes), ["code"], size_s,
                        "trade_ts", "quote_ts", "inner",
                        (lag >= 0) & (lag <= band_s * 1_000_000))
    return pairs.select(*PAIR_COLUMNS)


def trade_quote_band_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    return band_pairs(load_trades(spark, sf_dir), load_quotes(spark, sf_dir))


def fund_flow_of(pairs: DataFrame) -> DataFrame:
    """Inflow and outflow per code and window from trade/quote pairs.

    The direction of a pair is the sign of trade minus quote price; an equal
    price keeps the previous direction, and each window starts as inflow.
    """
    w = (Window.partitionBy("code", "window_start")
         .orderBy("trade_ts", "seq", "quote_ts", "line_no")
         .rowsBetween(Window.unboundedPreceding, 0))
    sign = F.signum(F.col("trade_price") - F.col("quote_price"))
    direction = F.coalesce(F.last(F.when(sign != 0, sign), ignorenulls=True).over(w),
                           F.lit(1.0))
    money = F.coalesce(F.col("turnover"), F.lit(0))
    return (pairs.withColumn("_dir", direction)
                 .groupBy("code", "window_start")
                 .agg(F.min("trade_ts").alias("first_trade_ts"),
                      F.max("trade_ts").alias("last_trade_ts"),
                      F.sum(F.when(F.col("_dir") > 0, money).otherwise(0)).alias("inflow"),
                      F.sum(F.when(F.col("_dir") < 0, money).otherwise(0)).alias("outflow")))


def fund_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fund_flow_of(trade_quote_band_join(spark, sf_dir))


def trade_quote_window_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every trade and quote of one code in the same 3-second window."""
    pairs = window_join(_trade_side(load_trades(spark, sf_dir)),
                        _quote_side(load_quotes(spark, sf_dir)), ["code"], 3,
                        "trade_ts", "quote_ts")
    return pairs.select(*PAIR_COLUMNS)


def trades_without_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    trades = load_trades(spark, sf_dir).select("code", "seq", "trade_ts", "price", "volume")
    quotes = load_quotes(spark, sf_dir).select("code", "quote_ts")
    out = window_join(trades, quotes, ["code"], 3, "trade_ts", "quote_ts", "left_anti")
    return out.select("code", "window_start", "seq", "trade_ts", "price", "volume")


def quotes_without_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    quotes = load_quotes(spark, sf_dir)
    trades = load_trades(spark, sf_dir).select("code", "trade_ts")
    out = window_join(quotes, trades, ["code"], 3, "quote_ts", "trade_ts", "left_anti")
    return out.select("code", "window_start", "line_no", "quote_ts", "price")


def trade_quote_cogroup(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = window_cogroup(load_trades(spark, sf_dir), load_quotes(spark, sf_dir), ["code"], 3,
                         "trade_ts", "quote_ts", "seq", "line_no",
                         "trade_seqs", "quote_line_nos")
    return out.select("code", "window_start", "trade_seqs", "quote_line_nos",
                      F.size("trade_seqs").alias("trade_count"),
                      F.size("quote_line_nos").alias("quote_count"))


def quote_window_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = tumble(load_quotes(spark, sf_dir), ["code"], "quote_ts", 3,
                 [F.count(F.lit(1)).alias("quote_count"), F.min("quote_ts").alias("first_ts"),
                  F.max("quote_ts").alias("last_ts")])
    return out.select("code", "window_start", "window_end", "quote_count", "first_ts",
                      "last_ts")


def volume_every_n(trades: DataFrame, n: int = 10, final: bool = False) -> DataFrame:
    """Running minute volume after every ``n``th trade (plus a final row)."""
    return emit_every_n(trades, ["code"], "trade_ts", 60, ARRIVAL, "volume", n, final,
                        "volume")


def trade_volume_every_n(spark: SparkSession, sf_dir: str) -> DataFrame:
    return volume_every_n(load_trades(spark, sf_dir), 10)


def trade_volume_every_n_and_final(spark: SparkSession, sf_dir: str) -> DataFrame:
    return volume_every_n(load_trades(spark, sf_dir), 10, final=True)


def volume_chunks(trades: DataFrame, n: int = 10) -> DataFrame:
    """Volume per chunk of ``n`` trades in each code's arrival-clock minute."""
    return chunk_by_count(trades.where(F.col("local_ts").isNotNull()), ["code"], "local_ts",
                          60, ARRIVAL, "volume", n, "volume")


def trade_volume_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return volume_chunks(load_trades(spark, sf_dir))


def day_to_date(trades: DataFrame, tick_s: int = 300) -> DataFrame:
    """Day-to-date turnover and trade count per code at every tick of the day."""
    out = cumulate(trades, ["code"], "trade_ts", 86400, tick_s,
                   {"turnover": F.coalesce("turnover", F.lit(0)),
                    "trade_count": F.lit(1).cast("long")})
    return out.select("code", utc_date(F.col("window_start")).alias("day"), "tick", "turnover",
                      "trade_count")


def turnover_day_to_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return day_to_date(load_trades(spark, sf_dir))


def volume_per_rows(trades: DataFrame, n: int = 10) -> DataFrame:
    """Volume of every ``n`` consecutive trades in global arrival order."""
    ordered = global_ordinal(trades.select("idx", "seq", "volume"), ARRIVAL, "idx",
                             out="_pos")
    return (ordered.withColumn("group_no", F.floor((F.col("_pos") - 1) / n) + 1)
                   .groupBy("group_no")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("volume").alias("volume"),
                        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"))
                   .where(F.col("_n") == n).drop("_n"))


def trade_volume_per_ten_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return volume_per_rows(load_trades(spark, sf_dir), 10)


def largest_trade_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    trades = with_window_start(load_trades(spark, sf_dir), "trade_ts", 60, "minute_start")
    return max_row_by(trades, ["code", "minute_start"],
                      [F.col("volume"), -F.col("idx"), -F.col("seq")],
                      ["seq", "idx", "trade_ts", "price", "volume"])


TOTALS_SCHEMA = T.StructType([
    T.StructField("total_volume", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("quarantined_rows", T.LongType()),
])


def ingest_with_totals(raw: DataFrame, out_dir: str) -> tuple[int | None, int, int]:
    """Write ingested trades and the quarantine in one pass; return totals.

    The totals are Spark observed metrics of that same write, so the input is
    read once.  Valid rows land in ``out_dir/status=valid``, rejects in
    ``out_dir/status=quarantined``.
    """
    parsed = parse_trades(raw)
    ok = F.col("reject_reason").isNull()
    obs = Observation("trade_ingest")
    observed = parsed.observe(
        obs, F.sum(F.when(ok, F.col("volume"))).alias("total_volume"),
        F.count(F.when(ok, 1)).alias("total_rows"),
        F.count(F.when(~ok, 1)).alias("quarantined_rows"))
    status = F.when(ok, F.lit("valid")).otherwise(F.lit("quarantined"))
    (observed.withColumn("status", status)
             .select(*TRADE_COLUMNS, *[c for c in raw.columns if c not in TRADE_COLUMNS],
                     "reject_reason", "status")
             .write.partitionBy("status").parquet(out_dir))
    m = obs.get
    return m["total_volume"], m["total_rows"], m["quarantined_rows"]


def total_traded_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals gathered while the ingested trades are written."""
    totals = ingest_with_totals(read_table(spark, sf_dir, "trades"),
                                work_dir(spark, "trade_ingest"))
    return spark.createDataFrame([totals], TOTALS_SCHEMA)


def trade_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw trade rows whose day or time cannot be read, with the reason."""
    return ingest_trades(read_table(spark, sf_dir, "trades"))[1]


def quote_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quote lines that cannot be parsed: line number, raw text and reason."""
    return ingest_quotes(read_table(spark, sf_dir, "quote_lines"))[1]


def slippage_of(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """What trades cost or gained against the latest quote before each, per code and UTC day.

    Trades and quotes form one sequence per code and day, in which the running
    maximum of (time, line) is the quote in force; blocks of a quarter of an
    hour spread a busy code.
    """
    bought = F.col("bs_flag") == 66
    dealt = trades.where(F.col("bs_flag").isin(66, 83) & ~F.col("function_code").eqNullSafe("C"))
    both = quotes.select("code", F.col("quote_ts").alias("at"), F.struct("quote_ts", "line_no", "price").alias("quote"),
                         F.lit(0).alias("sign")).unionByName(
        dealt.select("code", F.col("trade_ts").alias("at"), "price", "volume",
                     F.when(bought, 1).otherwise(-1).alias("sign")), allowMissingColumns=True)
    priced = keyed_prefix(both.withColumn("day", utc_date(F.col("at"))), ["code", "day"], ["at", F.abs("sign")],
                          F.floor(F.unix_seconds("at") / 900), F.col("quote"), "max", True, "latest").where("sign <> 0")
    quoted = F.col("latest").isNotNull()
    gap = F.col("sign") * F.col("volume") * (F.col("price") - F.col("latest.price"))
    return priced.groupBy("code", "day").agg(
        F.count(F.lit(1)).alias("trade_count"), F.count_if(~quoted).alias("unquoted_count"),
        F.coalesce(F.sum(F.when(quoted, F.col("volume"))), F.lit(0)).alias("volume"),
        F.coalesce(F.sum(gap), F.lit(0)).alias("slippage"))


def trade_slippage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Execution report: trades against the latest quote before each of them."""
    return slippage_of(load_trades(spark, sf_dir), load_quotes(spark, sf_dir))


TICK_S = 300
#: The ticks of a day, in seconds: every five minutes in which the exchange was open before.
SESSIONS = ((34_500, 41_400), (47_100, 54_000))


def tick_returns(trades: DataFrame) -> DataFrame:
    """Each code's return over the five minutes before every tick: ``code``, ``tick`` (epoch seconds), ``ret``.

    A slot's last trade is the price from the slot's end until the next slot
    with a trade, within the day.
    """
    dealt = trades.where((F.col("price") > 0) & ~F.col("function_code").eqNullSafe("C"))
    end = (F.floor(F.unix_seconds("trade_ts") / TICK_S) + 1) * TICK_S
    day = F.floor(F.unix_seconds("trade_ts") / 86_400) * 86_400
    slots = dealt.groupBy("code", day.alias("day"), end.alias("since")).agg(
        F.max_by("price", F.struct("trade_ts", "idx", "seq")).alias("price"))
    in_day = Window.partitionBy("code", "day").orderBy("since")
    close = F.greatest(F.col("since"), F.col("day") + SESSIONS[-1][1])
    until = F.coalesce(F.lead("since").over(in_day) - TICK_S, close)
    priced = slots.withColumn("until", until).select(
        "code", "day", "price", F.explode(F.sequence("since", "until", F.lit(TICK_S).cast("long"))).alias("tick"))
    before = F.lag("price").over(Window.partitionBy("code", "day").orderBy("tick"))
    at = F.col("tick") - F.col("day")
    is_tick = at.between(*SESSIONS[0]) | at.between(*SESSIONS[1])
    return priced.withColumn("ret", F.col("price") / before - 1).where(is_tick & F.col("ret").isNotNull()).select(
        "code", "tick", "ret")


def pair_correlations(returns: DataFrame, codes_per_block: int = 200) -> DataFrame:
    """Pearson correlation of every two codes over the ticks at which both have a return.

    Codes are dealt into blocks, and each two blocks meet in one task as
    matrices, so a return is sent once per block and not once per other code.
    """
    blocks = -(-returns.select("code").distinct().count() // codes_per_block) or 1
    block = F.pmod(F.xxhash64("code"), F.lit(blocks))
    met = returns.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def correlate(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
        table = pdf.pivot(index="tick", columns="code", values="ret").sort_index(axis=1)
        codes, values = table.columns.to_numpy(), table.to_numpy()
        home = pdf.drop_duplicates("code").set_index("code")["block"].reindex(codes).to_numpy()
        for i, code in enumerate(codes):
            partner = (codes > code) & (home == (high if home[i] == low else low))
            others, own = values[:, partner], values[:, i:i + 1]
            both = ~np.isnan(own) & ~np.isnan(others)
            ticks = both.sum(axis=0)
            enough = ticks >= 2
            both, others, ticks = both[:, enough], others[:, enough], ticks[enough]
            if not len(ticks):
                continue
            x, y = np.where(both, own, np.nan), np.where(both, others, np.nan)
            moves = (np.nanmax(x, axis=0) > np.nanmin(x, axis=0)) & (np.nanmax(y, axis=0) > np.nanmin(y, axis=0))
            x, y = x - np.nanmean(x, axis=0), y - np.nanmean(y, axis=0)
            with np.errstate(invalid="ignore", divide="ignore"):
                r = np.nansum(x * y, axis=0) / np.sqrt(np.nansum(x * x, axis=0) * np.nansum(y * y, axis=0))
            found.append(pd.DataFrame({"code_a": code, "code_b": codes[partner][enough], "tick_count": ticks,
                                       "correlation": np.where(moves, r, np.nan)}))
        return pd.concat(found) if found else pd.DataFrame(columns=["code_a", "code_b", "tick_count", "correlation"])

    out = pairs.groupBy("low", "high").applyInPandas(
        correlate, "code_a long, code_b long, tick_count long, correlation double")
    return out.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))


def return_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Risk report: how closely each two codes move together."""
    return pair_correlations(stored(tick_returns(load_trades(spark, sf_dir)), "tick_returns"))
