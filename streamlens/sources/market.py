"""Exchange feeds: the 14-column trade feed and the raw quote lines.

Both feeds write a day as ``yyyyMMdd`` and a time as ``HHmmssSSS`` without
its leading zero before 10:00.  Rows whose day or time cannot be read go to
a quarantine that keeps the raw row and a reason, so valid and quarantined
rows together hold every input row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.text import is_integer_text, strip_blank
from streamlens.functions.time import feed_timestamp
from streamlens.operators.once import evaluate_once

TRADE_SCHEMA = T.StructType([
    T.StructField("wind_code", T.StringType()),
    T.StructField("code", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("idx", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("turnover", T.LongType()),
    T.StructField("bs_flag", T.IntegerType()),
    T.StructField("function_code", T.StringType()),
    T.StructField("ask_order", T.LongType()),
    T.StructField("bid_order", T.LongType()),
    T.StructField("local_time", T.LongType()),
])

TRADE_COLUMNS = ["code", "trade_ts", "seq", "idx", "price", "volume", "turnover",
                 "bs_flag", "function_code", "local_ts"]


def read_trade_csv(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read the header-less trade feed with its fixed 14-column schema."""
    reader = (spark.readStream if stream else spark.read).schema(TRADE_SCHEMA)
    return reader.option("header", "false").csv(path)


def parse_trades(raw: DataFrame) -> DataFrame:
    """Raw trade rows plus ``trade_ts``, ``local_ts`` and ``reject_reason``."""
    day_ok = F.coalesce(F.col("day").rlike(r"^[0-9]{8}\z")
                        & F.try_to_timestamp(F.concat(F.col("day"), F.lit(" +0000")),
                                             F.lit("yyyyMMdd xx")).isNotNull(),
                        F.lit(False))
    parsed = evaluate_once(raw, trade_ts=feed_timestamp(F.col("day"), F.col("time")),
                           local_ts=feed_timestamp(F.col("day"), F.col("local_time")),
                           _day_ok=day_ok)
    reason = (F.when(~F.col("_day_ok"), F.lit("bad day"))
               .when(F.col("trade_ts").isNull(), F.lit("bad time")))
    return parsed.withColumn("reject_reason", reason).drop("_day_ok")


def ingest_trades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the trade feed into typed trades and quarantined raw rows."""
    parsed = parse_trades(raw)
    valid = parsed.where(F.col("reject_reason").isNull()).select(*TRADE_COLUMNS)
    bad = parsed.where(F.col("reject_reason").isNotNull()).drop("trade_ts", "local_ts")
    return valid, bad


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Quote lines (``line_no``, ``line``) plus parsed fields and a reason."""
    fields = F.split(strip_blank(F.col("line")), ",")
    f1, f2, f3, f4 = (F.try_element_at(fields, F.lit(i)) for i in (1, 2, 3, 4))
    parsed = evaluate_once(
        lines, _n=F.size(fields),
        code=F.when(is_integer_text(f1), f1.try_cast("bigint")),
        quote_ts=feed_timestamp(f2, f3),
        price=F.when(is_integer_text(f4), f4.try_cast("bigint")))
    reason = (F.when(F.col("_n") < 4, F.lit("too few fields"))
               .when(F.col("code").isNull(), F.lit("bad code"))
               .when(F.col("quote_ts").isNull(), F.lit("bad day or time"))
               .when(F.col("price").isNull(), F.lit("bad price")))
    return parsed.withColumn("reject_reason", reason).drop("_n")


def ingest_quotes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quote lines into (line_no, code, quote_ts, price) and quarantine."""
    parsed = parse_quotes(lines)
    valid = (parsed.where(F.col("reject_reason").isNull())
                   .select("line_no", "code", "quote_ts", "price"))
    bad = parsed.where(F.col("reject_reason").isNotNull()).select("line_no", "line",
                                                                  "reject_reason")
    return valid, bad


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per text line, column ``line`` (a file stream with ``stream``)."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")
