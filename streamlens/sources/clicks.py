"""The click log: user, item, category, behaviour and epoch seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])


def read_click_log(spark: SparkSession, path: str, fmt: str = "csv",
                   stream: bool = False) -> DataFrame:
    """Read the click log with its fixed five-column schema.

    ``fmt`` is ``csv`` for the raw header-less file or ``parquet`` for the
    table form; ``stream=True`` reads the same files as a stream.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(CLICK_SCHEMA)
    if fmt == "csv":
        return (reader.option("header", "false").option("mode", "PERMISSIVE")
                      .option("ignoreLeadingWhiteSpace", "false")
                      .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return reader.format(fmt).load(path)
