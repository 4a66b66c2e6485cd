"""Plain text export.

An export folder holds one sub-folder per write and a small log of runs;
``read_text_export`` returns the newest run only.  Writing again therefore
replaces what readers see without deleting earlier files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def plain_number(number: Column) -> Column:
    """A double in its shortest exact digits, without an exponent up to 20 digits."""
    text = number.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def text_line(df: DataFrame, sep: str = ", ") -> Column:
    """The row's fields as text joined by ``sep``; nulls are written ``null``."""
    return F.concat_ws(sep, *[F.coalesce(
        plain_number(F.col(c)) if kind == "double" else F.col(c).cast("string"), F.lit("null"))
        for c, kind in df.dtypes])


def write_text(df: DataFrame, path: str, sep: str = ", ") -> str:
    """Write one text line per row as a new run of the export at ``path``;
    returns the run's folder.  Readers of the export see this run only."""
    run = f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.select(text_line(df, sep).alias("value")).write.text(f"{path}/{run}")
    df.sparkSession.createDataFrame([(run,)], "run string").coalesce(1) \
        .write.mode("append").parquet(f"{path}/_runs")
    return f"{path}/{run}"


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the newest run of the export at ``path`` (column ``line``)."""
    newest = spark.read.parquet(f"{path}/_runs").agg(F.max("run")).first()[0]
    return spark.read.text(f"{path}/{newest}").withColumnRenamed("value", "line")


def write_text_stream(df: DataFrame, path: str, checkpoint: str, sep: str = ", "):
    """Streaming text export: each micro-batch appends its lines."""
    return (df.select(text_line(df, sep).alias("value")).writeStream
              .format("text").option("path", path)
              .option("checkpointLocation", checkpoint).start())
