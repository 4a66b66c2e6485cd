"""Sums that a stream adds to, stored by hour of event time.

Each batch writes what it adds to every hour it touches.  A reader names the hours
it needs and opens no others, so a batch costs the same after a month as on the
first day.  Readers add the parts up.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hour_of(ts: str) -> Column:
    """Hours since 1970 of a timestamp column."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def touched_hours(df: DataFrame, ts: str) -> list[int]:
    """The hours in which ``df`` has rows: few, as a batch holds little of the time line."""
    return sorted(r[0] for r in df.select(hour_of(ts)).distinct().collect())


def add_to_hours(df: DataFrame, ts: str, path: str, batch_id: int) -> None:
    """Store what a batch adds, by the hour of ``ts``.

    A batch that runs again replaces its own part of each hour, also one that
    was left half written, and no other.
    """
    (df.withColumn("hour", hour_of(ts)).withColumn("batch", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(path))


def read_hours(spark: SparkSession, path: str, hours: Sequence[Collection[int]], like: DataFrame) -> DataFrame:
    """All parts stored for the hours in any of ``hours``, with the columns of ``like``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    stored = [int(n.removeprefix("hour=")) for n in names if n.startswith("hour=") and n != "hour=__HIVE_DEFAULT_PARTITION__"]
    folders = [f"{path}/hour={h}" for h in sorted(stored) if any(h in part for part in hours)]
    if not folders:
        return like.limit(0)
    return spark.read.schema(like.schema).option("basePath", path).parquet(*folders).select(*like.columns)
