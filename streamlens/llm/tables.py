"""Intermediate tables in the shared folder, in place of recomputation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamlens.session import work_dir


def texts_to_python(spark: SparkSession) -> None:
    """Send Python at most 1,000 rows at a time: texts are long, and a worker holds a batch several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def small_table(spark: SparkSession, rows: list[tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """A few rows of Spark's driver as a table that no Python worker has to read."""
    return spark.createDataFrame(pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(columns.values())],
                                          list(columns)))


#: Bytes of a row group; a writing task holds one in memory.
ROW_GROUP = 32 << 20


class Workspace:
    """A fresh shared folder for one run; each table is written once and read back.

    A written table cuts the lineage: an executor that is lost later costs the
    reading of its part of the table, not the work before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.count = spark, work_dir(spark, job), 0

    def keep(self, df: DataFrame, name: str = "table") -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count:03d}-{name}"
        df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
