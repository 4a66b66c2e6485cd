"""Session helpers: settings the jobs rely on and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes (UTC session time, AQE on)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


#: Rows that one task sorts or groups at a time.
TASK_ROWS = 1 << 19


def tasks_for(df: DataFrame) -> int:
    """How many tasks ``df`` is dealt to: about ``TASK_ROWS`` rows each, and one per core at least.

    Left to itself, Spark merges small shuffle partitions until there is one
    per core, so that a task's memory grows with the table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Jobs put their working tables, stream checkpoints and exports below it.
    When the setting is absent on a local master (tests, a laptop) a private
    temporary folder is set; on a cluster the setting is required, because a
    machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="streamlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/streamlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared root and read back.

    For rows that several later steps read: they are computed once, and a lost
    executor costs the reading of its part, not the work before it.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(sf_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name))


def read_table_stream(spark: SparkSession, sf_dir: str, name: str, **options):
    """Read table ``name`` of a folder of Parquet tables as a file stream.

    New files of the table that appear in the folder later are picked up by
    the running stream; ``options`` go to the reader (``maxFilesPerTrigger``).
    """
    schema = spark.read.parquet(table_path(sf_dir, name)).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(sf_dir)
