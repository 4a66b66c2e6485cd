"""Saving rows to named tables and to versioned keyed-table folders.

Named tables live in the session catalog with their files at a caller
location (on a cluster, a folder of the shared store).  Versioned folders
give keyed tables atomic, replay-safe updates on plain Parquet: every
update writes a complete new version and then appends its number to a small
log; readers take the newest logged version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MODES = ("create", "append", "override")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _check_names(spark: SparkSession, df: DataFrame, name: str) -> None:
    have = spark.table(name).columns
    if list(df.columns) != list(have):
        raise ValueError(f"column names {df.columns} do not match table {name} {have}")


def save_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "create",
               location: str | None = None) -> None:
    """Save ``df`` to table ``name``.

    ``create`` makes the table (or appends when it exists); ``append`` and
    ``override`` need an existing table whose column names equal ``df``'s,
    otherwise nothing is written and ``ValueError`` is raised.  ``override``
    replaces every row.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    exists = table_exists(spark, name)
    if mode == "create" and not exists:
        writer = df.write.format("parquet")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
        return
    if not exists:
        raise ValueError(f"table {name} does not exist")
    _check_names(spark, df, name)
    df.write.insertInto(name, overwrite=(mode == "override"))


def save_bucketed(spark: SparkSession, df: DataFrame, name: str, buckets: int = 4,
                  location: str | None = None) -> None:
    """Create table ``name`` from ``df``'s schema, hashed into ``buckets`` on
    its first column (and sorted by it within buckets); fails if it exists.

    Joins and aggregations on the key then read the buckets without a
    shuffle.
    """
    key = df.columns[0]
    writer = df.write.format("parquet").mode("errorifexists").bucketBy(buckets, key).sortBy(key)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def clear_table(spark: SparkSession, name: str, drop: bool = False) -> None:
    """Delete every row of ``name`` keeping its schema, or drop it if it exists."""
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return
    empty = spark.createDataFrame([], spark.table(name).schema)
    empty.write.insertInto(name, overwrite=True)


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write a complete table version once, then log it as committed.

    A replayed batch finds its version already committed and writes nothing,
    so the step is idempotent and committed versions are never rewritten.
    """
    from streamlens.sinks.once import write_once
    spark = df.sparkSession
    write_once(df, f"{table_dir}/v={version:012d}")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(
        f"{table_dir}/_log")


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest committed version, or None for a new table."""
    try:
        row = spark.read.parquet(f"{table_dir}/_log").agg({"version": "max"}).first()
    except AnalysisException:
        return None
    return row[0]


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """Rows of a committed version (the newest by default)."""
    if version is None:
        version = latest_version(spark, table_dir)
        if version is None:
            raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(f"{table_dir}/v={version:012d}")
