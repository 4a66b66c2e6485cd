"""Keyed tables as sources: full scans and filtered, projected, limited scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Every row and column of a table: a catalog name or a folder/file path.

    The schema comes from the table itself; an empty table gives no rows.
    """
    if "/" in table:
        return spark.read.format(fmt).load(table)
    return spark.table(table)


OPS = {"=": lambda c, v: c == v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
       ">": lambda c, v: c > v, ">=": lambda c, v: c >= v}


def scan_where(df: DataFrame, columns: Sequence[str | int] | None,
               predicates: Sequence[tuple[str | int, str, object]],
               limit: int | None = None) -> DataFrame:
    """Projection, ANDed comparisons on columns by name or position, a limit.

    The predicates are plain column comparisons, so Catalyst pushes them
    into the scan (Parquet row-group and page skipping).
    """
    def col(ref) -> Column:
        return F.col(df.columns[ref] if isinstance(ref, int) else ref)

    out = df
    for ref, op, value in predicates:
        if op not in OPS:
            raise ValueError(f"unsupported comparison {op!r}")
        out = out.where(OPS[op](col(ref), F.lit(value)))
    if columns:
        out = out.select(*[col(c) for c in columns])
    return out.limit(limit) if limit is not None else out
