"""Wide-column cells: rows as (row_key, family, qualifier) cells, and the
store state a feed of puts, deletes and increments leaves behind."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value_type", "value"]


def to_cells(df: DataFrame, row_key: str, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One cell per row and mapped field: ``qualifier -> (family, column)``.

    ``value`` is the field as text and ``value_type`` its Spark type name,
    leaving byte encoding to the store's connector.  Null fields write no
    cell.  A row key and at least one column are required.
    """
    if not row_key or not mapping:
        raise ValueError("a row key and at least one mapped column are required")
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    cells = [F.struct(F.lit(family).alias("family"), F.lit(q).alias("qualifier"),
                      F.lit(types[col]).alias("value_type"),
                      F.col(col).cast("string").alias("value"))
             for q, (family, col) in mapping.items()]
    out = df.select(F.col(row_key).cast("string").alias("row_key"),
                    F.inline(F.array(*cells)))
    return out.where(F.col("value").isNotNull()).select(*CELL_COLUMNS)


def cell_state(mutations: DataFrame) -> DataFrame:
    """Cells left after applying puts and deletes in (ts_ms, mutation_id) order.

    A put sets one cell; a delete with family and qualifier removes that
    cell, one with a null family removes the whole row.  Null kinds and
    increments are skipped.  Every step is a partial aggregate, so a hot row
    key is combined map-side: the last put and last delete per cell, the
    last row delete per row, then one join on the row key.
    """
    stamp = F.struct("ts_ms", "mutation_id")
    cell = ["row_key", "family", "qualifier"]
    is_put = F.col("kind") == "put"
    is_cell_del = (F.col("kind") == "delete") & F.col("family").isNotNull()
    per_cell = (mutations.where(is_put | is_cell_del)
                         .groupBy(*cell)
                         .agg(F.max_by(F.struct("value", "ts_ms"),
                                       F.when(is_put, stamp)).alias("_put"),
                              F.max(F.when(is_put, stamp)).alias("_put_at"),
                              F.max(F.when(~is_put, stamp)).alias("_del_at"))
                         .where(F.col("_put_at").isNotNull()
                                & (F.col("_del_at").isNull()
                                   | (F.col("_put_at") > F.col("_del_at")))))
    row_del = (mutations.where((F.col("kind") == "delete") & F.col("family").isNull())
                        .groupBy("row_key").agg(F.max(stamp).alias("_row_del_at")))
    joined = per_cell.join(row_del, "row_key", "left")
    alive = joined.where(F.col("_row_del_at").isNull()
                         | (F.col("_put_at") > F.col("_row_del_at")))
    return alive.select(*cell, F.col("_put.value").alias("value"),
                        F.col("_put.ts_ms").alias("ts_ms"))


def counter_totals(mutations: DataFrame) -> DataFrame:
    """Sum of parsed increments per counter cell, and how many were applied."""
    delta = F.when(F.col("value").rlike(r"^[+-]?[0-9]+\z"), F.col("value").try_cast("long"))
    incs = mutations.where(F.col("kind") == "increment").withColumn("_d", delta)
    return (incs.where(F.col("_d").isNotNull())
                .groupBy("row_key", "family", "qualifier")
                .agg(F.sum("_d").alias("total"), F.count(F.lit(1)).alias("increments")))
