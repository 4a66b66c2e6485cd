"""Bulk writes: rows cut into numbered batches per key, one write per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.sequences import keyed_ordinal


def number_batches(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                   block: Column | None = None) -> DataFrame:
    """Add ``batch_no`` (from 1) cutting each key's ordered rows into ``size``s.

    The last batch of a key may be shorter and is kept.
    """
    pos = keyed_ordinal(df, keys, order, block, "_pos")
    return pos.withColumn("batch_no", F.floor((F.col("_pos") - 1) / size) + 1).drop("_pos")


def write_batches(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                  writer: Callable[[tuple, int, list], None],
                  block: Column | None = None) -> None:
    """Call ``writer(key, batch_no, rows)`` once per batch, on the executors.

    Rows are shuffled by (keys, batch_no) and sorted, so each batch arrives
    whole and in order in one task and is handed over as one bulk write.
    ``writer`` must be idempotent per (key, batch_no): a retried task
    writes the same batch again.
    """
    numbered = number_batches(df, keys, order, size, block)
    part = [*keys, "batch_no"]
    ready = numbered.repartition(*part).sortWithinPartitions(*part, *order)
    key_names = list(keys)

    def flush(rows):
        current, batch = None, []
        for row in rows:
            ident = (tuple(row[k] for k in key_names), row["batch_no"])
            if ident != current and batch:
                writer(current[0], current[1], batch)
                batch = []
            current = ident
            batch.append(row)
        if batch:
            writer(current[0], current[1], batch)

    ready.foreachPartition(flush)
