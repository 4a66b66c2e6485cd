"""Sending one input to several sinks while reading it once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def write_fan_out(df: DataFrame, sinks: Mapping[str, Callable[[DataFrame], None]]) -> None:
    """Give every sink every row of ``df``, computing ``df`` once.

    The input is persisted (memory, spilling to disk) for the duration of
    the writes; a lost block is recomputed from its lineage.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for write in sinks.values():
            write(cached)
    finally:
        cached.unpersist()


def fan_out_stream(stream: DataFrame, sinks: Mapping[str, Callable[[DataFrame], None]],
                   checkpoint: str, trigger: dict | None = None):
    """Streaming fan-out: each micro-batch is read once and given to all sinks.

    Sinks receive ``(batch_df)`` and should be idempotent per batch, since a
    batch is replayed after a failure.
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.foreachBatch(lambda batch, _id: write_fan_out(batch, sinks)).start()
