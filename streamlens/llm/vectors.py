"""Blocks of vectors, and the join of every query block with every data block."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.tables import Workspace

BLOCK_ROWS = 2048
BLOCK = "dims int, ids binary, data binary, extra binary"
#: Data blocks that one task joins with a share of the query blocks.
TASK_BLOCKS = 8


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the rows whose id and components are all present and finite.

    Equal rows count as one.
    """
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") > 0) & good).distinct())


def blocks(vectors: DataFrame, work: Workspace, extra: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Blocks of at most 2,048 vectors of equal length, with ``extra`` values for each vector."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, own in batch.groupby(batch.v.map(len), sort=True):
                for at in range(0, len(own), BLOCK_ROWS):
                    part = own.iloc[at:at + BLOCK_ROWS]
                    x = np.stack(part.v.to_numpy())
                    more = b"" if extra is None else extra(x).tobytes()
                    yield pd.DataFrame([(dims, part.id.to_numpy(np.int64).tobytes(), x.tobytes(), more)],
                                       columns=["dims", "ids", "data", "extra"])

    return work.keep(vectors.mapInPandas(packed, BLOCK), "blocks")


def unpack(ids: bytes, data: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(data, float).reshape(-1, dims)


class Best:
    """The ``k`` best of what a task has seen for each query, in heaps; smaller values, then smaller ids, are better."""

    def __init__(self, k: int):
        self.k, self.heaps = k, {}

    def worst(self, query: int) -> float:
        """The value that a new one must not exceed."""
        heap = self.heaps.get(query, ())
        return -heap[0][0] if len(heap) == self.k else np.inf

    def add(self, query: int, values: np.ndarray, ids: np.ndarray) -> None:
        heap = self.heaps.setdefault(query, [])
        for item in zip((-values).tolist(), (-ids).tolist()):
            if len(heap) < self.k:
                heapq.heappush(heap, item)
            elif item > heap[0]:
                heapq.heapreplace(heap, item)

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame([(q, -i, -v) for q, heap in self.heaps.items() for v, i in heap],
                            columns=["query_id", "vec_id", "value"]).astype(
                                {"query_id": "int64", "vec_id": "int64", "value": "float64"})


def search(queries: DataFrame, data: DataFrame, k: int, tile: Callable[[tuple, Best], None]) -> DataFrame:
    """Join all query blocks with all data blocks, let ``tile`` add to the best, and merge the tasks' heaps.

    Data blocks are dealt evenly, few to a task, because the work is in the
    products and not in the bytes.  Blocks are matched by vector length inside the
    tasks: as a join key it would send all vectors of one length to one task.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``value``.
    """
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(k)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dims == row.q_dims:
                    tile(row, best)
        yield best.rows()

    other = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    count, cores = data.count(), data.sparkSession.sparkContext.defaultParallelism
    dealt = data.repartition(max(1, min(count, 2 * cores), count // TASK_BLOCKS))
    found = dealt.crossJoin(other).mapInPandas(searched, "query_id long, vec_id long, value double")
    order = Window.partitionBy("query_id").orderBy("value", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "value")
