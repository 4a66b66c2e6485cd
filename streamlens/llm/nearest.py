"""Nearest vectors by a block matrix join in int8.

A tile multiplies a block of queries with a block of vectors, both rounded to
int8.  With the length of each vector's rounding error, the product bounds the
true distance from both sides; only pairs that can still be among the nearest are
computed again from the original vectors.  So the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import Workspace
from streamlens.llm.vectors import Best, blocks, search, unpack, usable


def rounded(x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Vectors in int8, their scale, and the length of each one's rounding error."""
    scale = np.abs(x).max() / 127
    small = np.rint(x / scale).astype(np.int8)
    return small, scale, np.linalg.norm(x - small * scale, axis=1)


def distance_bounds(q: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two blocks."""
    (a, s, e), (b, t, f) = rounded(q), rounded(x)
    # Products of int8 vectors of up to 1,040 components are whole in single precision.
    kind = np.float32 if q.shape[1] <= 1040 else np.float64
    a, b = a.astype(kind), b.astype(kind)
    product = (a @ b.T).astype(float)
    square = (s * s * (a * a).sum(1, dtype=float)[:, None] + t * t * (b * b).sum(1, dtype=float)[None, :]
              - 2 * s * t * product)
    near = np.sqrt(np.maximum(square, 0))
    slack = e[:, None] + f[None, :] + 1e-7 * (np.linalg.norm(q, axis=1).max() + np.linalg.norm(x, axis=1).max())
    return near - slack, near + slack


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id.  Null and zero vectors
    and those with null or non-finite components take no part; vectors of different
    lengths are not compared.  Equal rows count as one.
    """
    work = Workspace(vectors.sparkSession, "nearest")

    def tile(row, best: Best) -> None:
        qi, q = unpack(row.q_ids, row.q_data, row.dims)
        xi, x = unpack(row.ids, row.data, row.dims)
        low, high = distance_bounds(q, x)
        high[qi[:, None] == xi[None, :]] = np.inf
        if len(xi) > k:
            most = np.partition(high, k - 1, axis=1)[:, k - 1]
        else:
            most = np.full(len(qi), np.inf)
        most = np.minimum(most, [best.worst(i) + 1e-12 for i in qi.tolist()])
        for i, query in enumerate(qi.tolist()):
            j = np.flatnonzero((low[i] <= most[i]) & (xi != query))
            if len(j):
                best.add(query, np.sqrt(((x[j] - q[i]) ** 2).sum(axis=1)), xi[j])

    zero = ~F.exists("v", lambda x: x != 0)
    queries = vectors.where(is_query)
    found = search(blocks(usable(queries, id_col, vector_col).where(~zero), work),
                   blocks(usable(vectors, id_col, vector_col).where(~zero), work), k, tile)
    return found.withColumnRenamed("value", "score")
