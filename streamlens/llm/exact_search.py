"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a set of pivots are computed beforehand.  By the
triangle inequality, the largest difference between a query's and a vector's
distances to a pivot is a lower bound of their distance, and with their lengths an
upper bound of their inner product.  Candidates are evaluated in the order of that
bound until it falls below the worst of the best found: nothing later can enter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import Workspace
from streamlens.llm.vectors import Best, blocks, search, unpack, usable

PIVOTS = 16
STEP = 256


def best_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the largest inner product, for each row that ``is_query`` selects.

    Vectors are compared in whole numbers: each component x becomes
    floor(``scale`` * x).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Null vectors and those with null or
    non-finite components take no part; vectors of different lengths are not
    compared.  Equal rows count as one.  Products are exact up to 2 ** 53.
    """
    work = Workspace(vectors.sparkSession, "exact-search")
    whole = lambda df: usable(df, id_col, vector_col).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))
    data = whole(vectors)
    # One set of pivots for each length of vector: those with the smallest hashes.
    sample = data.orderBy(F.xxhash64("id"), "id").limit(16 * pivots).toPandas()
    table = {n: np.stack(own.v.to_numpy()[:pivots]) for n, own in sample.groupby(sample.v.map(len))} if len(sample) else {}

    def to_pivots(x: np.ndarray) -> np.ndarray:
        p = table.get(x.shape[1], x[:0])
        return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (p * p).sum(1)[None, :] - 2 * x @ p.T, 0))

    def tile(row, best: Best) -> None:
        qi, q = unpack(row.q_ids, row.q_data, row.dims)
        xi, x = unpack(row.ids, row.data, row.dims)
        far_q = np.frombuffer(row.q_extra, float).reshape(len(qi), -1)
        far_x = np.frombuffer(row.extra, float).reshape(len(xi), -1).T.copy()
        square_q, square_x = (q * q).sum(1), (x * x).sum(1)
        for i, query in enumerate(qi.tolist()):
            least = np.zeros(len(xi))
            for a, b in zip(far_q[i], far_x):
                np.maximum(least, np.abs(b - a), out=least)
            # The slack covers rounding in the distances, which are square roots.
            most = (square_q[i] + square_x - least**2) / 2
            most += 1e-9 * (square_q[i] + square_x) + 1e-6
            order = np.argsort(-most)
            for at in range(0, len(order), STEP):
                if most[order[at]] < -best.worst(query):
                    break
                j = order[at:at + STEP]
                j = j[xi[j] != query]
                score = x[j] @ q[i]
                top = score >= -best.worst(query)
                best.add(query, -score[top], xi[j][top])

    found = search(blocks(whole(vectors.where(is_query)), work, to_pivots), blocks(data, work, to_pivots), k, tile)
    return found.select("query_id", "rank", "vec_id", (-F.col("value")).cast("long").alias("score"))
