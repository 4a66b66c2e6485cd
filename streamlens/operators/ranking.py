"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (ranks from 1).

    ``row_number() <= n`` lets Spark plan a partial ``WindowGroupLimit`` on
    each map task before the shuffle, so only the local top-N of each group
    crosses the network, however many candidates a group has.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def max_row_by(df: DataFrame, group: Sequence[str], order: Sequence[Column],
               columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per group, as a partial aggregate.

    ``max_by`` combines map-side, so a hot group costs no more than a cold one.
    """
    best = F.max_by(F.struct(*columns), F.struct(*order)).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, "_best.*")
