"""Routing rows to named branches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_routes(df: DataFrame, routes: Sequence[tuple[str, Column]],
                 col: str = "route") -> DataFrame:
    """One row per input row and matching route, tagged with the route name.

    Rows matching no route are dropped; ``where(route = name)`` selects a
    branch.  Runs as one projection plus ``explode`` (no shuffle).
    """
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes]))
    return df.withColumn(col, F.explode(tags))


def fan_out(df: DataFrame, branches: Sequence[str], col: str = "branch") -> DataFrame:
    """Every row copied to each named branch (bag semantics kept)."""
    return df.withColumn(col, F.explode(F.array(*[F.lit(b) for b in branches])))
