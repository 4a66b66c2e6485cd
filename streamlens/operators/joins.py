"""Window joins: pairs of rows sharing a key and an event-time window.

Both sides get the epoch-aligned window start of their own time, and the
join is an equi-join on (keys, window start), so Spark shuffles both sides
once by that composite key; a hot key spreads over its many windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.time import floor_micros, micros_to_ts

_US = 1_000_000


def with_window_start(df: DataFrame, ts: str, size_s: float,
                      out: str = "window_start") -> DataFrame:
    """Add the start of the epoch-aligned ``size_s`` window holding ``ts``."""
    return df.withColumn(out, micros_to_ts(floor_micros(F.col(ts), int(size_s * _US))))


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], size_s: float,
                left_ts: str, right_ts: str, how: str = "inner",
                condition: Column | None = None) -> DataFrame:
    """Join rows with equal keys whose times share a ``size_s`` window.

    ``how`` is ``inner``, ``left_anti`` (left rows whose window has no right
    row) or ``full``.  ``condition`` adds a residual predicate, e.g. a band.
    """
    lw = with_window_start(left, left_ts, size_s)
    rw = with_window_start(right, right_ts, size_s)
    joined = lw.join(rw, [*keys, "window_start"], how)
    if condition is not None:
        if how != "inner":
            raise ValueError("a residual condition needs an inner join")
        # Catalyst folds this filter into the join condition.
        joined = joined.where(condition)
    return joined


def window_cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str], size_s: float,
                   left_ts: str, right_ts: str, left_value: str, right_value: str,
                   left_out: str, right_out: str) -> DataFrame:
    """Per key and window, the sorted values of each side (either may be empty).

    Each side is grouped on its own first, then the two grouped sides are
    joined full outer, so no row of one side is copied per row of the other.
    """
    on = [*keys, "window_start"]
    empty = F.array().cast("array<long>")
    lg = (with_window_start(left, left_ts, size_s).groupBy(*on)
          .agg(F.sort_array(F.collect_list(left_value)).alias(left_out)))
    rg = (with_window_start(right, right_ts, size_s).groupBy(*on)
          .agg(F.sort_array(F.collect_list(right_value)).alias(right_out)))
    return (lg.join(rg, on, "full")
              .withColumn(left_out, F.coalesce(left_out, empty))
              .withColumn(right_out, F.coalesce(right_out, empty)))
