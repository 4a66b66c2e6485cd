"""Computing derived columns exactly once per row.

Catalyst pushes filters below projections by substituting the projected
expressions into the condition.  For cheap expressions that is a win; for a
parse (JSON, split, timestamp) referenced several times by a validity test it
multiplies the work, because filter code does no common-subexpression
elimination.  ``evaluate_once`` computes the columns in one projection
(which does share subexpressions) and passes them through a one-element
``explode``: a filter on the results then stays above the generator and
reads the values instead of re-deriving them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """``df`` plus the named columns, each evaluated once per row."""
    names = list(exprs)
    computed = df.select("*", *[e.alias(n) for n, e in exprs.items()])
    packed = computed.select(*df.columns,
                             F.explode(F.array(F.struct(*names))).alias("_once"))
    return packed.select(*df.columns, *[F.col(f"_once.{n}").alias(n) for n in names])
