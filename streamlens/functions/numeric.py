"""Exact decimal arithmetic for money ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Works on integral or decimal inputs without the intermediate rounding of
    decimal division: the quotient is formed in integer arithmetic as
    ``floor((2|n| * 10^s + |d|) / (2|d|))``.  Null when ``den`` is 0 or null.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    whole, part = F.lit(2) * F.abs(n) * factor + F.abs(d), F.lit(2) * F.abs(d)
    # Decimal division rounds; a multiple of the divisor divides exactly.
    q_int = F.when(d != 0, (whole - whole % part) / part).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q_int).otherwise(q_int)
    value = (signed / factor).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)
