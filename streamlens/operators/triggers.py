"""Distance-triggered reports: a true recurrence over each key's rows.

Whether a row triggers depends on the previous trigger (the anchor moves), so
no window frame can state it.  The rows of a key are cut into blocks of time,
and each block is first read as a function: for any anchor that can enter it,
which anchor leaves it.  Only the first rows of a block can answer to an
entering anchor, because no earlier row was more than the threshold above it,
so a block's function is a few rows.  One task per key chains these small
tables; then every block finds its triggers from the anchor that enters it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import stored


class Chain:
    """The triggers of one block of rows, from any anchor."""

    def __init__(self, measure: np.ndarray, threshold: float):
        self.measure, self.threshold, self.size = measure, threshold, len(measure)
        self.highest = np.fmax.accumulate(np.where(np.isnan(measure), -np.inf, measure))
        following = self.first_above(measure)
        # Where an earlier row is already that high, the rows after this one decide.
        for i in np.flatnonzero(following <= np.arange(self.size)):
            above = np.flatnonzero(measure[i + 1:] > measure[i] + threshold)
            following[i] = i + 1 + above[0] if len(above) else self.size
        self.following = following

    def first_above(self, anchor):
        """The first row of the block more than the threshold above ``anchor``, or the block's size."""
        return np.searchsorted(self.highest, anchor + self.threshold, side="right")

    def triggers(self, first: int) -> list[int]:
        """Row ``first`` and the triggers after it."""
        found = []
        while first < self.size:
            found.append(first)
            first = int(self.following[first])
        return found

    def leaving(self) -> np.ndarray:
        """For each row, the anchor at the block's end if this row is a trigger."""
        last = np.where(self.following < self.size, self.following, np.arange(self.size))
        while True:
            further = last[last]
            if np.array_equal(further, last):
                return self.measure[last]
            last = further


def delta_trigger_rows(df: DataFrame, key: str, order: Sequence[str], measure: str,
                       threshold: float, block: Column) -> DataFrame:
    """Rows whose ``measure`` exceeds the key's anchor by more than ``threshold``.

    The key's first row (in ``order``) sets the anchor and is not returned;
    every returned row becomes the new anchor.  ``block`` never decreases along
    ``order`` and bounds what one task holds.  Exact repeats are dropped, as a
    repeated row never exceeds itself.  Output keeps ``df``'s columns.
    """
    rows = stored(df.distinct().withColumn("_blk", block.cast("long")), "trigger_rows")
    part, columns = [key, "_blk"], df.columns
    kind = dict(rows.dtypes)[key]

    def as_function(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order), na_position="first")
        values = pdf[measure].to_numpy(dtype="float64")
        chain = Chain(values, threshold)
        before = np.r_[-np.inf, chain.highest[:-1]]
        rising = np.flatnonzero((values > before) | (np.arange(len(values)) == 0))
        return pd.DataFrame({key: pdf[key].iloc[0], "_blk": pdf["_blk"].iloc[0], "_row": rising,
                             "_before": before[rising], "_value": values[rising],
                             "_leaving": chain.leaving()[rising]})

    functions = rows.groupBy(*part).applyInPandas(
        as_function, f"`{key}` {kind}, _blk long, _row long, _before double, _value double, _leaving double")
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    highest = rows.groupBy(*part).agg(F.max(F.col(measure).cast("double")).alias("_top")).select(
        *part, F.max("_top").over(earlier).alias("_top"))
    # No anchor is above the highest earlier row, so later rows of a block never answer first.
    needed = functions.join(highest, part).where((F.col("_row") == 0) | (F.col("_before") <= F.col("_top") + threshold))

    def chained(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks, entering, anchor = [], [], None
        for number, steps in pdf.sort_values(["_blk", "_row"]).groupby("_blk"):
            blocks.append(number)
            entering.append(anchor)
            above = [0] if anchor is None else np.flatnonzero(steps["_value"].to_numpy() > anchor + threshold)
            if len(above):
                anchor = steps["_leaving"].iloc[above[0]]
        return pd.DataFrame({key: pdf[key].iloc[0], "_blk": blocks, "_opens": [a is None for a in entering],
                             "_anchor": pd.Series(entering, dtype="float64")})

    anchors = needed.select(*part, "_row", "_value", "_leaving").groupBy(key).applyInPandas(
        chained, f"`{key}` {kind}, _blk long, _opens boolean, _anchor double")

    def fired(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order), na_position="first")
        chain = Chain(pdf[measure].to_numpy(dtype="float64"), threshold)
        if pdf["_opens"].iloc[0]:
            found = chain.triggers(0)[1:]
        else:
            found = chain.triggers(int(chain.first_above(pdf["_anchor"].iloc[0])))
        return pdf.iloc[found][columns]

    return rows.join(anchors, part).groupBy(*part).applyInPandas(fired, df.schema)
