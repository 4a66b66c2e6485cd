"""Wide-column store jobs over the mutation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators.cells import cell_state as final_cells
from streamlens.operators.cells import counter_totals
from streamlens.session import read_table


def cell_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells the store holds after the feed's puts and deletes."""
    return final_cells(read_table(spark, sf_dir, "cell_mutations"))


def cell_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals of the feed's increments per counter cell."""
    return counter_totals(read_table(spark, sf_dir, "cell_mutations"))
