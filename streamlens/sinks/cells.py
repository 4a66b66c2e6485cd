"""Writing cells and mutations to a wide-column store through a client."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_puts(cells: DataFrame, make_writer: Callable[[], Callable[[str, list], None]]) -> None:
    """One put per row key holding all of that row's cells.

    Cells are grouped by row key on the executors; ``make_writer()`` runs
    once per task and returns ``put(row_key, cells)``.  Puts overwrite the
    cells they name, so a retried task is harmless.
    """
    puts = cells.groupBy("row_key").agg(F.collect_list(
        F.struct("family", "qualifier", "value_type", "value")).alias("cells"))

    def run(rows) -> None:
        put = make_writer()
        for row in rows:
            put(row["row_key"], [c.asDict() for c in row["cells"]])

    puts.foreachPartition(run)


def write_mutations(mutations: DataFrame,
                    make_writer: Callable[[], Callable[[dict], None]]) -> None:
    """Send mutations to the store in (ts_ms, mutation_id) order per row key.

    Rows with a null kind (empty mutations) are skipped.  Mutations of one
    row key all go to one task, sorted, so the store sees them in order.
    """
    live = mutations.where(F.col("kind").isNotNull())
    ready = live.repartition("row_key").sortWithinPartitions("row_key", "ts_ms", "mutation_id")

    def run(rows) -> None:
        send = make_writer()
        for row in rows:
            send(row.asDict())

    ready.foreachPartition(run)
