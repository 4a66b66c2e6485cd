"""Token ids in Parquet: a list column in id order, made for selective reads.

Ids are delta-encoded in small pages with page indexes, in row groups of bounded
size, so a reader fetches a few documents' ids, or only the counts beside them,
without the rest.  Any Parquet reader can read the files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.memory import tidy
from streamlens.llm.tables import texts_to_python
from streamlens.llm.text import record_slices
from streamlens.llm.tokens import encoder

SCHEMA = "doc_id long, n_tokens long, part int, part_start long, ids array<int>"
#: Delta-encoded values in both list and scalar columns, row groups of 64 MB, pages of 64 kB.
LAYOUT = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false",
          "parquet.block.size": str(64 << 20), "parquet.page.size": str(64 << 10), "compression": "zstd"}
SLICE_BYTES = 4 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of each text of ``docs`` (``doc_id``, ``text``) and ``end_id``, in ascending order of id.

    A file holds one range of ids.  A null text is empty: its only id is
    ``end_id``.  Null document ids come first; equal ids are ordered by text.
    """
    texts_to_python(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for cut in record_slices(batch, ["text"], SLICE_BYTES):
                ids, stops = encoder(tokenizer).encode(cut["text"])
                ids, stops = np.insert(ids, stops[1:], end_id), stops + np.arange(len(stops))
                yield pa.record_batch({
                    "doc_id": cut["doc_id"],
                    "n_tokens": pa.array(np.diff(stops)),
                    "part": pa.array([part] * cut.num_rows, pa.int32()),
                    "part_start": pa.array(start + stops[:-1]),
                    "ids": pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(ids.view(np.int32)))})
                start += int(stops[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(tidy(encoded), SCHEMA).write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    Where a part starts follows from the counts alone; leaving ``ids`` out of a
    query leaves them unread.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")
