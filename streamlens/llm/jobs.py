"""The jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.archive import describe_archive, write_archive
from streamlens.llm.exact_search import best_products
from streamlens.llm.infilling import infill, restored
from streamlens.llm.mixing import mix_sources
from streamlens.llm.near_duplicates import group_near_duplicates
from streamlens.llm.nearest import nearest_vectors
from streamlens.llm.packing import pack_examples
from streamlens.llm.repeated_lines import remove_shared_lines
from streamlens.llm.repeated_passages import remove_repeated_passages
from streamlens.llm.token_files import read_token_files, write_token_files
from streamlens.llm.tokens import vocabulary
from streamlens.llm.toxicity import THRESHOLD, Model, toxicity, train
from streamlens.session import read_table, work_dir

#: Ids that end a document in token files and in packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 2, 0


def held_out() -> Column:
    """A third of the documents, by id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Model:
    """A model trained on the labelled ones of ``docs`` that are not held out."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out())
    return train(docs, labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         toxicity(F.col("text"), toxicity_model(spark, docs, sf_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC records with payloads stored once, and describe the records from the archive."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), path)
    return describe_archive(spark, path)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents")).select("doc_id", "group_id")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to files; place, number and checksum of each document's ids from them."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, vocabulary(), FILE_END_ID)
    return with_checksums(read_token_files(spark, path))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``ids`` replaced by their checksum as little-endian unsigned 32-bit integers."""
    import zlib

    import numpy as np
    import pyarrow as pa

    def summed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part["ids"]
                values, stops = ids.flatten().to_numpy().astype("<u4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
                sums = [zlib.crc32(values[a:b]) for a, b in zip(stops, stops[1:])]
                yield pa.record_batch([part["doc_id"], part["start"], part["n_tokens"], pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth, by Euclidean distance."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a mix of the sources by weight takes each document's words."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def best_embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product with every fiftieth, in whole numbers."""
    return best_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 1,024 tokens."""
    return placements(pack_examples(read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary(), SEQUENCE_END_ID))


def placements(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents share, and a digest of what is left."""
    kept = remove_shared_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form, with digests of the output and of the text restored from it."""
    return infill(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
