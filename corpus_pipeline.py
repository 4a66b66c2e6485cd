"""From raw documents to packed training sequences.

Toxic documents are dropped, one document of each near-duplicate group is kept,
repeated passages are removed, the sources are mixed to their weights, and the
mix is packed.  Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.jobs import SEQUENCE_END_ID, placements, toxicity_model
from streamlens.llm.mixing import mixed_documents
from streamlens.llm.near_duplicates import drop_near_duplicates
from streamlens.llm.packing import pack_examples
from streamlens.llm.repeated_passages import strip_repeated_passages
from streamlens.llm.tables import Workspace
from streamlens.llm.tokens import vocabulary
from streamlens.llm.toxicity import drop_toxic
from streamlens.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a model of the labelled ones."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without text go."""
    return strip_repeated_passages(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return placements(pack_examples(docs.select("doc_id", "text"), vocabulary(), SEQUENCE_END_ID))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each result is written and read again."""
    work, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
