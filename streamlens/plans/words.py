"""Word counts over document text, and SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import words
from streamlens.session import read_table


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word (case kept) over all documents.

    Words are split out per document and counted with a partial
    aggregate, so frequent words combine map-side before the shuffle.
    """
    return (docs.select(F.explode(words(F.col("text"))).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("frequency")))


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return word_counts(read_table(spark, sf_dir, "documents"))


def word_count_having(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words occurring exactly twice over all documents."""
    return word_count(spark, sf_dir).where(F.col("frequency") == 2)


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame (batch or stream) as a temp view and run SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


FILTERED_UNION = """
SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem_odd WHERE l_quantity > 45
UNION ALL
SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem_even WHERE l_quantity < 2
"""


def split_lineitem(lineitem: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streams of line items: odd and even line numbers."""
    cols = lineitem.select("l_orderkey", "l_linenumber", "l_quantity")
    return cols.where(F.col("l_linenumber") % 2 == 1), cols.where(F.col("l_linenumber") % 2 == 0)


def filtered_union_of(spark: SparkSession, lineitem: DataFrame) -> DataFrame:
    odd, even = split_lineitem(lineitem)
    return sql_over_views(spark, FILTERED_UNION, lineitem_odd=odd, lineitem_even=even)


def filtered_union_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bag union of two differently filtered streams, stated in SQL."""
    return filtered_union_of(spark, read_table(spark, sf_dir, "lineitem"))


def union_then_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    odd, even = split_lineitem(read_table(spark, sf_dir, "lineitem"))
    return odd.unionByName(even).where(F.col("l_quantity") > 45)
