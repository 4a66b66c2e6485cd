"""Removal of lines that many documents share, in built-in expressions.

Lines are compared by a normal form: without white space at either end and with
plain capitals in lower case.  A line that enough documents hold stays in the one
with the largest id only.  Counting and deciding work on digests; a document's text
is read again once, to put what is left of it together by position.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import Workspace
from streamlens.llm.text import WHITE

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE)), ascii_uppercase, ascii_lowercase)


def long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``line`` (position from 0) and ``key`` of each line long enough to count.

    The key is a digest; the text of a line goes no further than this.
    """
    numbered = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("line", "key"))
    return numbered.where(F.length("key") >= least_chars).withColumn("key", F.unhex(F.md5("key")))


def shared_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """``key`` and ``keeper``, the largest id that has it, of the lines that enough documents hold.

    A document is counted once per line before the counts are added up, so a line
    in every document is no hot spot.
    """
    return (lines.select("key", "doc_id").distinct().groupBy("key")
            .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= least_documents).select("key", "keeper"))


def text_without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``; lines are cut once and then picked by position."""
    return F.transform(F.array(lines_of(text)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda i: F.get(lines, i)), "\n"))[0]


def remove_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines that ``least_documents`` or more of them share.

    Only lines whose normal form has ``least_chars`` characters count.  The
    document with the largest id keeps all its copies.  Returns ``doc_id``,
    ``text``, ``n_lines`` (before) and ``n_dropped``; every row stays, also one
    that loses all its lines.  A null text is an empty one.  Rows with equal ids
    count as one document; rows with a null id are left as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    work = Workspace(docs.sparkSession, "repeated-lines")
    lines = work.keep(long_lines(docs, least_chars), "lines")
    shared = work.keep(shared_lines(lines, least_documents), "shared")
    dropped = (lines.join(shared, "key").where("doc_id < keeper").groupBy("doc_id", "version")
               .agg(F.collect_set("line").alias("dropped")))
    rows = docs.withColumn("version", F.xxhash64("text")).join(dropped, ["doc_id", "version"], "left")
    whole = F.col("dropped").isNull()
    return rows.select(
        "doc_id", F.when(whole, F.coalesce("text", F.lit(""))).otherwise(text_without(F.col("text"), F.col("dropped"))).alias("text"),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.when(whole, 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
