"""A content-addressed archive of web pages with WARC records.

Payload bytes are stored once, under their SHA-256; record headers are stored
exactly as they stand in a WARC file.  Joins give back the original records.  Of
records with equal payloads, one is a response and the others revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EOL = "\r\n"
#: The digits of base 32 as ``conv`` writes them, and those of RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base-32 SHA-1 of bytes: 40 hexadecimal digits, ten at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), CONV_DIGITS, BASE32_DIGITS)


def record_header(date: str) -> Column:
    """The header of a record, from ``page_id``, ``url``, ``digest``, ``size`` and ``refers_to``."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(EOL))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(uri("page_id"), F.lit("<urn:page:>"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", uri("refers_to")), F.lit(
            f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{EOL}"))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))), F.lit(EOL))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    The payload is the html in UTF-8 (null: empty).  Of records with equal payloads
    of at least ``least`` bytes, that with the largest id is the response; rows that
    share this id are all responses, as are those of smaller payloads and those
    without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    pages.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")
    rows = pages.select("page_id", "url", "sha256", base32_sha1(F.col("payload")).alias("digest"),
                        F.octet_length("payload").cast("long").alias("size"))
    first = rows.groupBy("sha256").agg(F.max("page_id").alias("first"))
    refers = F.when((F.col("page_id") < F.col("first")) & (F.col("size") >= least), F.col("first"))
    (rows.join(first, "sha256").withColumn("refers_to", refers)
     .select("sha256", record_header(date).alias("header")).write.parquet(f"{path}/headers"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The headers of an archive, parsed, each with its payload's key: nothing but ``header`` is relied on."""
    found = lambda pattern: F.regexp_extract("header", rf"(?md)^{pattern}\r$", 1)
    number = lambda name: found(rf"{name}: <urn:page:(-?\d*)>").try_cast("bigint")
    return spark.read.parquet(f"{path}/headers").select(
        "sha256", "header", number("WARC-Record-ID").alias("page_id"), found("WARC-Type: ([^\r]*)").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"), found("WARC-Payload-Digest: sha1:([^\r]*)").alias("stated_digest"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The payloads of an archive; reading one whose bytes don't match its key is an error."""
    intact = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    return spark.read.parquet(f"{path}/payloads").select("sha256", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("sha256")))).alias("payload"))


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id`` and ``record``, the exact bytes of each record in a WARC file."""
    end = F.encode(F.lit(EOL * 2), "UTF-8")
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return read_records(spark, path).join(read_payloads(spark, path), "sha256").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), block, end).alias("record"))


def describe_archive(spark: SparkSession, path: str) -> DataFrame:
    """What each record says, with size and digest of its full payload taken from the stored bytes."""
    payloads = read_payloads(spark, path).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    return read_records(spark, path).join(payloads, "sha256").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
