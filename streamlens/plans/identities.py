"""Identity resolution: which accounts and devices belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.components import connected_components
from streamlens.session import read_table, stored

IDENTIFIERS = ("uid", "imei", "mac", "idfa")


def persons_of(starts: DataFrame, identifiers=IDENTIFIERS) -> DataFrame:
    """Each identifier with its person, named by the first start that reports any identifier of theirs.

    Starts are linked to the first start with the same identifier, so a device
    that very many share, such as a kiosk's, is a star and not a hot group.
    """
    reported = starts.select("start_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("id_type"), F.col(name).alias("id_value")) for name in identifiers])))
    reported = reported.where("id_value <> ''")
    first = stored(reported.groupBy("id_type", "id_value").agg(F.min("start_id").alias("first_id")), "identifiers")
    links = reported.join(first, ["id_type", "id_value"]).select(F.col("start_id").alias("a"), F.col("first_id").alias("b"))
    persons = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return first.join(persons, "first_id", "left").select(
        "id_type", "id_value", F.coalesce("component", "first_id").alias("person_id"))


def person_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts and devices joined into persons, across any chain of shared devices."""
    return persons_of(read_table(spark, sf_dir, "app_starts"))
