"""App page-view jobs: windowed counts, warehouse and cell loads, batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.cells import to_cells
from streamlens.operators.routing import fan_out
from streamlens.operators.windows import sliding_count, tumble
from streamlens.session import read_table
from streamlens.sinks.batches import number_batches
from streamlens.sources.page_views import decode_messages, rejected_messages, valid_views

LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000


def with_server_time(views: DataFrame) -> DataFrame:
    return views.withColumn("ts", F.timestamp_millis("nginx_time_ms"))


def page_view_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed rows of the page-view topic's binary messages; those that cannot be decoded are left out."""
    return valid_views(decode_messages(read_table(spark, sf_dir, "page_view_messages")))


def page_view_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The page-view messages that cannot be decoded, raw, with the reason."""
    return rejected_messages(decode_messages(read_table(spark, sf_dir, "page_view_messages")))


def app_views_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views per app over 1-minute windows sliding by 5 seconds (from panes)."""
    views = with_server_time(read_table(spark, sf_dir, "page_views").select("app_key",
                                                                            "nginx_time_ms"))
    out = sliding_count(views, ["app_key"], "ts", 60, 5, "view_count")
    return out.select("app_key", "window_start", "window_end", "view_count")


def five_minute_page_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    views = with_server_time(read_table(spark, sf_dir, "page_views").select("nginx_time_ms"))
    out = tumble(views, [], "ts", 300, [F.count(F.lit(1)).alias("view_count")])
    return out.select("window_start", "window_end", "view_count")


def daily_app_views_local(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views per app per calendar day at UTC+08:00 (a day window offset by 16 h)."""
    views = with_server_time(read_table(spark, sf_dir, "page_views").select("app_key",
                                                                            "nginx_time_ms"))
    out = tumble(views, ["app_key"], "ts", 86400, [F.count(F.lit(1)).alias("view_count")],
                 offset_s=-8 * 3600)
    local_date = F.date_from_unix_date(
        F.floor((F.unix_millis("window_start") + LOCAL_OFFSET_MS) / DAY_MS).cast("int"))
    return out.select("app_key", local_date.alias("local_date"), "window_start", "window_end",
                      "view_count")


def _local_date_hour(ms):
    local = ms + F.lit(LOCAL_OFFSET_MS)
    day = F.date_format(F.date_from_unix_date(F.floor(local / DAY_MS).cast("int")), "yyyyMMdd")
    hour = F.lpad(F.floor(F.pmod(local, F.lit(DAY_MS)) / 3_600_000).cast("string"), 2, "0")
    return day, hour


# The warehouse row: (column, source column or None, type).  Columns without
# a source field are null placeholders of the declared type.
WAREHOUSE_COLUMNS = [
    ("nginx_date", None, "string"), ("event_id", "event_id", "string"),
    ("nginx_hour", None, "string"), ("nginx_time", "nginx_time_ms", "bigint"),
    ("app_key", "app_key", "bigint"), ("device_id", None, "string"),
    ("publish", "publish", "string"), ("imei", "imei", "string"), ("mac", "mac", "string"),
    ("imsi", "imsi", "string"), ("idfa", "idfa", "string"), ("uid", "uid", "string"),
    ("lat", "lat", "double"), ("lon", "lon", "double"), ("province", None, "string"),
    ("city", None, "string"), ("city_key", None, "int"), ("os", "os", "string"),
    ("os_version", "os_version", "string"), ("pkg", "pkg", "string"),
    ("version_code", "app_version_code", "bigint"), ("sdk_version", "sdk_version", "string"),
    ("app_version", "app_version", "string"), ("screen_width", None, "int"),
    ("screen_height", None, "int"), ("access_network", "network", "string"),
    ("country", "country", "string"), ("device_spec", "device_spec", "string"),
    ("time_zone", "time_zone", "string"), ("sp", "service_provider", "string"),
    ("language", "language", "string"), ("channel", "channel", "string"),
    ("event_type", "event", "string"), ("event_time", "event_time_ms", "bigint"),
    ("content_id", "content_id", "string"), ("content_model", "content_model", "string"),
    ("project", None, "string"), ("p_table", None, "string"), ("cm_module", None, "string"),
    ("cm_id", None, "bigint"), ("alg_from", None, "string"), ("position", "position", "int"),
    ("module", "module", "string"), ("start_num", "start_no", "int"), ("args", "args", "string"),
    ("card_id", None, "bigint"), ("category_id", None, "bigint"), ("topic_id", None, "bigint"),
    ("circle_id", None, "bigint"), ("remind_id", None, "bigint"), ("subject_id", None, "bigint"),
    ("story_id", None, "bigint"), ("item_id", None, "bigint"), ("section_id", None, "bigint"),
    ("ip", "client_ip", "string"), ("user_agent", "user_agent", "string"),
    ("x3d", "x3d", "double"), ("y3d", "y3d", "double"), ("z3d", "z3d", "double"),
]


def widen_page_views(views: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Page views as 59-column warehouse rows with local date and hour.

    Fields the message lacks take ``defaults[name]`` when given, else null.
    """
    defaults = defaults or {}
    day, hour = _local_date_hour(F.col("nginx_time_ms"))
    cols = []
    for name, src, typ in WAREHOUSE_COLUMNS:
        if name == "nginx_date":
            expr = day
        elif name == "nginx_hour":
            expr = hour
        elif src is not None:
            expr = F.col(src)
        else:
            expr = F.lit(defaults.get(name))
        cols.append(expr.cast(typ).alias(name))
    return views.select(*cols)


def page_views_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct page-view events as warehouse rows."""
    views = read_table(spark, sf_dir, "page_views").dropDuplicates(["event_id"])
    return widen_page_views(views)


CELL_MAPPING = {"time": ("T", "nginx_time_ms"), "app_key": ("T", "app_key"),
                "name": ("T", "event")}


def page_view_cells(views: DataFrame) -> DataFrame:
    """Each distinct event as family-T cells under its event id."""
    distinct = views.select("event_id", "nginx_time_ms", "app_key", "event") \
                    .dropDuplicates(["event_id"])
    return to_cells(distinct, "event_id", CELL_MAPPING)


def page_views_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return page_view_cells(read_table(spark, sf_dir, "page_views"))


def page_view_batches_of(views: DataFrame, size: int = 1000) -> DataFrame:
    """Per app, bulk-write batches of ``size`` views in server-time order."""
    order = ["nginx_time_ms", "event_id"]
    hour_block = F.floor(F.col("nginx_time_ms") / 3_600_000)
    numbered = number_batches(views.select("app_key", *order), ["app_key"], order, size,
                              hour_block)
    return (numbered.groupBy("app_key", "batch_no")
                    .agg(F.count(F.lit(1)).alias("row_count"),
                         F.min(F.struct(*order)).alias("_first"),
                         F.max(F.struct(*order)).alias("_last"))
                    .select("app_key", "batch_no", "row_count",
                            F.col("_first.event_id").alias("first_event_id"),
                            F.col("_last.event_id").alias("last_event_id"),
                            F.col("_first.nginx_time_ms").alias("first_time_ms"),
                            F.col("_last.nginx_time_ms").alias("last_time_ms")))


def page_view_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return page_view_batches_of(read_table(spark, sf_dir, "page_views"))


def page_views_fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page view delivered to both the archive and the cell branch."""
    views = read_table(spark, sf_dir, "page_views").select("event_id", "app_key",
                                                           "nginx_time_ms")
    return fan_out(views, ["archive", "cells"]).select("branch", "event_id", "app_key",
                                                       "nginx_time_ms")


def app_retention_of(views: DataFrame) -> DataFrame:
    """Users of each app by first local day of use, and how many are active so many days later."""
    day = F.date_from_unix_date(F.floor((F.col("nginx_time_ms") + LOCAL_OFFSET_MS) / DAY_MS).cast("int"))
    active = (views.where("uid is not null and nginx_time_ms is not null")
                   .select("app_key", "uid", day.alias("day")).distinct())
    first = active.groupBy("app_key", "uid").agg(F.min("day").alias("cohort_date"))
    cohort = ["app_key", "cohort_date"]
    counts = (active.join(first, ["app_key", "uid"])
                    .groupBy(*cohort, F.date_diff("day", "cohort_date").alias("day_no"))
                    .agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone is active on the first day, so its count is the cohort's size, and the largest.
    return counts.select(*cohort, "day_no", F.max("active_users").over(Window.partitionBy(*cohort))
                         .alias("cohort_users"), "active_users")


def app_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retention report of the page views: who comes back, by app and first day of use."""
    return app_retention_of(read_table(spark, sf_dir, "page_views").select("app_key", "uid", "nginx_time_ms"))


def usage_of(views: DataFrame) -> DataFrame:
    """Views and users per local day, then also by app, channel and version, with subtotals at each level.

    Events are first counted by user, so only these counts are copied to the
    four levels, and a user is counted once in each group.
    """
    groups = ["app_key", "channel", "app_version"]
    day = F.date_from_unix_date(F.floor((F.col("nginx_time_ms") + LOCAL_OFFSET_MS) / DAY_MS).cast("int"))
    events = views.select("event_id", "nginx_time_ms", *groups, "uid").dropDuplicates(["event_id"])
    users = events.groupBy(day.alias("local_date"), *groups, "uid").agg(F.count(F.lit(1)).alias("n"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if i < level else F.lit(None).cast(dict(users.dtypes)[c])).alias(c) for i, c in enumerate(groups)])
        for level in range(len(groups) + 1)])
    keys = ["level", "local_date", *groups]
    return (users.select("local_date", "uid", "n", F.inline(levels)).groupBy(*keys, "uid").agg(F.sum("n").alias("n"))
                 .groupBy(*keys).agg(F.sum("n").alias("view_count"), F.count("uid").alias("user_count")))


def usage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily usage report of the page views with subtotals at every level."""
    return usage_of(read_table(spark, sf_dir, "page_views"))


def cell_faults(expected: DataFrame, held: DataFrame) -> DataFrame:
    """Cells that a store lacks, holds without reason, or holds with another value."""
    cell = ["row_key", "family", "qualifier"]
    both = (expected.select(*cell, F.col("value").alias("expected_value"), F.lit(True).alias("_due"))
                    .join(held.select(*cell, F.col("value").alias("stored_value"), F.lit(True).alias("_held")), cell, "full"))
    fault = (F.when(F.col("_held").isNull(), "missing").when(F.col("_due").isNull(), "surplus")
              .when(~F.col("expected_value").eqNullSafe(F.col("stored_value")), "different"))
    return both.withColumn("fault", fault).where("fault is not null").select(*cell, "fault", "expected_value", "stored_value")


def cells_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fault of a finished load of page views into the wide-column store."""
    return cell_faults(page_views_to_cells(spark, sf_dir), read_table(spark, sf_dir, "stored_cells"))
