"""The car feed: one reading per text line, ``(car_id,speed,distance,epoch_ms)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import is_integer_text, strip_blank
from streamlens.operators.once import evaluate_once

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def ingest_car_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split car lines (``line_no``, ``line``) into typed readings and quarantined lines with a reason.

    White space around the line and its fields is ignored, and so are surplus fields.
    """
    inner = F.regexp_extract(strip_blank(F.col("line")), r"(?s)^\((.*)\)\z", 1)
    fields = F.transform(F.split(inner, ","), strip_blank)
    car, speed, distance, time = (F.try_element_at(fields, F.lit(i)) for i in (1, 2, 3, 4))
    whole = lambda text, kind: F.when(is_integer_text(text), text.try_cast(kind))
    metres = F.when(distance.rlike(NUMBER), distance.try_cast("double"))
    parsed = evaluate_once(
        lines, _n=F.size(fields), car_id=whole(car, "int"), speed=whole(speed, "int"),
        distance=F.when(F.abs(metres) < float("inf"), metres), epoch_ms=whole(time, "bigint"))
    reason = (F.when(F.col("line").isNull() | (F.col("_n") < 4), "no brackets or too few fields")
               .when(F.col("car_id").isNull(), "bad car")
               .when(F.col("speed").isNull(), "bad speed")
               .when(F.col("distance").isNull(), "bad distance")
               .when(F.col("epoch_ms").isNull(), "bad time"))
    parsed = parsed.withColumn("reject_reason", reason)
    return (parsed.where("reject_reason is null").select("line_no", "car_id", "speed", "distance", "epoch_ms"),
            parsed.where("reject_reason is not null").select("line_no", "line", "reject_reason"))
