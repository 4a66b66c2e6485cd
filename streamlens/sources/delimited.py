"""Delimited text lines to typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ingest_delimited(lines: DataFrame, pattern: str, schema: T.StructType,
                     strip: str | None = None, line: str = "line") -> DataFrame:
    """Split each line on the regex ``pattern`` into the ``schema``'s fields.

    ``strip`` (e.g. ``"()"``) removes one enclosing pair of brackets first.
    Surplus tokens are ignored; a token that does not cast gives null.
    """
    text: Column = F.col(line)
    if strip:
        opening, closing = strip[0], strip[-1]
        text = F.regexp_replace(text, f"^\\{opening}|\\{closing}$", "")
    parts = F.split(text, pattern)
    cols = [F.try_element_at(parts, F.lit(i + 1)).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return lines.select(*cols)
