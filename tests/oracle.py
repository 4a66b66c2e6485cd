"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["user_behavior", "log_messages", "rule_docs", "trades", "quote_lines",
          "car_readings", "page_views", "kv_rows", "kv_changes", "cell_mutations",
          "lineitem", "documents", "car_lines", "busy_log_messages", "app_starts", "stored_cells"]


def canon(x):
    if x is None:
        return "NULL"
    if isinstance(x, float) and math.isnan(x):
        return "NULL"
    if x is pd.NaT:
        return "NULL"
    if isinstance(x, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(x)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day).isoformat()
    if isinstance(x, (bool, np.bool_)):
        return str(bool(x))
    if isinstance(x, (int, np.integer)):
        return str(int(x))
    if isinstance(x, (float, np.floating, decimal.Decimal)):
        f = float(x)
        if f.is_integer() and abs(f) < 1e15:
            return str(int(f))
        return f"{f:.9g}"
    if isinstance(x, dict):
        return "{" + ",".join(f"{canon(k)}:{canon(v)}" for k, v in sorted(x.items())) + "}"
    if isinstance(x, (list, tuple, np.ndarray)):
        return "[" + ",".join(canon(v) for v in x) + "]"
    if isinstance(x, bytes):
        return x.hex()
    return str(x)


def rows_of(pdf: pd.DataFrame) -> Counter:
    cols = list(pdf.columns)
    return Counter(tuple(canon(r[c]) for c in cols) for r in pdf.to_dict("records"))


def duck(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def spark_pdf(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same(df, sql: str, sf_dir: str, min_rows: int = 1):
    got = spark_pdf(df)
    want = duck(sql, sf_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert sum(w.values()) >= min_rows, "oracle returned too few rows"
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"rows differ: {sum(g.values())} vs {sum(w.values())}; "
                             f"missing {missing}; extra {extra}")
