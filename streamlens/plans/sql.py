"""SQL statements of what each job returns, kept beside the jobs.

Each job with a plain-SQL statement of its result has a file
``streamlens/plans/sql/<job>.sql`` written for DuckDB over the same tables
registered as views by name; the test suite checks the Spark job against it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statement(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def statements() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = statement(fn[:-4])
    return out
