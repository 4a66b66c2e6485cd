"""Run one job from the command line and write its result.

    python -m streamlens hot_items /data/tables /data/out/hot_items [--format parquet]

``TABLES`` is a folder with one Parquet table per name; the result is written
to ``OUT`` (which must not exist yet) in the given format.  ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from streamlens.plans import cars, cells, clicks, keyed, logs, market, pages, words
from streamlens.session import configure

MODULES = (clicks, logs, market, pages, cars, keyed, cells, words)


def jobs() -> dict:
    """Every job: public plan functions taking (spark, sf_dir), other than
    the ``load_*`` helpers that only read a table for the jobs."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "load_")):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "sf_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m streamlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return
    if args.job not in catalog or not args.tables or not args.out:
        parser.error("give a known job, a tables folder and an output path")
    spark = configure(SparkSession.builder.appName(f"streamlens {args.job}").getOrCreate())
    catalog[args.job](spark, args.tables).write.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
