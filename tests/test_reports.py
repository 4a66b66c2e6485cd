"""Reports over the click log, page views, logs, trades and keyed changes, and the car feed."""

import os

import pytest

from streamlens.plans import cars, identities, market, pages
from streamlens.plans.sql import statement
from streamlens.sources.cars import ingest_car_lines
from tests.oracle import assert_same

SQL_CHECKED = {
    "app_retention": pages.app_retention,
    "trade_slippage": market.trade_slippage,
    "car_feed_ingest": cars.car_feed_ingest,
    "return_correlations": market.return_correlations,
    "usage_report": pages.usage_report,
    "cells_load_audit": pages.cells_load_audit,
    "person_identities": identities.person_identities,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(SQL_CHECKED[name](spark, folder), statement(name), folder)


def test_car_lines_are_kept_once(spark):
    # Made-up lines, some of them damaged on purpose.
    lines = [" (1, +50 ,1.5e3,7)\r", "(1,50,2.,7,9)", "", None, "(1,50,2)", "1,50,2,7", "(1,null,2,7)", "(1,5.5,2,7)",
             "(1,50,NaN,7)", "(1,50,1e999,7)", "(1,50,2d,7)", "(3000000000,50,2,7)"]
    good, bad = ingest_car_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert sorted(map(tuple, good.collect())) == [(0, 1, 50, 1500.0, 7), (1, 1, 50, 2.0, 7)]
    assert sorted(r.line_no for r in bad.collect()) == list(range(2, len(lines)))


def test_long_chains_of_devices_are_one_person(spark):
    # Made-up starts: a chain of shared devices in either order of time, a pair apart, and one without identifiers.
    chain = [(i, f"u{i // 2}", f"m{(i + 1) // 2}") for i in range(40)]
    rows = chain + [(90 - i, f"w{i // 2}", f"n{(i + 1) // 2}") for i in range(40)] + [(95, "m1", None), (96, "", None)]
    starts = spark.createDataFrame(rows, "start_id long, uid string, mac string")
    found = {(r.id_type, r.id_value): r.person_id for r in identities.persons_of(starts, ("uid", "mac")).collect()}
    assert found == {("uid", "m1"): 95} | {(t, v): 0 if v[0] in "um" else 51 for _, u, m in rows[:80] for t, v in (("uid", u), ("mac", m))}


def test_correlations_do_not_depend_on_blocks(spark):
    # Made-up returns of five codes with holes; one code never moves.
    rows = [(c, t, 0.5 if c == 4 else ((c * 7 + 3) * (t + 1) * (t + c) % 11) / 10) for c in range(5) for t in range(9) if (c + t) % 4]
    returns = spark.createDataFrame(rows, "code long, tick long, ret double")
    whole, parts = (sorted((r.code_a, r.code_b, r.tick_count, r.correlation and round(r.correlation, 9))
                           for r in market.pair_correlations(returns, size).collect()) for size in (200, 2))
    assert whole == parts and len(whole) == 10
    assert all((r[3] is None) == (r[1] == 4) for r in whole)
