import random

import pytest
from pyspark.sql import functions as F
from streamlens.operators.triggers import delta_trigger_rows


def triggers(values, threshold):
    """The reports of one key, found row by row."""
    anchor, found = values[0], []
    for i, value in enumerate(values):
        if value > anchor + threshold:
            anchor = value
            found.append(i)
    return found


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_reports_do_not_depend_on_blocks(spark, block_rows):
    # Made-up odometers: one runs forward, one is swapped in places, one is set back, one stands, one is unknown at times.
    rng = random.Random(5)
    forward = [i * 9.0 + rng.random() for i in range(200)]
    swapped = [forward[i ^ 1] for i in range(200)]
    keys = {1: forward, 2: swapped, 3: forward[:90] + forward[:110], 4: [3.0] * 50,
            5: [float("nan") if i % 7 == 3 else v for i, v in enumerate(forward)], 6: [8.0],
            7: [rng.uniform(0, 400) for _ in range(200)]}
    rows = [(k, t, v) for k, values in keys.items() for t, v in enumerate(values)]
    df = spark.createDataFrame(rows + rows[:20], "k int, t long, d double")
    got = delta_trigger_rows(df, "k", ["t"], "d", 50, F.floor(F.col("t") / block_rows))
    wanted = [(k, t) for k, values in keys.items() for t in triggers(values, 50)]
    assert sorted((r.k, r.t) for r in got.collect()) == sorted(wanted)


def test_no_rows_give_no_reports(spark):
    df = spark.createDataFrame([], "k int, t long, d double")
    assert delta_trigger_rows(df, "k", ["t"], "d", 50, F.col("t")).count() == 0
