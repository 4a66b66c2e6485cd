import os
import uuid

import pandas as pd
import pytest
from streamlens.plans import cells, words
from streamlens.plans.sql import statement
from streamlens.sinks.tables import (clear_table, save_bucketed, save_table)
from tests.oracle import assert_same

SQL_CHECKED = {
    "cell_state": cells.cell_state,
    "cell_counters": cells.cell_counters,
    "word_count": words.word_count,
    "word_count_having": words.word_count_having,
    "filtered_union_sql": words.filtered_union_sql,
    "union_then_filter": words.union_then_filter,
}


@pytest.mark.parametrize("name", [ "cell_state", "cell_counters"])
def test_odd_tables_match_sql(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(SQL_CHECKED[name](spark, odd), statement(name), odd, 0)


def test_save_modes(spark, scratch):
    name = "t_" + uuid.uuid4().hex[:8]
    a = spark.createDataFrame([(1, "a")], "key long, value string")
    save_table(spark, a, name, "create", scratch + "/t")
    save_table(spark, a, name, "create")
    assert spark.table(name).count() == 2
    with pytest.raises(ValueError):
        save_table(spark, a.withColumnRenamed("value", "v"), name, "override")
    assert spark.table(name).count() == 2
    save_table(spark, a, name, "override")
    assert spark.table(name).count() == 1
    with pytest.raises(ValueError):
        save_table(spark, a, "missing_" + name, "append")
    clear_table(spark, name)
    assert spark.table(name).count() == 0
    clear_table(spark, name, drop=True)
    clear_table(spark, name, drop=True)
    assert not spark.catalog.tableExists(name)


def test_bucketed_copy_refuses_existing(spark, scratch):
    name = "b_" + uuid.uuid4().hex[:8]
    df = spark.createDataFrame([(1, "a"), (2, "b")], "key long, value string")
    save_bucketed(spark, df, name, 4, scratch + "/b")
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception):
        save_bucketed(spark, df, name, 4, scratch + "/b2")
