"""Large tables are not shuffled again to meet small ones: the small ones are sent to their rows."""

import pytest
from pyspark.sql import functions as F

from panelhac.operators.ordering import positions
from panelhac.operators.rounds import split_by_size
from panelhac.session import saved


@pytest.fixture
def rows(spark):
    """Rows that take far more than the size up to which tables are sent."""
    name, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(name, 100_000)
    year = F.when(F.col("id") < 150_000, 1).otherwise(F.col("id") % 50 + 2).cast("int")
    yield saved(spark.range(200_000).select(year.alias("year"), F.rand(3).alias("x")), "rows")
    spark.conf.set(name, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_move_rows_only_to_sort_them(rows):
    numbered = positions(rows, ["x"], ["year"])
    assert "BroadcastHashJoin" in plan(numbered) and "SortMergeJoin" not in plan(numbered)
    assert numbered.groupBy("year").agg((F.max("position") + 1 - F.count("*")).alias("gap")).where("gap <> 0").isEmpty()


def test_splitting_by_size_moves_no_rows(rows):
    small, large = split_by_size(rows, ["year"], 2000)
    assert "Exchange hash" not in plan(small) + plan(large)
    assert (small.count(), large.count()) == (50_000, 150_000)
