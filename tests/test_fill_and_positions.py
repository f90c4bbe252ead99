"""Forward fills and dense positions on small hand-built tables, with several ranges."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelhac.operators.fill import forward_fill, forward_fill_global
from panelhac.operators.ordering import positions
from panelhac.operators.preparation import drop_zero_cells, series_order

# Zero filter and fill: entity, value for 2000, 2001, 2002.
FIXTURE = [("A", 2000, None), ("A", 2001, 1.0), ("A", 2002, None),
           ("B", 2000, None), ("B", 2001, 0.0), ("B", 2002, 5.0),
           ("C", 2000, None), ("C", 2001, 7.0), ("C", 2002, None)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "country_name string, year int, co2 double")


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_global_fill_crosses_entities(spark, parts):
    df = drop_zero_cells(_frame(spark, FIXTURE), "co2")
    got = forward_fill_global(df, "co2", series_order("co2"), partitions=parts).orderBy("country_name", "year").collect()
    assert [(r.country_name, r.year, r.co2) for r in got] == [
        ("A", 2000, None), ("A", 2001, 1.0), ("A", 2002, 1.0),
        ("B", 2000, 1.0), ("B", 2002, 5.0),
        ("C", 2000, 5.0), ("C", 2001, 7.0), ("C", 2002, 7.0),
    ]


def test_entity_fill_stays_within_entity(spark):
    df = drop_zero_cells(_frame(spark, FIXTURE), "co2")
    got = forward_fill(df, "co2", "country_name", [F.col("year"), F.col("co2").asc_nulls_last()])
    rows = sorted((r.country_name, r.year, r.co2) for r in got.collect())
    assert rows == [("A", 2000, None), ("A", 2001, 1.0), ("A", 2002, 1.0),
                    ("B", 2000, None), ("B", 2002, 5.0),
                    ("C", 2000, None), ("C", 2001, 7.0), ("C", 2002, 7.0)]


def test_global_fill_matches_single_window(spark):
    rnd = random.Random(5)
    rows = [(f"n{rnd.randint(0, 40):02d}", rnd.randint(1990, 2000), None if rnd.random() < 0.4 else rnd.random())
            for _ in range(2000)]
    df = _frame(spark, rows)
    got = forward_fill_global(df, "co2", series_order("co2"), partitions=6)
    w = Window.orderBy(*series_order("co2")).rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("co2", F.last("co2", True).over(w))
    key = lambda r: (r.country_name, r.year, -1 if r.co2 is None else r.co2)
    assert sorted(got.collect(), key=key) == sorted(exp.collect(), key=key)


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_positions_are_dense_per_group(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b", "c"]) if rnd.random() < 0.9 else "hot", rnd.randint(0, 50), rnd.random())
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, v double")
    got = positions(df, ["k", "v"], group_cols=["g"], name="pos", partitions=parts)
    w = Window.partitionBy("g").orderBy("k", "v")
    exp = df.withColumn("pos", F.row_number().over(w) - 1)
    assert sorted(got.select("g", "k", "v", "pos").collect()) == sorted(exp.collect())


def test_positions_without_groups(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    got = positions(df, ["x"], name="pos", partitions=5).collect()
    assert sorted((r.x, r.pos) for r in got) == [(i, i) for i in range(1000)]
