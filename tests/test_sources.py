"""Lenient parsing, quarantine reasons, CSV round trips and the streaming ingest."""

import os

import pandas as pd
from pyspark.sql import functions as F

from panelhac.functions.parsing import lenient_double, lenient_integer
from panelhac.sources import panel_text, results
from panelhac.streaming.ingest import run_ingest, start_ingest
from tests.helpers import data_dir


def test_lenient_conversion(spark):
    texts = [" 12 ", "+7", "-3", "1.5", "1e3", "x", "", None, "inf", "-INF", "Infinity", "NaN", " 2.5e-1 ", "1,0", "0x10",
             "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_integer("t", "bigint").alias("i"), lenient_double("t").alias("d")).collect()
    ints = [r.i for r in got]
    assert ints[:3] == [12, 7, -3] and ints[3:] == [None] * 13
    d = [r.d for r in got]
    assert d[:5] == [12.0, 7.0, -3.0, 1.5, 1000.0]
    assert d[5:8] == [None, None, None]
    assert d[8] == float("inf") and d[9] == float("-inf") and d[10] == float("inf")
    assert d[11] != d[11]
    assert d[12] == 0.25 and d[13] is None and d[14] is None


def test_quarantine_reasons(spark):
    # Made-up lines: header row, bad year, null name, bad numbers.
    lines = [(None, "Country Name", "Year", "Co2", "Gdp"), ("1", "A", "20x", "1", "1"), ("2", None, "2000", "1", "1"),
             ("3", "B", "2000", "n/a", "1"), ("4", "C", "2000", "1", "inf"), ("5", "D ", " 2001 ", " -1.5 ", "2")]
    raw = spark.createDataFrame(lines, panel_text.RAW_SCHEMA)
    q = {r._c0: r.reason for r in panel_text.quarantine(raw).collect()}
    assert q == {None: "year", "1": "year", "2": "country", "3": "co2", "4": "gdp"}
    v = panel_text.valid_rows(raw).collect()
    assert [(r["index"], r.country, r.year, r.co2, r.gdp) for r in v] == [(5, "D ", 2001, -1.5, 2.0)]


def test_csv_round_trip_keeps_text_and_doubles(spark, tmp_path):
    # Made-up names with commas, quotes, apostrophes, accents and edge spaces.
    rows = [("Korea, Republic of", 2000, 0.1 + 0.2, 1e-300, 0), ('Say "hi"', 2000, -0.0, 5e300, 1),
            ("Côte d'Ivoire ", 2001, 1 / 3, 2.0, 2), (" lead", 2001, 123456789.123456789, 7.0, 0)]
    df = spark.createDataFrame(rows, results.LABELLED_SCHEMA)
    results.write_csv_year(df, str(tmp_path / "a"))
    results.write_partitioned(df, str(tmp_path / "b"))
    for back in (results.read_csv_year(spark, str(tmp_path / "a")), results.read_partitioned(spark, str(tmp_path / "b"))):
        assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(os.listdir(tmp_path / "a")) == ["csv_2000", "csv_2001"]


def test_stream_ingest_resumes_without_duplicates(spark, tmp_path):
    base = data_dir("sf0.001")
    src = tmp_path / "src"
    src.mkdir()
    lines = pd.read_parquet(f"{base}/panel_text.parquet")
    chunks = [lines.iloc[i::3] for i in range(3)]
    for i, c in enumerate(chunks[:2]):
        c.to_parquet(src / f"part{i}.parquet")
    out = [str(tmp_path / n) for n in ("panel", "quarantine", "ckpt")]
    # First run sees two files, one per micro-batch; a restart then sees the third.
    for q in start_ingest(spark, str(src), *out, max_files_per_trigger=1):
        q.awaitTermination()
    chunks[2].to_parquet(src / "part2.parquet")
    run_ingest(spark, str(src), *out, max_files_per_trigger=1)
    run_ingest(spark, str(src), *out)
    got = spark.read.parquet(out[0])
    raw = spark.read.parquet(f"{base}/panel_text.parquet")
    exp = panel_text.valid_rows(raw)
    assert sorted(got.collect()) == sorted(exp.collect())
    bad = spark.read.parquet(out[1])
    assert bad.count() == panel_text.quarantine(raw).count()
    assert bad.where(F.col("reason").isNull()).count() == 0
