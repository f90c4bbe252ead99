"""Publishing, live updates and comparison of panel releases; all lines built here are made up."""

import math
import random

import pytest

from panelhac.plans import ingest, panel
from panelhac.plans.panel import JOB_YEARS, label_points
from panelhac.session import table_path
from panelhac.sources import releases
from panelhac.sources.panel_text import RAW_SCHEMA, valid_rows
from panelhac.streaming import live
from tests.helpers import data_dir

JOB = ["country", "year", "co2", "gdp", "label"]


def rows(df, columns=JOB):
    return sorted(df.select(*columns).collect(), key=str)


def test_update_leaves_nothing_of_the_old_release(spark):
    base = data_dir("odd")
    later = valid_rows(spark.read.parquet(table_path(base, "panel_next")))
    want = rows(panel.job_rows(later))
    assert want and rows(panel.release_update(spark, base)) == want


def test_stopped_update_keeps_the_old_release(spark, tmp_path):
    root = str(tmp_path)
    made = lambda *r: spark.createDataFrame(list(r), "country string, year int, co2 double, gdp double, label int")
    old = made(("", 1990, 0.1 + 0.2, 1e-300, 0), ('a "b", c', 1991, 5.0, 7.0, 1), (" ç\n", 1991, 5.0, 7.0, 1))
    releases.publish(old, root)
    assert rows(releases.read_published(spark, root)) == rows(old)
    new = made(("x", 1991, 1.0, 1.0, 0))
    folders = releases.write_periods(new, root)  # the update stops before its commit
    assert rows(releases.read_published(spark, root)) == rows(old)
    releases.commit(spark, root, folders)
    assert rows(releases.read_published(spark, root)) == rows(new)
    releases.publish(old.where("false"), root)
    assert releases.read_published(spark, root).count() == 0


def test_live_clusters_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(6)
    lines = [(str(i), f"area {i % 30}", str(rng.choice([1964, 1990, 1991, 2018])), f"{rng.random():.2f}", f"{rng.random():.2f}") for i in range(400)]
    lines += lines[:40] + [(None, f"area {i}", "1990", "9", "9") for i in range(33)]
    lines += [("900", "area 1", "1990", "n/a", "1"), ("901", None, "1990", "1", "1")]
    lines += [("800", "area 2", "1991", "1", "3"), ("800", "area 2", "1991", "2", "1"), ("800", "area 2", "1991", "2", "2")]
    best = {}
    for index, country, year, co2, gdp in lines:
        if country and co2 != "n/a" and year != "1964":
            line = (-1 if index is None else int(index), float(co2), float(gdp))
            best[country, int(year)] = max(best.get((country, int(year)), line), line)
    rng.shuffle(lines)
    source, root = tmp_path / "source", str(tmp_path / "live")
    columns = ["index", "country", "year", "co2", "gdp", "label"]
    for lo in range(0, len(lines), 180):  # each run is a restart
        spark.createDataFrame(lines[lo : lo + 180], RAW_SCHEMA).repartition(2).write.mode("append").parquet(str(source))
        got = live.run_live_clusters(spark, str(source), root, label_points, JOB_YEARS, files_per_delivery=1)
    current = [(None if i < 0 else i, c, y, a, b) for (c, y), (i, a, b) in best.items()]
    want = label_points(spark.createDataFrame(current, "index long, country string, year int, co2 double, gdp double"))
    assert rows(got, columns) == rows(want, columns)
    assert spark.read.parquet(f"{root}/quarantine").count() == 2

    folders, last = releases.committed(spark, f"{root}/clusters")
    repeated = valid_rows(spark.createDataFrame(lines, RAW_SCHEMA)).where("year > 1964")
    live.apply_delivery(repeated, last + 1, f"{root}/clusters", label_points)
    assert releases.committed(spark, f"{root}/clusters") == (folders, last + 1)  # no year was clustered again


def test_live_query_holds_one_line_per_area_and_year(spark):
    got = ingest.live_panel_clusters(spark, data_dir("sf0.001")).toPandas()
    points = panel.panel_points(spark, data_dir("sf0.001")).where("year between 1965 and 2018")
    assert len(got) == points.select("country", "year").distinct().count()
    assert not got.duplicated(["country", "year"]).any()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_revisions(spark, scale):
    base = data_dir(scale)
    found = []
    for name in ("panel_text", "panel_next"):
        values = {}
        for r in panel.panel_text.parse_panel(spark.read.parquet(table_path(base, name))).collect():
            for measure in ("co2", "gdp"):
                if r.country is not None and r.year is not None and r[measure] is not None and math.isfinite(r[measure]):
                    values.setdefault((r.country, r.year, measure), set()).add(r[measure])
        found.append(values)
    want = []
    for key in found[0].keys() | found[1].keys():
        old, new = (sorted(found[i].get(key, set()) - found[1 - i].get(key, set())) for i in (0, 1))
        for i in range(max(len(old), len(new))):
            a, b = old[i] if i < len(old) else None, new[i] if i < len(new) else None
            want.append((*key, "vanished" if b is None else "appeared" if a is None else "changed", a, b))
    got = panel.panel_revisions(spark, base).collect()
    assert want and sorted(map(tuple, got), key=str) == sorted(want, key=str)
