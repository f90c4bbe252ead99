"""Yearly output that readers see as one whole: a committed list of folders, switched in one step.

Every write goes to a fresh folder with one subfolder per period.  A commit is a
small file that lists, for each period, the folder that holds it; readers follow
the newest commit alone.  Until it appears they find the output before it, and a
stopped write leaves at most a folder that no commit lists.  Nothing is deleted:
folders that no recent commit lists may be removed once their readers are done.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .results import LABELLED_SCHEMA, READ_OPTIONS, WRITE_OPTIONS


def _files(spark: SparkSession, root: str):
    """The file system of ``root`` and a maker of paths below it."""
    jvm = spark.sparkContext._jvm
    path = lambda *parts: jvm.org.apache.hadoop.fs.Path("/".join([root.rstrip("/"), *parts]))
    return path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _children(fs, path) -> list[str]:
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def committed(spark: SparkSession, root: str) -> tuple[dict[str, str], int | None]:
    """The folder of each period in the newest commit, and its mark; nothing where nothing is committed."""
    fs, path = _files(spark, root)
    commits = [name for name in _children(fs, path("commits")) if name.endswith(".json")]
    if not commits:
        return {}, None
    stream = fs.open(path("commits", commits[-1]))
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return found["folders"], found["mark"]


def commit(spark: SparkSession, root: str, folders: dict[str, str], mark: int | None = None) -> None:
    """Switch readers to ``folders``; one writer at a time."""
    fs, path = _files(spark, root)
    newest = [int(name.split("-")[0]) for name in _children(fs, path("commits")) if name.endswith(".json")]
    name = f"{max(newest, default=0) + 1:012d}-{uuid.uuid4().hex}"
    stream = fs.create(path("commits", f"{name}.part"), False)
    try:
        stream.write(json.dumps({"folders": folders, "mark": mark}).encode())
    finally:
        stream.close()
    if not fs.rename(path("commits", f"{name}.part"), path("commits", f"{name}.json")):
        raise OSError(f"could not commit {name} in {root}")


def write_periods(rows: DataFrame, root: str, period_col: str = "year", fmt: str = "csv") -> dict[str, str]:
    """Write ``rows`` to a fresh folder, one subfolder per period, and return them by period.

    Files keep the period column.  Nothing is visible to readers before ``commit``.
    """
    fs, path = _files(rows.sparkSession, root)
    fresh = f"data-{uuid.uuid4().hex}"
    options = WRITE_OPTIONS if fmt == "csv" else {}
    rows.withColumn("period", F.col(period_col)).write.options(**options).partitionBy("period").format(fmt).save(
        path(fresh).toString()
    )
    found = [name for name in _children(fs, path(fresh)) if name.startswith("period=")]
    return {name.split("=", 1)[1]: f"{fresh}/{name}" for name in found}


def read_folders(spark: SparkSession, root: str, folders: list[str], schema: T.StructType = LABELLED_SCHEMA, fmt: str = "csv") -> DataFrame:
    """The rows of some folders below ``root``; none are no rows."""
    if not folders:
        return spark.createDataFrame([], schema)
    options = READ_OPTIONS if fmt == "csv" else {}
    return spark.read.schema(schema).options(**options).format(fmt).load([f"{root.rstrip('/')}/{f}" for f in folders])


def publish(rows: DataFrame, root: str, period_col: str = "year") -> None:
    """Replace all that readers of ``root`` find by ``rows``."""
    commit(rows.sparkSession, root, write_periods(rows, root, period_col))


def read_published(spark: SparkSession, root: str, schema: T.StructType = LABELLED_SCHEMA, fmt: str = "csv") -> DataFrame:
    """What the newest commit in ``root`` holds."""
    return read_folders(spark, root, sorted(committed(spark, root)[0].values()), schema, fmt)
