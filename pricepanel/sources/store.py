"""A Parquet table that can be updated by months, safely.

Rows lie in one folder per month. An update writes the new content of the months it
touches into fresh folders and then one small file that lists which folder holds each
month. Readers follow the newest such list, and nothing that is in use is ever deleted
or overwritten: a job stopped half way leaves the table as it was, and a rerun starts
from there. One job at a time may update a table.

Files are cut by data size (a rebalancing shuffle), so a large month gets many writers.

Updates leave the folders of earlier versions behind. A job that updates a table often
removes those that it wrote itself with ``drop_superseded``.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month"
LIST_SCHEMA = "version long, month string, folder string, schema string"


def month_of(time: str | None) -> Column:
    """The month a row belongs to; tables without a time column have one for all."""
    return F.lit("all") if time is None else F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def _current(spark: SparkSession, path: str) -> list:
    """The newest list: one row per month."""
    return _list(spark, path, _versions(spark, path)[-1])


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The names of the table's lists, oldest first; no list is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(os.path.join(path, "lists"))
    return sorted({r.path.rsplit("/", 2)[1] for r in files.select("path").collect()})


def _list(spark: SparkSession, path: str, version: str) -> list:
    return spark.read.schema(LIST_SCHEMA).json(os.path.join(path, "lists", version)).collect()


def _publish(df: DataFrame, path: str, time: str | None, key: str, version: int, kept: dict[str, str]) -> str:
    """Write ``df`` into fresh month folders, then the list that makes them current.

    Returns the folder that holds the month folders.
    """
    spark, data = df.sparkSession, os.path.join(path, "data", uuid.uuid4().hex)
    placed = df.withColumn(MONTH, month_of(time)).hint("rebalance", MONTH)
    placed.sortWithinPartitions(MONTH, key, *([time] if time else [])).write.partitionBy(MONTH).parquet(data)
    try:
        written = spark.read.parquet(data).select(F.col(MONTH).cast("string")).distinct().collect()
    except AnalysisException:  # no rows, no files
        written = []
    folders = kept | {r[0]: os.path.join(data, f"{MONTH}={r[0]}") for r in written}
    rows = [(version, month, folder, df.schema.json()) for month, folder in sorted(folders.items())]
    (spark.createDataFrame(rows or [(version, None, None, df.schema.json())], LIST_SCHEMA)
     .coalesce(1).write.json(os.path.join(path, "lists", f"{version:09d}-{uuid.uuid4().hex}")))
    return data


def exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(_current(spark, path))
    except AnalysisException:
        return False


def create(df: DataFrame, path: str, key: str = "name", time: str | None = "date") -> None:
    """Write a new table; an error if ``path`` holds one."""
    if exists(df.sparkSession, path):
        raise ValueError(f"{path} holds a table already")
    _publish(df, path, time, key, 0, {})


def months(spark: SparkSession, path: str) -> list[str]:
    """The months that the table has rows for, oldest first."""
    return sorted(r.month for r in _current(spark, path) if r.month)


def read(spark: SparkSession, path: str, only: list[str] | None = None) -> DataFrame:
    """The table's rows, or those of some months; other months' files are not opened."""
    rows = _current(spark, path)
    schema = T.StructType.fromJson(json.loads(rows[0].schema))
    folders = [r.folder for r in rows if r.month and (only is None or r.month in only)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_all(rows: DataFrame, path: str, key: str = "name", time: str | None = "date") -> str:
    """Make ``rows`` the whole new content of the table; returns the folder written."""
    return _publish(rows, path, time, key, _current(rows.sparkSession, path)[0].version + 1, {})


def replace_months(rows: DataFrame, path: str, key: str = "name", time: str | None = "date") -> str:
    """Make ``rows`` the whole new content of every month they fall into; returns the folder written."""
    current = _current(rows.sparkSession, path)
    return _publish(rows, path, time, key, current[0].version + 1, {r.month: r.folder for r in current if r.month})


def drop_superseded(spark: SparkSession, path: str, written: list[str], keep: int = 3) -> list[str]:
    """Delete those of the folders ``written`` that the last ``keep`` versions don't use.

    ``written`` are folders that the caller got from updates in the same run; nothing
    else is ever deleted. Readers of the last versions are not disturbed. Returns the
    folders that are left.
    """
    used = {r.folder for version in _versions(spark, path)[-keep:] for r in _list(spark, path, version) if r.folder}
    left = [folder for folder in written if any(u.startswith(folder + "/") for u in used)]
    for folder in set(written) - set(left):
        target = spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    return left
