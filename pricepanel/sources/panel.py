"""The price panel: one row per ticker and trading day.

Readers here always pass an explicit schema, so no inference pass runs and a
column that happens to be empty keeps its numeric type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricepanel.functions.columns import null_if_nan

PRICE_COLUMNS = ["open", "high", "low", "close"]
PANEL_COLUMNS = ["date", "open", "high", "low", "close", "volume", "name"]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)


def table_path(tables_dir: str, table: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{table}.parquet")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel as is (repeats and NaN included)."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def clean_panel(raw: DataFrame) -> DataFrame:
    """Turn NaN prices into NULL and keep exact repeat rows once.

    Rows are placed by ticker first. Both the removal of repeats and the per-ticker
    windows that follow can work on that placement, so the panel is shuffled once.
    """
    fixed = raw.select(
        "date",
        *[null_if_nan(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "name",
    )
    return fixed.repartition("name").dropDuplicates()


def load_panel(spark: SparkSession, tables_dir: str, table: str = "daily_bars") -> DataFrame:
    """The cleaned panel of a folder of tables."""
    return clean_panel(read_panel(spark, table_path(tables_dir, table)))
