"""Exploration jobs: profiles, the ticker list and search, sorted views and one
ticker's window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import explore as ex
from pricepanel.operators import indicators as ind
from pricepanel.operators.splits import LABEL, MODEL_FEATURES
from pricepanel.plans.indicator_jobs import FEATURES_SQL, PANEL_SQL
from pricepanel.sources.panel import load_panel, read_panel, table_path

# Ticker and dates shown by the one-ticker view when none are given: the
# index fund, which has a full history, over the first half of 2019.
DEFAULT_TICKER = "IDXQ"
DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_END = dt.date(2019, 6, 30)
DEFAULT_SEARCH = "aa"


def ticker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.ticker_stats(load_panel(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.dataset_profile(read_panel(spark, table_path(tables_dir, "daily_bars")))


def dataset_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.dataset_profile_approx(read_panel(spark, table_path(tables_dir, "daily_bars")))


def feature_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = ind.add_features(load_panel(spark, tables_dir))
    return ex.null_audit(feats, MODEL_FEATURES + [LABEL])


def ticker_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_panel(spark, table_path(tables_dir, "daily_bars"))
    return ex.ticker_list(raw)


def ticker_search(spark: SparkSession, tables_dir: str, search: str = DEFAULT_SEARCH) -> DataFrame:
    raw = read_panel(spark, table_path(tables_dir, "daily_bars"))
    return ex.ticker_search(raw, search)


def sorted_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.sorted_panel(load_panel(spark, tables_dir))


def panel_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ex.preview(load_panel(spark, tables_dir), n)


def ticker_window(spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TICKER,
                  start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """One ticker's feature rows in a date range, indicators from its full history.

    The ticker filter is on the window's partition column, so Catalyst pushes
    it below the window into the Parquet scan; the date filter stays above
    the window, so the first row in range keeps its full-history indicators.
    """
    feats = ind.add_features(load_panel(spark, tables_dir)).where(F.col("name") == F.lit(ticker))
    return ex.date_range(feats, start, end)


# --- The same results in SQL over views named like the tables. -------------

TICKER_STATS_SQL = PANEL_SQL + """
SELECT name,
       CASE WHEN count(close) > 0 THEN (CAST(sum(CAST(round_even(close * 1000000.0, 0) AS BIGINT)) AS DOUBLE) / 1000000.0)
                                    / CAST(count(close) AS DOUBLE) END AS close_mean,
       stddev_samp(close) AS close_std,
       min(close) AS close_min, max(close) AS close_max
FROM panel GROUP BY name"""

DATASET_PROFILE_SQL = """
SELECT (SELECT count(*) FROM daily_bars) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_bars)) AS distinct_rows,
       CAST(7 AS INTEGER) AS columns,
       count(DISTINCT name) AS tickers, min(date) AS first_date, max(date) AS last_date
FROM daily_bars"""

FEATURE_NULL_AUDIT_SQL = FEATURES_SQL + """,
c AS (
  SELECT count(*) AS before,
    count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND sma_20 IS NOT NULL AND sma_50 IS NOT NULL AND rsi_14 IS NOT NULL
      AND next_close IS NOT NULL) AS after,
    count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE open IS NULL) AS open,
    count(*) FILTER (WHERE high IS NULL) AS high, count(*) FILTER (WHERE low IS NULL) AS low,
    count(*) FILTER (WHERE close IS NULL) AS close, count(*) FILTER (WHERE volume IS NULL) AS volume,
    count(*) FILTER (WHERE name IS NULL) AS name, count(*) FILTER (WHERE sma_20 IS NULL) AS sma_20,
    count(*) FILTER (WHERE sma_50 IS NULL) AS sma_50, count(*) FILTER (WHERE rsi_14 IS NULL) AS rsi_14,
    count(*) FILTER (WHERE daily_return IS NULL) AS daily_return,
    count(*) FILTER (WHERE next_close IS NULL) AS next_close
  FROM features
)
SELECT u."column", u.missing, c.before AS rows_before, c.after AS rows_after, c.before - c.after AS rows_removed
FROM c, (UNPIVOT (SELECT date, open, high, low, close, volume, name, sma_20, sma_50, rsi_14,
                         daily_return, next_close FROM c)
         ON date, open, high, low, close, volume, name, sma_20, sma_50, rsi_14, daily_return, next_close
         INTO NAME "column" VALUE missing) u"""

TICKER_LIST_SQL = """
WITH n AS (SELECT DISTINCT name FROM daily_bars),
p AS (SELECT name, row_number() OVER (ORDER BY name COLLATE C) AS position,
             max(CASE WHEN name = 'AAPL' THEN 1 ELSE 0 END) OVER () AS has_default FROM n)
SELECT name, position,
       CASE WHEN has_default = 1 THEN name = 'AAPL' ELSE position = 1 END AS is_default
FROM p"""

TICKER_SEARCH_SQL = """
WITH n AS (SELECT DISTINCT name FROM daily_bars WHERE contains(name, 'AA'))
SELECT name, row_number() OVER (ORDER BY name COLLATE C) AS position FROM n"""

SORTED_PANEL_SQL = PANEL_SQL + """
SELECT row_number() OVER (ORDER BY name COLLATE C, date) AS position,
       date, open, high, low, close, volume, name
FROM panel"""

PANEL_PREVIEW_SQL = SORTED_PANEL_SQL.replace("FROM panel", "FROM panel ORDER BY position LIMIT 5", 1)

TICKER_WINDOW_SQL = FEATURES_SQL + """
SELECT date, open, high, low, close, volume, name, sma_20, sma_50, rsi_14, daily_return, next_close
FROM features WHERE name = 'IDXQ' AND date BETWEEN DATE '2019-01-01' AND DATE '2019-06-30'"""
