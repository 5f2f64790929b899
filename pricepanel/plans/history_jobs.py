"""Jobs that keep the stored price history right: splits and differences from the feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import feed as fd
from pricepanel.operators.stock_splits import adjust_for_splits
from pricepanel.plans.feed_jobs import VALID_FEED_CTE, read_feed
from pricepanel.plans.indicator_jobs import PANEL_SQL
from pricepanel.sources.panel import PANEL_COLUMNS, load_panel
from pricepanel.sources.workspace import new_run_dir


def adjust_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the panel restated for stock splits, for the feature and training jobs to read."""
    path = os.path.join(new_run_dir(spark, "adjust_splits"), "panel")
    adjusted = adjust_for_splits(load_panel(spark, tables_dir)).select(*PANEL_COLUMNS, "factor")
    adjusted.write.parquet(path)
    return spark.read.schema(adjusted.schema).parquet(path)


def reconcile_feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars on which the stored history and the feed disagree, over the days that both cover.

    The covered days are found first, from dates alone, and limit both scans.
    """
    history, valid = load_panel(spark, tables_dir), fd.valid_publications(read_feed(spark, tables_dir))
    spans = [df.agg(F.min("date"), F.max("date")).first() for df in (load_panel(spark, tables_dir), valid)]
    if None in (*spans[0], *spans[1]):
        covered = F.lit(False)
    else:
        covered = F.col("date").between(max(s[0] for s in spans), min(s[1] for s in spans))
    return fd.differences(history.where(covered), fd.bars_in_force(valid.where(covered), ["status", *fd.VALUES]))


# --- The same results in SQL over views named like the tables. -------------

ADJUST_SPLITS_SQL = PANEL_SQL + """,
prices AS (
  SELECT *, coalesce(CASE WHEN open > 0 THEN open END, CASE WHEN close > 0 THEN close END) AS first_price,
    coalesce(CASE WHEN close > 0 THEN close END, CASE WHEN open > 0 THEN open END) AS last_price FROM panel
),
ratios AS (
  SELECT *, last_value(last_price IGNORE NULLS) OVER (PARTITION BY name ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / first_price AS ratio FROM prices
),
splits AS (
  SELECT *, CASE WHEN ratio > 1.8 AND ratio < 2.2 THEN 2 WHEN ratio > 2.7 AND ratio < 3.3 THEN 3
                 WHEN ratio > 3.6 AND ratio < 4.4 THEN 4 ELSE 1 END AS split FROM ratios
),
factors AS (
  SELECT *, CAST(coalesce(product(split) OVER (PARTITION BY name ORDER BY date
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS BIGINT) AS factor FROM splits
)
SELECT date, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
  volume * factor AS volume, name, factor FROM factors"""

RECONCILE_FEED_HISTORY_SQL = VALID_FEED_CTE + PANEL_SQL.replace("WITH panel AS", ", panel AS", 1) + """,
feed AS (
  SELECT * REPLACE (CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
                    CASE WHEN isnan(low) THEN NULL ELSE low END AS low) FROM winners
),
covered AS (
  SELECT greatest((SELECT min(date) FROM panel), (SELECT min(date) FROM feed)) AS start,
         least((SELECT max(date) FROM panel), (SELECT max(date) FROM feed)) AS stop
),
h AS (SELECT panel.* FROM panel, covered WHERE date BETWEEN start AND stop),
f AS (SELECT feed.* FROM feed, covered WHERE date BETWEEN start AND stop),
both_sides AS (
  SELECT coalesce(h.name, f.name) AS name, coalesce(h.date, f.date) AS date,
    CASE WHEN f.name IS NULL THEN 'missing_in_feed' WHEN h.name IS NULL THEN 'missing_in_history' ELSE 'changed' END AS issue,
    concat_ws(',', CASE WHEN h.open IS DISTINCT FROM f.open THEN 'open' END,
      CASE WHEN h.high IS DISTINCT FROM f.high THEN 'high' END, CASE WHEN h.low IS DISTINCT FROM f.low THEN 'low' END,
      CASE WHEN h.close IS DISTINCT FROM f.close THEN 'close' END,
      CASE WHEN h.volume IS DISTINCT FROM f.volume THEN 'volume' END) AS changed,
    f.status AS feed_status, f.close AS feed_close, f.volume AS feed_volume,
    h.close AS history_close, h.volume AS history_volume
  FROM h FULL OUTER JOIN f ON h.name = f.name AND h.date = f.date
)
SELECT name, date, issue, CASE WHEN issue = 'changed' THEN changed END AS changed_columns,
  feed_status, feed_close, feed_volume, history_close, history_volume
FROM both_sides WHERE issue <> 'changed' OR changed <> ''"""
