"""Batch jobs over the bar feed: quarantine, settlement into the stored panel,
and the incremental refresh of the stored feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import feed as fd
from pricepanel.operators import indicators as ind
from pricepanel.plans.indicator_jobs import FEATURES_BODY_SQL, PANEL_SQL
from pricepanel.sources import store
from pricepanel.sources.panel import PANEL_COLUMNS, load_panel, table_path
from pricepanel.sources.workspace import checkpoint_root, new_run_dir


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(fd.FEED_SCHEMA).parquet(table_path(tables_dir, "bar_feed"))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications the settlement rejects, with the reason."""
    return fd.quarantine(read_feed(spark, tables_dir))


def merge_feed_into_store(spark: SparkSession, store_path: str, feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Upsert the bars in force into a stored panel; returns those bars, stored as well.

    The feed is reduced once, and only months with a published bar are read and
    rewritten. Rejected publications are written to ``quarantine_path``, which must
    not exist yet. Rerunning the same merge, also after a stop, gives the same table.
    """
    fd.quarantine(feed).write.mode("errorifexists").parquet(quarantine_path)
    winners = fd.bars_in_force(fd.valid_publications(feed), fd.VALUES)
    path = new_run_dir(spark, "bars_in_force")
    winners.write.parquet(path)
    winners = spark.read.schema(winners.schema).parquet(path)
    touched = [r[0] for r in winners.select(store.month_of("date")).distinct().collect()]
    store.replace_months(fd.merge_bars(store.read(spark, store_path, touched), winners), store_path)
    return winners


def settle_bar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history into a panel store, merge the feed into it, read it back."""
    run = new_run_dir(spark, "settle_bar_feed")
    panel_store = os.path.join(run, "panel")
    store.create(load_panel(spark, tables_dir).withColumn("source", F.lit("history")), panel_store)
    merge_feed_into_store(spark, panel_store, read_feed(spark, tables_dir), os.path.join(run, "quarantine"))
    return store.read(spark, panel_store).select(*PANEL_COLUMNS, "source")


def refresh_features(spark: SparkSession, feature_store: str, settled: DataFrame, winners: DataFrame) -> None:
    """Bring a stored feature table up to date with a settled panel.

    A ticker changes when one of its published bars differs from the stored row or is
    new. Only those tickers are recomputed, over their full settled history, and only
    months in which one of their feature rows comes out different are rewritten: a
    correction of an old day reaches as far as the longest average.
    """
    old = store.read(spark, feature_store).select("name", "date", *[F.col(c).alias(f"__o_{c}") for c in fd.VALUES])
    same = F.lit(True)
    for c in fd.VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    changed = (winners.join(old.withColumn("__known", F.lit(True)), ["name", "date"], "left")
               .where(~(same & F.col("__known").isNotNull()))
               .select("name").distinct().checkpoint())
    fresh = ind.add_features(settled.select(*PANEL_COLUMNS).join(changed, "name", "left_semi")).checkpoint()
    stored = store.read(spark, feature_store).join(changed, "name", "left_semi")
    row = F.struct(*ind.FEATURE_COLUMNS)
    both = fresh.select("name", "date", row.alias("new")).join(
        stored.select("name", "date", row.alias("old")), ["name", "date"], "left")
    differing = both.where(~F.col("new").eqNullSafe(F.col("old")))
    touched = [r[0] for r in differing.select(store.month_of("date")).distinct().collect()]
    if touched:
        unchanged = store.read(spark, feature_store, touched).join(changed, "name", "left_anti")
        store.replace_months(fresh.where(store.month_of("date").isin(touched)).unionByName(unchanged), feature_store)


def incremental_feature_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature store from history, settle the feed, refresh changed tickers."""
    checkpoint_root(spark)
    run = new_run_dir(spark, "incremental_feature_refresh")
    feature_store, panel_store = os.path.join(run, "features"), os.path.join(run, "panel")
    store.create(load_panel(spark, tables_dir).withColumn("source", F.lit("history")), panel_store)
    store.create(ind.add_features(store.read(spark, panel_store)), feature_store)
    winners = merge_feed_into_store(spark, panel_store, read_feed(spark, tables_dir), os.path.join(run, "quarantine"))
    refresh_features(spark, feature_store, store.read(spark, panel_store), winners)
    return store.read(spark, feature_store).select(*ind.FEATURE_COLUMNS)


# --- The same results in SQL over views named like the tables. -------------

VALID_FEED_CTE = """
WITH pubs AS (
  SELECT * EXCLUDE (open, close),
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT DISTINCT * FROM bar_feed)
),
checked AS (
  SELECT *, CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend_date'
                 WHEN NOT (coalesce(open > 0, false) AND coalesce(close > 0, false)) THEN 'non_positive_price'
                 WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low' END AS reason
  FROM pubs
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name, date ORDER BY published_at DESC, pub_id DESC) AS rk
    FROM checked WHERE reason IS NULL) WHERE rk = 1
)"""

FEED_QUARANTINE_SQL = VALID_FEED_CTE + """
SELECT pub_id, name, date, status, reason FROM checked WHERE reason IS NOT NULL"""

SETTLED_CTE = PANEL_SQL.replace("WITH panel AS", ", panel AS", 1)

SETTLE_BAR_FEED_SQL = VALID_FEED_CTE + SETTLED_CTE + """,
settled AS (
  SELECT coalesce(w.date, p.date) AS date,
    CASE WHEN w.name IS NOT NULL THEN w.open ELSE p.open END AS open,
    CASE WHEN w.name IS NOT NULL THEN w.high ELSE p.high END AS high,
    CASE WHEN w.name IS NOT NULL THEN w.low ELSE p.low END AS low,
    CASE WHEN w.name IS NOT NULL THEN w.close ELSE p.close END AS close,
    CASE WHEN w.name IS NOT NULL THEN w.volume ELSE p.volume END AS volume,
    coalesce(w.name, p.name) AS name,
    CASE WHEN w.name IS NOT NULL THEN 'feed' ELSE 'history' END AS source
  FROM panel p FULL OUTER JOIN winners w ON p.name = w.name AND p.date = w.date
)
SELECT * FROM settled"""

INCREMENTAL_FEATURE_REFRESH_SQL = (
    SETTLE_BAR_FEED_SQL.replace("SELECT * FROM settled", "").replace(", panel AS (", ", hist AS (", 1)
    .replace("FROM panel p FULL OUTER JOIN", "FROM hist p FULL OUTER JOIN")
    + """, panel AS (SELECT date, open, high, low, close, volume, name FROM settled)"""
    + FEATURES_BODY_SQL
    + """
SELECT date, open, high, low, close, volume, name, sma_20, sma_50, rsi_14, daily_return, next_close
FROM features"""
)
