"""The bar feed as a stream: bars in force per ticker-day, the newest bar per ticker,
and every ticker's current forecast.

All jobs read the feed with Structured Streaming from a folder of arriving
files, keep their progress in a checkpoint folder, and upsert every
micro-batch into a table stored by months (see :mod:`pricepanel.sources.store`). The
merge keeps, per key, the greatest publication by a fixed order, so it does
not care about arrival order or lateness, and replaying a micro-batch after a
restart rewrites the same rows: the table converges to the same content
however often the stream is stopped and resumed. No watermark is set, so
publications of any age are accepted; the state lives in the table, not in
the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.operators import feed as fd
from pricepanel.operators import indicators as ind
from pricepanel.plans.forecast_jobs import forecast_headline
from pricepanel.sources import store
from pricepanel.sources.panel import PANEL_COLUMNS
from pricepanel.sources.workspace import checkpoint_root

BARS_COLUMNS = ["name", "date", *fd.BAR_FIELDS]
LATEST_COLUMNS = ["name", "date", "published_at", "pub_id", "status", "close", "volume"]


def _ensure_store(spark: SparkSession, path: str, columns: list[str], time: str | None) -> None:
    """Create an empty table on the first run; keep an existing one."""
    if not store.exists(spark, path):
        fields = {f.name: f for f in fd.FEED_SCHEMA.fields}
        store.create(spark.createDataFrame([], T.StructType([fields[c] for c in columns])), path, time=time)


def _upsert_bars(spark: SparkSession, valid: DataFrame, path: str) -> str:
    """Merge publications into the bars in force; only their months are read and rewritten."""
    reduced = fd.bars_in_force(valid).checkpoint()
    touched = [r[0] for r in reduced.select(store.month_of("date")).distinct().collect()]
    current = store.read(spark, path, touched)
    return store.replace_months(fd.bars_in_force(current.unionByName(reduced)).select(*BARS_COLUMNS), path)


def _upsert_latest(spark: SparkSession, valid: DataFrame, path: str) -> str:
    """Merge publications into the newest bar per ticker, a table of one row per ticker."""
    both = store.read(spark, path).unionByName(fd.bars_in_force(valid).select(*LATEST_COLUMNS).checkpoint())
    newest = both.groupBy("name").agg(F.max("date").alias("date"))
    of_that_day = both.join(newest, ["name", "date"])
    latest = fd.bars_in_force(of_that_day, [c for c in LATEST_COLUMNS if c not in ("name", "date")])
    return store.replace_months(latest.select(*LATEST_COLUMNS), path, time=None)


PANEL_FIELDS = [*fd.VALUES, "published_at", "pub_id"]
RECENT_MONTHS = 6
LONGEST_AVERAGE = 50


def _upsert_forecasts(spark: SparkSession, valid: DataFrame, panel: str, forecasts: str) -> tuple[str, str]:
    """Merge publications into the panel, then renew the forecasts of the tickers they name.

    Other tickers are neither read nor computed.
    """
    bars = fd.bars_in_force(valid, PANEL_FIELDS).checkpoint()
    touched = [r[0] for r in bars.select(store.month_of("date")).distinct().collect()]
    merged = store.read(spark, panel, touched).unionByName(bars)  # history has no publication, so it gives way
    bars_folder = store.replace_months(fd.bars_in_force(merged, PANEL_FIELDS).select("name", "date", *PANEL_FIELDS), panel)

    names = bars.select("name").distinct()
    fresh = _current_forecasts(spark, panel, names)
    others = store.read(spark, forecasts).join(names, "name", "left_anti")
    return bars_folder, store.replace_all(others.unionByName(fresh), forecasts, time=None)


def _current_forecasts(spark: SparkSession, panel: str, names: DataFrame) -> DataFrame:
    """The newest scorable day of the tickers ``names`` and its forecast.

    It depends on the rows that the longest average covers, which the last few months
    hold for most tickers. Only the others, which are new, halted or lack prices, are
    computed over their whole history.
    """
    def bars(months: list[str] | None, of: DataFrame) -> DataFrame:
        return store.read(spark, panel, months).join(of, "name", "left_semi").select(*PANEL_COLUMNS)

    recent = bars(store.months(spark, panel)[-RECENT_MONTHS:], names).checkpoint()
    found = forecast_headline(ind.add_features(recent)).checkpoint()
    newest = found.select("name", F.col("date").alias("day"))
    rows_before = recent.join(newest, "name").where("date < day").groupBy("name").count()
    settled = found.join(rows_before.where(F.col("count") >= LONGEST_AVERAGE), "name", "left_semi")
    rest = names.join(settled, "name", "left_anti")
    return settled.unionByName(forecast_headline(ind.add_features(bars(None, rest))))


def _feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(fd.FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _process_available(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int,
                       each_batch: Callable[[DataFrame, int], None]) -> None:
    """Hand all files that have arrived since the last run to ``each_batch``."""
    query = (
        _feed_stream(spark, source_dir, files_per_batch).writeStream
        .foreachBatch(each_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _quarantine_batch(batch: DataFrame, epoch_id: int, quarantine_dir: str) -> None:
    rejected = fd.publications(batch).where(F.col("reason").isNotNull()).select(
        "pub_id", "name", "date", "status", "reason")
    # One folder per micro-batch: a replayed batch overwrites its own folder.
    rejected.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={epoch_id}"))


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected publications seen so far, re-deliveries once."""
    return spark.read.parquet(quarantine_dir).drop("batch_id").dropDuplicates(["pub_id"])


def run_bars_in_force(spark: SparkSession, source_dir: str, work_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Process every feed file available now into the bars-in-force table.

    ``work_dir`` holds the checkpoint, the table and the quarantine; calling
    this again after more files arrive resumes where the last run stopped.
    Returns the current table.
    """
    checkpoint_root(spark)
    table = os.path.join(work_dir, "bars")
    quarantine_dir = os.path.join(work_dir, "quarantine")
    _ensure_store(spark, table, BARS_COLUMNS, "date")

    written: list[str] = []

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()  # read twice
        _quarantine_batch(batch, epoch_id, quarantine_dir)
        written.append(_upsert_bars(spark, fd.valid_publications(batch), table))
        written[:] = store.drop_superseded(spark, table, written)
        batch.unpersist()

    _process_available(spark, source_dir, work_dir, files_per_batch, each_batch)
    return store.read(spark, table)


def run_latest_bar_per_ticker(spark: SparkSession, source_dir: str, work_dir: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Process every feed file available now into the newest-bar-per-ticker table.

    A late row for an older date never replaces a newer date, because the
    merge order starts with the date.
    """
    checkpoint_root(spark)
    table = os.path.join(work_dir, "latest")
    _ensure_store(spark, table, LATEST_COLUMNS, None)

    written: list[str] = []

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        written.append(_upsert_latest(spark, fd.valid_publications(batch), table))
        written[:] = store.drop_superseded(spark, table, written)

    _process_available(spark, source_dir, work_dir, files_per_batch, each_batch)
    return store.read(spark, table)


def run_latest_forecast(spark: SparkSession, history: DataFrame, source_dir: str, work_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Keep a table of every ticker's newest scorable day and its forecast up to date.

    ``history`` is the settled panel that the feed adds to; it is stored on the first
    run and ignored later. Every batch of feed files updates the bars it brings and the
    forecasts of their tickers, whatever the age of the bars. The table holds one row
    per ticker that has a scorable day.
    """
    checkpoint_root(spark)
    panel, forecasts = os.path.join(work_dir, "panel"), os.path.join(work_dir, "forecasts")
    if not store.exists(spark, panel):
        unpublished = {"published_at": F.lit(None).cast("timestamp"), "pub_id": F.lit(None).cast("long")}
        store.create(history.withColumns(unpublished).select("name", "date", *PANEL_FIELDS), panel)
    if not store.exists(spark, forecasts):
        stored = store.read(spark, panel).select(*PANEL_COLUMNS)
        store.create(forecast_headline(ind.add_features(stored)), forecasts, time=None)

    written: dict[str, list[str]] = {panel: [], forecasts: []}

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        made = _upsert_forecasts(spark, fd.valid_publications(batch), panel, forecasts)
        for table, folder in zip((panel, forecasts), made):
            written[table] = store.drop_superseded(spark, table, [*written[table], folder])

    _process_available(spark, source_dir, work_dir, files_per_batch, each_batch)
    return store.read(spark, forecasts)
