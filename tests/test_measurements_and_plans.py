"""Run-log summaries on hand-built logs, the approximate profile, and the shape
of the physical plans (shuffles, no Python in the hot path)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from pricepanel.functions.columns import half_even
from pricepanel.operators import measurements as ms
from pricepanel.plans import benchmark_jobs, explore_jobs, forecast_jobs
from pricepanel.operators import indicators as ind
from pricepanel.sources.panel import load_panel, read_panel, table_path

T0 = dt.datetime(2019, 12, 1, 10, 0, 0)


@pytest.mark.parametrize("value, places, rounded", [
    (2.0005, 3, 2.0), (2.0015, 3, 2.002), (2.00051, 3, 2.001), (0.125, 2, 0.12), (0.135, 2, 0.14), (-2.0015, 3, -2.002),
    (12.25, 1, 12.2), (1e-9, 3, 0.0), (123456789.0005, 3, 123456789.0), (None, 3, None)])
def test_ties_round_to_the_even_digit(spark, value, places, rounded):
    row = spark.createDataFrame([(value,)], "x double").select(half_even("x", places)).first()
    assert row[0] == rounded


def storage_rows(spark, rows):
    full = [(i, 1, "h", T0, sc, 10, fmt, codec, phase, att, sec, size, None if sec is not None else "boom")
            for i, (sc, fmt, codec, phase, att, sec, size) in enumerate(rows)]
    return spark.createDataFrame(full, benchmark_jobs.STORAGE_RUNS_SCHEMA)


def test_report_keeps_every_variant_and_names_one_best(spark):
    # A run log made up for the test: equal times at 1x, no csv and no successful read at 10x.
    rows = [("1x", f, c, phase, 1, 2.0005, 2 ** 20) for f, c in (("csv", None), ("parquet", "none"), ("parquet", None))
            for phase in ("write", "read")]
    rows += [("10x", "parquet", "zstd", "write", 1, 1.5, 2 ** 20), ("10x", "parquet", "zstd", "read", 1, None, None)]
    got = {(r.scale, r.format, r.codec): r for r in ms.storage_report(ms.storage_run_summary(storage_rows(spark, rows))).collect()}
    assert len(got) == 4 and [k for k, r in got.items() if r.is_best] == [("1x", "csv", None)]
    csv, zstd = got["1x", "csv", None], got["10x", "parquet", "zstd"]
    assert tuple(csv)[4:11] == (2.0, 2.0, 4.001, 1.0, 1.0, 1.0, 100.0)
    assert tuple(zstd)[4:] == (1.5, None, None, 1.0, None, None, None, False)


def test_ratio_to_csv_example(spark):
    # A run log made up for the test: one write and one read per variant at 100x.
    mb = 2 ** 20
    rows = [("100x", "csv", None, "write", 1, 108.503, int(3049.49 * mb)),
            ("100x", "csv", None, "read", 1, 16.701, None),
            ("100x", "parquet", "snappy", "write", 1, 10.373, int(948.05 * mb)),
            ("100x", "parquet", "snappy", "read", 1, 1.468, None)]
    got = ms.storage_vs_csv(ms.storage_run_summary(storage_rows(spark, rows))).first()
    assert math.isclose(got["read_speedup"], 11.3767, rel_tol=1e-4)
    assert math.isclose(got["write_speedup"], 10.4601, rel_tol=1e-4)
    assert math.isclose(got["size_pct"], 31.0888, rel_tol=1e-4)


def test_summary_counts_failures_and_repeats_once(spark):
    # Attempts made up for the test, one of them failed.
    rows = [("1x", "parquet", "brotli", "write", 1, None, None),
            ("1x", "parquet", "brotli", "write", 2, 2.0, 100),
            ("1x", "parquet", "brotli", "write", 3, 4.0, 300)]
    runs = storage_rows(spark, rows)
    runs = runs.unionByName(runs.where(F.col("attempt") == 3))  # a row logged twice
    s = ms.storage_run_summary(runs).first()
    assert (s["ok_attempts"], s["failed_attempts"]) == (2, 1)
    assert s["write_time"] == 3.0 and s["write_std"] == 1.0
    assert s["read_time"] is None and s["total_time"] is None
    assert math.isclose(s["file_size_mb"], 200 / 2 ** 20)


def test_best_variant_ties_go_to_the_earlier_codec(spark):
    rows = [("1x", "parquet", "zstd", "write", 1, 1.0, 10), ("1x", "parquet", "snappy", "write", 1, 1.0, 10),
            ("1x", "csv", None, "write", 1, 5.0, 50)]
    best = {r["metric"]: r["best"] for r in ms.best_storage_variant(
        ms.storage_run_summary(storage_rows(spark, rows))).collect()}
    assert best["write_time"] == "parquet/snappy" and best["file_size_mb"] == "parquet/snappy"
    assert "read_time" not in best


def test_engine_speedups_and_best_engine(spark):
    summary = spark.createDataFrame(
        [(1, "sort", "single_thread", 4.0), (1, "sort", "multi_thread", 2.0), (1, "sort", "cluster", 2.0),
         (1, "filter", "single_thread", 1.0), (1, "filter", "multi_thread", 0.0)],
        "session_id long, operation string, engine string, mean_seconds double")
    sp = {(r["operation"], r["engine"]): (r["speedup"], r["mean_speedup"])
          for r in ms.operation_speedups(summary).collect()}
    assert sp[("sort", "multi_thread")] == (2.0, 2.0) and sp[("filter", "multi_thread")] == (None, 2.0)
    best = {r["operation"]: r["best_engine"] for r in ms.best_engine(summary).collect()}
    assert best == {"sort": "multi_thread", "filter": "multi_thread"}


def test_approximate_profile_is_close(spark, sf01):
    approx = explore_jobs.dataset_profile_approx(spark, sf01).first()
    exact = explore_jobs.dataset_profile(spark, sf01).first()
    assert abs(approx["tickers_approx"] - exact["tickers"]) <= 0.05 * exact["tickers"]
    assert (approx["rows"], approx["first_date"], approx["last_date"]) == (
        exact["rows"], exact["first_date"], exact["last_date"])


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_features_take_one_shuffle(spark, sf001):
    """One shuffle on the ticker serves the removal of exact repeats and every window;
    nothing runs in Python."""
    plan = plan_of(ind.add_features(load_panel(spark, sf001)))
    assert len(re.findall(r"hashpartitioning\(name#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange") == 2  # it appears in the tree and in its details
    assert "Python" not in plan and "ArrowEval" not in plan


def test_features_take_three_window_passes(spark, sf001):
    plan = plan_of(ind.add_features(load_panel(spark, sf001)))
    tree = plan.split("\n\n")[0]
    assert tree.count("Window") == 3 and tree.count("Sort") == 1


def test_ticker_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(explore_jobs.ticker_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,IDXQ)]" in plan


def test_only_small_tables_use_a_global_window(spark, sf001):
    """Global orders run over per-ticker counts only; the panel itself is never
    gathered into one partition."""
    rows = forecast_jobs.stored_rows(spark, sf001)
    plan = plan_of(forecast_jobs.sp.positional_split(rows, 0.2))
    assert plan.count("SinglePartition") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(read_panel(spark, table_path(sf001, "daily_bars")).select("name").distinct())
    assert "ReadSchema: struct<name:string>" in plan
