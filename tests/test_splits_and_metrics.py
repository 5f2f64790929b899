"""Splits, metrics, histograms and samples on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pricepanel.operators import evaluation as ev
from pricepanel.operators import splits as sp
from pricepanel.operators.ordering import global_positions, running_totals

D0 = dt.date(2020, 1, 1)


def two_tickers(spark):
    rows = []
    for name in ["B", "A"]:
        for i in range(5):
            rows.append((name, D0 + dt.timedelta(days=i), D0 + dt.timedelta(days=i + 1)))
    return spark.createDataFrame(rows, "name string, date date, next_date date")


def sides(df):
    return {(r["name"], (r["date"] - D0).days + 1): r["split"] for r in df.collect()}


def test_positional_split_holds_out_last_rows(spark):
    got = sides(sp.positional_split(two_tickers(spark), 0.2))
    assert [k for k, v in sorted(got.items()) if v == "test"] == [("B", 4), ("B", 5)]


def test_chronological_split_drops_leaking_labels(spark):
    got = sides(sp.chronological_split(two_tickers(spark), 0.2))
    assert sorted(k for k, v in got.items() if v == "test") == [("A", 5), ("B", 5)]
    assert ("A", 4) not in got and ("B", 4) not in got
    assert sorted(k for k, v in got.items() if v == "train") == [
        ("A", 1), ("A", 2), ("A", 3), ("B", 1), ("B", 2), ("B", 3)]


def test_positional_split_of_ninety_rows(spark):
    rows = [("T", D0 + dt.timedelta(days=i)) for i in range(90)]
    df = sp.positional_split(spark.createDataFrame(rows, "name string, date date"), 0.3)
    assert df.where(F.col("split") == "train").count() == 62


def test_global_positions_follow_name_then_date(spark):
    rows = [("b", D0), ("a", D0 + dt.timedelta(days=1)), ("a", D0), ("B", D0)]
    df = global_positions(spark.createDataFrame(rows, "name string, date date"))
    got = [(r["name"], r["date"]) for r in df.orderBy("position").collect()]
    assert got == [("B", D0), ("a", D0), ("a", D0 + dt.timedelta(days=1)), ("b", D0)]


def test_names_that_begin_alike_are_spread(spark):
    """Positions of 2,000 tickers that share their first letters; no range holds many of them."""
    names = spark.range(2000).select(F.concat(F.lit("TICKER_V"), F.col("id").cast("string")).alias("name"), F.col("id").alias("n"))
    names = names.union(spark.sql("select cast(null as string), 5L"))
    rows = running_totals(names, "name", "n", "before", "all", ranges=50).orderBy(F.asc_nulls_first("name")).collect()
    total = 0
    for r in rows:
        assert r["before"] == total and r["all"] == 1999000 + 5
        total += r["n"]
    summed = running_totals(names, "name", "n", "before", ranges=50)._jdf.queryExecution().optimizedPlan().toString()
    assert "__range" in summed and "substring" not in summed


def metrics_of(spark, pairs):
    df = spark.createDataFrame([("m", float(a), float(p)) for a, p in pairs], "model string, next_close double, prediction double")
    return ev.regression_metrics(df, ["model"]).first()


def test_metrics_example(spark):
    m = metrics_of(spark, [(1, 1), (2, 2), (3, 4), (4, 3)])
    assert math.isclose(m["mse"], 0.5) and math.isclose(m["rmse"], math.sqrt(0.5))
    assert math.isclose(m["mae"], 0.5) and math.isclose(m["r2"], 0.6)


def test_r2_of_constant_label(spark):
    assert metrics_of(spark, [(1, 1), (1, 1)])["r2"] == 1.0
    assert metrics_of(spark, [(1, 2), (1, 2)])["r2"] == 0.0


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([("m", v) for v in [0.0, 0.0, -1.0, 1.0]], "model string, residual double")
    got = sorted((r["bin"], r["lower"], r["upper"], r["count"])
                 for r in ev.histogram(df, ["model"], "residual", 2).collect())
    assert got == [(1, -1.0, 0.0, 1), (2, 0.0, 1.0, 3)]


def test_histogram_of_equal_values_is_one_bin(spark):
    df = spark.createDataFrame([("m", 2.0)] * 3, "model string, residual double")
    got = [(r["bin"], r["count"]) for r in ev.histogram(df, ["model"], "residual").collect()]
    assert got == [(1, 3)]


def test_sample_is_exact_size_and_independent_of_partitioning(spark):
    rows = [("m", f"T{i % 7}", D0 + dt.timedelta(days=i)) for i in range(200)]
    df = spark.createDataFrame(rows, "model string, name string, date date")
    a = ev.seeded_sample(df, ["model"], ["name", "date"], 50)
    b = ev.seeded_sample(df.repartition(5), ["model"], ["name", "date"], 50)
    assert a.count() == 50
    assert sorted(a.collect()) == sorted(b.collect())
    assert ev.seeded_sample(df, ["model"], ["name", "date"], 500).count() == 200


def test_sample_ranks_few_more_rows_than_it_takes(spark):
    """The smallest hashes win, and the limit set beforehand lets few others pass."""
    df = spark.range(20_000).select(F.when(F.col("id") % 4 > 0, "m").alias("model"), "id").checkpoint()
    picked = ev.seeded_sample(df, ["model"], ["id"], 300)
    ranked = df.withColumn("h", F.md5(F.concat(F.lit("42:"), F.col("id").cast("string"))))
    want = [r["id"] for m in ("model = 'm'", "model is null") for r in ranked.where(m).orderBy("h").limit(300).collect()]
    assert sorted(r["id"] for r in picked.collect()) == sorted(want)
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    assert "__limit" in plan


def test_linear_prediction_needs_one_coefficient_per_feature():
    import pytest
    with pytest.raises(ValueError):
        ev.linear_prediction(0.0, [1.0])


def test_predicted_change_of_zero_close_is_null(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 3.0)], "close double, prediction double")
    got = [r[0] for r in df.select(ev.predicted_change(F.col("prediction"), F.col("close"))).collect()]
    assert got == [None, 50.0]


def test_sorted_panel_comes_back_in_order(spark, sf001):
    from pricepanel.plans.explore_jobs import sorted_panel
    rows = sorted_panel(spark, sf001).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["name"], r["date"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))


def test_sample_does_not_gather_a_group_in_one_task(spark):
    rows = spark.range(3000).select(F.lit("m").alias("model"), F.col("id").alias("row"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the planner knew no table to be small
    try:
        picked = ev.seeded_sample(rows, ["model"], ["row"], 100)
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and picked.distinct().count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_histograms_by_model_leave_placed_rows_where_they_are(spark):
    rows = spark.range(400).select((F.col("id") % 4).alias("name"), (F.col("id") % 8).alias("request"),
                                   F.col("id").cast("double").alias("a"), (F.col("id") * F.col("id")).cast("double").alias("b"))
    got = ev.histograms_by_model(rows.repartition("name"), ["name", "request"], {"a": F.col("a"), "b": F.col("b")}, 5)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    long = rows.select("name", "request", F.inline(F.expr("array(struct('a' as model, a as error), struct('b' as model, b as error))")))
    want = ev.histogram(long, ["name", "request", "model"], "error", 5)
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(*got.columns)).isEmpty()
