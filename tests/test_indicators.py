"""Hand-worked indicator cases, isolation between tickers, and order independence."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricepanel.operators import indicators as ind
from pricepanel.sources.panel import PANEL_SCHEMA, clean_panel

D0 = dt.date(2020, 1, 1)


def panel(spark, closes, name="A", shuffle=True, extra=True):
    # Bars made up for the test.
    rows = [(D0 + dt.timedelta(days=i), c, c, c, c, 100, name) for i, c in enumerate(closes)]
    if extra:
        # A second ticker with other prices must not change the first one's results.
        rows += [(D0 + dt.timedelta(days=i), 50.0 + i, 50.0, 50.0, 50.0 + i, 7, "B") for i in range(6)]
    if shuffle:
        rows = rows[::-1]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def by_date(df, col, name="A"):
    return [r[col] for r in df.where(F.col("name") == name).orderBy("date").collect()]


def close_enough(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (got, want)


CLOSES = [10.0, 11.0, 13.0, 12.0, 12.0, 12.0, 12.0, 9.0]


def test_returns_and_label(spark):
    p = panel(spark, CLOSES)
    df = p.select("name", "date", ind.daily_return_column().alias("r"),
                  F.lead("close").over(ind.series_window()).alias("nx"))
    close_enough(by_date(df, "r"), [None, 10, 200 / 11, -100 / 13, 0, 0, 0, -25])
    close_enough(by_date(df, "nx"), [11, 13, 12, 12, 12, 12, 9, None])


def test_gain_loss_never_null(spark):
    df = ind.add_gain_loss(panel(spark, [10.0, None, 12.0, 11.0], extra=False))
    assert by_date(df, "gain") == [0.0, 0.0, 0.0, 0.0]
    assert by_date(df, "loss") == [0.0, 0.0, 0.0, 1.0]


def test_later_rows_do_not_change_earlier_features(spark):
    short = ind.add_features(panel(spark, CLOSES[:5]))
    longer = ind.add_features(panel(spark, CLOSES[:5] + [99.0, 1.0]))
    for c in ["sma_20", "sma_50", "rsi_14", "daily_return"]:
        assert by_date(short, c) == by_date(longer, c)[:5]


def test_repeated_key_is_rejected(spark):
    rows = [(D0, 1.0, 1.0, 1.0, 1.0, 1, "A"), (D0, 2.0, 2.0, 2.0, 2.0, 1, "A")]
    df = ind.add_features(clean_panel(spark.createDataFrame(rows, PANEL_SCHEMA)))
    with pytest.raises(Exception, match="repeated key"):
        df.collect()


def test_exact_repeats_are_kept_once(spark):
    rows = [(D0, 1.0, 1.0, 1.0, 1.0, 1, "A")] * 3 + [(D0, float("nan"), 1.0, 1.0, 1.0, 1, "B"),
                                                      (D0, None, 1.0, 1.0, 1.0, 1, "B")]
    assert clean_panel(spark.createDataFrame(rows, PANEL_SCHEMA)).count() == 2


def test_crossovers_example(spark):
    diffs = [0.0, 1.0, 0.0, -1.0, -2.0, 3.0]
    rows = [(D0 + dt.timedelta(days=i), "A", 10.0 + d, 10.0) for i, d in enumerate(diffs)]
    feats = spark.createDataFrame(rows, "date date, name string, sma_20 double, sma_50 double")
    out = ind.sma_crossovers(feats).orderBy("date").collect()
    assert [(r["date"], r["direction"]) for r in out] == [(D0 + dt.timedelta(days=3), "down"),
                                                          (D0 + dt.timedelta(days=5), "up")]


def test_rsi_zone_bounds_are_neutral(spark):
    df = spark.createDataFrame([(29.9,), (30.0,), (70.0,), (70.1,)], "rsi_14 double")
    got = [r["zone"] for r in ind.add_rsi_zone(df).orderBy("rsi_14").collect()]
    assert got == ["oversold", "neutral", "neutral", "overbought"]


def test_intraday_return_of_zero_open_is_null(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 3.0)], "open double, close double")
    got = [r[0] for r in df.select(ind.intraday_return_column()).collect()]
    assert got == [None, 50.0]
