"""Stock splits, differences between history and feed, and what was known at a moment.
All bars and publications are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pricepanel.operators import feed as fd
from pricepanel.operators.as_of import latest_known
from pricepanel.operators.stock_splits import adjust_for_splits
from pricepanel.sources.panel import PANEL_SCHEMA

D0 = dt.date(2019, 9, 2)


def bars(spark, rows):
    """``rows`` of name, day, open, close, volume."""
    return spark.createDataFrame([(D0 + dt.timedelta(days=d), o, c, o, c, v, n) for n, d, o, c, v in rows], PANEL_SCHEMA)


def test_splits_are_restated_backwards(spark):
    panel = bars(spark, [
        ("A", 0, 100.0, 100.0, 10), ("A", 1, 101.0, 102.0, 10), ("A", 2, 51.0, 52.0, 20),
        # A third after a day without prices, then a quarter from close to close.
        ("B", 0, 90.0, 90.0, 5), ("B", 1, None, None, None), ("B", 2, 30.0, 31.0, 5), ("B", 3, 0.0, 7.8, 5),
        ("C", 0, 100.0, 100.0, 1), ("C", 1, 55.6, 56.0, 1), ("C", 2, None, 28.0, 1)])
    once = adjust_for_splits(panel)
    got = {(r.name, (r.date - D0).days): (r.factor, r.open, r.close, r.volume) for r in once.collect()}
    assert [got["A", d][0] for d in range(3)] == [2, 2, 1] and got["A", 0] == (2, 50.0, 50.0, 20)
    assert [got["B", d][0] for d in range(4)] == [12, 12, 4, 1] and got["B", 1] == (12, None, None, None)
    assert [got["C", d][0] for d in range(3)] == [2, 2, 1]  # 100 to 55.6 is no split
    again = adjust_for_splits(once.drop("factor"))
    assert again.where("factor <> 1").count() == 0
    plan = adjust_for_splits(panel)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_differences_name_what_changed(spark):
    history = bars(spark, [("A", 0, 1.0, 1.0, 1), ("A", 1, 1.0, 2.0, 3), ("B", 0, 1.0, None, 1), ("C", 0, 1.0, 1.0, 1)])
    feed = bars(spark, [("A", 0, 1.0, 1.0, 1), ("A", 1, 1.0, 2.5, 4), ("B", 0, 1.0, None, 1), ("D", 0, 1.0, 1.0, 1)])
    rows = fd.differences(history, feed.withColumn("status", F.lit("final"))).collect()
    assert {r.name: (r.issue, r.changed_columns, r.feed_close, r.history_close) for r in rows} == {
        "A": ("changed", "high,close,volume", 2.5, 2.0), "C": ("missing_in_feed", None, None, 1.0),
        "D": ("missing_in_history", None, 1.0, None)}


def test_latest_known_matches_a_plain_search(spark):
    draw = random.Random(3)
    moment = lambda: dt.datetime(2019, 12, 2) + dt.timedelta(minutes=draw.randrange(600))
    events = [(draw.choice("abc"), moment(), draw.randrange(1000)) for _ in range(300)]
    asked = [(i, draw.choice("abcd"), moment()) for i in range(200)]
    table = spark.createDataFrame(events, "k string, at timestamp, v int").select("k", "at", F.struct("v").alias("best"))
    got = latest_known(spark.createDataFrame(asked, "id int, k string, at timestamp"), table, ["k"], "best").collect()
    want = {i: max((v for e, t, v in events if e == k and t <= at), default=None) for i, k, at in asked}
    assert {r.id: r.best and r.best.v for r in got} == want and len(got) == len(asked)
