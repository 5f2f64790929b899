"""Feed validation and settlement, and dashboard ticker resolution, on small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F
from pricepanel.operators import explore as ex
from pricepanel.operators import feed as fd
from pricepanel.sources.panel import PANEL_SCHEMA

MON = dt.date(2019, 9, 2)  # a Monday
SAT = dt.date(2019, 9, 7)


def ts(h):
    return dt.datetime(2019, 9, 2, h, 0, 0)


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, fd.FEED_SCHEMA)


def pub(pid, h, status, name, date, o, hi, lo, c, v):
    return (pid, ts(h), ts(h), status, name, date, o, hi, lo, c, v)


def test_reject_reasons_in_order(spark):
    # Publications made up for the test, several of them deliberately broken.
    rows = [
        pub(1, 10, "final", "A", SAT, -1.0, 1.0, 2.0, 1.0, 0),      # weekend wins over the rest
        pub(2, 10, "final", "A", MON, 0.0, 1.0, 1.0, 1.0, 5),       # open not above 0
        pub(3, 10, "final", "A", MON, 1.0, 1.0, 2.0, 1.0, 5),       # high below low
        pub(4, 10, "final", "A", MON, 1.0, None, 2.0, 1.0, 5),      # one bound missing: valid
        pub(3, 10, "final", "A", MON, 1.0, 1.0, 2.0, 1.0, 5),       # re-delivery of 3
    ]
    got = {r["pub_id"]: r["reason"] for r in fd.quarantine(feed_rows(spark, rows)).collect()}
    assert got == {1: "weekend_date", 2: "non_positive_price", 3: "high_below_low"}


def test_latest_publication_wins_whatever_the_arrival(spark):
    # Publications made up for the test.
    rows = [
        pub(10, 15, "snapshot", "A", MON, 1.0, 2.0, 1.0, 1.5, 10),
        pub(30, 21, "final", "A", MON, 1.0, 2.0, 1.0, 1.8, 30),
        pub(20, 21, "snapshot", "A", MON, 1.0, 2.0, 1.0, 1.7, 20),  # same time, lower id
        pub(40, 22, "correction", "A", MON, 0.0, 2.0, 1.0, 9.9, 40),  # invalid: ignored
    ]
    bars = fd.bars_in_force(fd.valid_publications(feed_rows(spark, rows[::-1]))).collect()
    assert [(b["pub_id"], b["close"]) for b in bars] == [(30, 1.8)]


def test_settle_updates_and_inserts(spark):
    # History and publications made up for the test.
    history = spark.createDataFrame(
        [(MON, 1.0, 1.0, 1.0, 1.0, 1, "A"), (MON, 5.0, 5.0, 5.0, 5.0, 5, "B")], PANEL_SCHEMA)
    rows = [pub(1, 21, "final", "A", MON, 2.0, None, None, 2.0, None),
            pub(2, 21, "final", "C", MON, 3.0, 3.0, 3.0, 3.0, 3)]
    got = {r["name"]: (r["close"], r["high"], r["source"])
           for r in fd.settle(history, feed_rows(spark, rows)).collect()}
    assert got == {"A": (2.0, None, "feed"), "B": (5.0, 5.0, "history"), "C": (3.0, 3.0, "feed")}


def tickers(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_ticker_search_examples(spark):
    t = tickers(spark, ["BRK.B", "AAPL", "AAL"])

    def search(s):
        return [(r["name"], r["position"]) for r in ex.ticker_search(t, s).orderBy("position").collect()]

    assert search("aa") == [("AAL", 1), ("AAPL", 2)]
    assert search(".") == [("BRK.B", 1)]
    assert search("zz") == [] and search(" aa") == []
    assert len(search("")) == 3


def test_settle_job_is_idempotent(spark, sf001):
    from pricepanel.plans import feed_jobs
    from pricepanel.sources import store
    from pricepanel.sources.panel import load_panel
    folder = tempfile.mkdtemp(prefix="settle-")
    panel_store = os.path.join(folder, "panel")
    store.create(load_panel(spark, sf001).withColumn("source", F.lit("history")), panel_store)
    feed = feed_jobs.read_feed(spark, sf001)
    feed_jobs.merge_feed_into_store(spark, panel_store, feed, os.path.join(folder, "q1"))
    once = sorted(store.read(spark, panel_store).collect())
    feed_jobs.merge_feed_into_store(spark, panel_store, feed, os.path.join(folder, "q2"))
    assert sorted(store.read(spark, panel_store).collect()) == once


def test_feature_refresh_rerun_changes_nothing(spark, sf001):
    from pricepanel.operators import indicators as ind
    from pricepanel.plans import feed_jobs
    from pricepanel.sources import store
    from pricepanel.sources.panel import load_panel
    folder = tempfile.mkdtemp(prefix="refresh-")
    features, panel_store = os.path.join(folder, "features"), os.path.join(folder, "panel")
    history = load_panel(spark, sf001)
    store.create(ind.add_features(history), features)
    store.create(history.withColumn("source", F.lit("history")), panel_store)
    winners = feed_jobs.merge_feed_into_store(spark, panel_store, feed_jobs.read_feed(spark, sf001),
                                              os.path.join(folder, "q"))
    settled = store.read(spark, panel_store)
    feed_jobs.refresh_features(spark, features, settled, winners)
    once = sorted(store.read(spark, features).collect(), key=repr)
    rebuilt = ind.add_features(settled.select(*ind.FEATURE_COLUMNS[:7]))
    assert once == sorted(rebuilt.select(*store.read(spark, features).columns).collect(), key=repr)
    feed_jobs.refresh_features(spark, features, settled, winners)
    assert sorted(store.read(spark, features).collect(), key=repr) == once


def test_refresh_rewrites_only_months_that_differ(spark):
    """One ticker with a bar on every day of a year; a correction of its fifth month is made up."""
    from pricepanel.operators import indicators as ind
    from pricepanel.plans import feed_jobs
    from pricepanel.sources import store
    from pricepanel.sources.panel import PANEL_SCHEMA
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-months-"), "features")
    day = lambda i: dt.date(2019, 1, 1) + dt.timedelta(days=i)
    bars = spark.createDataFrame([(day(i), 9.0, 11.0, 8.0, 10.0 + i % 7, 5, "A") for i in range(365)], PANEL_SCHEMA)
    store.create(ind.add_features(bars), path)
    before = {m: set(store.read(spark, path, [f"2019-{m:02d}"]).inputFiles()) for m in range(1, 13)}
    corrected = bars.where(F.col("date") == dt.date(2019, 5, 1)).withColumn("close", F.lit(99.0))
    settled = bars.where(F.col("date") != dt.date(2019, 5, 1)).union(corrected)
    feed_jobs.refresh_features(spark, path, settled, corrected.select("name", "date", *fd.VALUES))
    rewritten = [m for m, files in before.items() if files != set(store.read(spark, path, [f"2019-{m:02d}"]).inputFiles())]
    assert rewritten == [4, 5, 6]  # the label of the day before, and 50 days of averages
    assert store.read(spark, path).exceptAll(ind.add_features(settled).select(*store.read(spark, path).columns)).isEmpty()


def test_own_superseded_folders_are_deleted(spark):
    """Other jobs' folders, and those of the last versions, stay."""
    from pricepanel.sources import store
    path = os.path.join(tempfile.mkdtemp(prefix="store-old-"), "table")
    rows = lambda v: spark.createDataFrame([("A", dt.date(2019, 1, 5), v)], "name string, date date, v int")
    store.create(rows(0), path)
    store.replace_months(rows(1), path)  # by another job
    mine = [store.replace_months(rows(v), path) for v in range(2, 7)]
    left = store.drop_superseded(spark, path, mine)
    assert left == mine[-3:] and [os.path.exists(f) for f in mine] == [False, False, True, True, True]
    assert len(os.listdir(os.path.join(path, "data"))) == 5 and store.read(spark, path).first()["v"] == 6


def test_stopped_update_leaves_the_table_and_a_rerun_finishes_it(spark, monkeypatch):
    """Bars made up for the test, in three months; an update touches one."""
    from pricepanel.sources import store
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "table")
    rows = spark.createDataFrame([("A", dt.date(2019, m, 5), m) for m in (1, 2, 3)], "name string, date date, v int")
    store.create(rows, path)
    update = spark.createDataFrame([("A", dt.date(2019, 2, 5), 20), ("B", dt.date(2019, 2, 6), 21)], rows.schema)
    create = type(spark).createDataFrame

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped after the new files, before the list")

    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        store.replace_months(update, path)
    monkeypatch.setattr(type(spark), "createDataFrame", create)
    assert sorted(r.v for r in store.read(spark, path).collect()) == [1, 2, 3]
    untouched = set(store.read(spark, path, ["2019-01", "2019-03"]).inputFiles())
    store.replace_months(update, path)
    assert sorted(r.v for r in store.read(spark, path).collect()) == [1, 3, 20, 21]
    assert untouched < set(store.read(spark, path).inputFiles())
    assert not untouched & set(store.read(spark, path, ["2019-02"]).inputFiles())


def test_the_winning_bar_is_found_without_sorting_the_feed(spark, sf001):
    from pricepanel.plans import feed_jobs
    bars = fd.bars_in_force(fd.valid_publications(feed_jobs.read_feed(spark, sf001)), fd.VALUES)
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
