"""CSV and Parquet round trips, ingest quarantine, scaling, the storage
benchmark, and the restartable feed stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricepanel.operators import feed as fd
from pricepanel.operators import indicators as ind
from pricepanel.plans.forecast_jobs import forecast_headline
from pricepanel.sources import files
from pricepanel.sources.panel import PANEL_SCHEMA, load_panel
from pricepanel.streaming import feed_stream

D0 = dt.date(2019, 9, 2)


def odd_panel(spark):
    # Bars made up for the test, with NaN, NULLs, odd names and a repeated row.
    rows = [
        (D0, 1.0, 2.0, 0.5, float("nan"), 10, "AAPL"),
        (D0, None, None, None, None, None, "  spaced "),
        (D0, 1.5, 1.5, 1.5, 1.5, 0, 'quo"te,comma'),
        (D0, 2.0, 2.0, 2.0, 2.0, 3, "Ünïcødé"),
        (D0, 2.0, 2.0, 2.0, 2.0, 3, "Ünïcødé"),
        (D0, 2.0, 2.0, 2.0, 2.0, 3, ""),
        (D0, 2.0, 2.0, 2.0, 2.0, 3, None),
        (D0, 2.0, 2.0, 2.0, 2.0, 3, "two\nlines"),
    ]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_scale_panel_names_copies(spark):
    df = files.scale_panel(odd_panel(spark).where(F.col("name") == "AAPL"), 3)
    assert sorted(r["name"] for r in df.collect()) == ["AAPL", "AAPL_v1", "AAPL_v2"]
    with pytest.raises(ValueError):
        files.scale_panel(odd_panel(spark), 0)


def test_csv_round_trip_keeps_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    files.write_csv(odd_panel(spark), path)
    back = files.read_csv(spark, path)
    norm = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in ("open", "high", "low", "close")
            else F.col(c) for c in back.columns]
    assert sorted(back.select(norm).collect(), key=repr) == sorted(odd_panel(spark).select(norm).collect(), key=repr)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")][0]) as fh:
        assert fh.readline().strip() == "date,open,high,low,close,volume,name"


def test_ingest_checks_every_field_and_the_header(spark):
    """Lines made up for the test, most of them deliberately broken."""
    src, out = tempfile.mkdtemp(prefix="ingest-src-"), tempfile.mkdtemp(prefix="ingest-out-")
    good = "2019-09-02,1.5,2.0,0.5,1.5,10,AAA"
    bad = [",1.0,2.0,0.5,1.5,10,AAA", "2019-09-02,1.5d,2.0,0.5,1.5,10,AAA", "2019-09-02,1.5,2.0,0.5,1.5,1.5,AAA",
           "2019-09-02,1.5,2.0,0.5,1.5,10,AAA,9", "2019-09-02,1.5,2.0"]
    with open(os.path.join(src, "prices.csv"), "w") as fh:
        fh.write("\n".join(["date,open,high,low,close,volume,name", good, *bad]) + "\n")
    kept = files.ingest_csv_panel(spark, src, os.path.join(out, "panel"), os.path.join(out, "bad"))
    assert [tuple(r) for r in kept.collect()] == [(D0, 1.5, 2.0, 0.5, 1.5, 10, "AAA")]
    assert sorted(r["line"] for r in spark.read.parquet(os.path.join(out, "bad")).collect()) == sorted(bad)

    swapped = tempfile.mkdtemp(prefix="ingest-src-")
    with open(os.path.join(swapped, "prices.csv"), "w") as fh:
        fh.write(f"date,close,high,low,open,volume,name\n{good}\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.ingest_csv_panel(spark, swapped, os.path.join(out, "panel2"), os.path.join(out, "bad2"))


def test_ingest_quarantines_bad_lines(spark):
    src = tempfile.mkdtemp(prefix="ingest-src-")
    # Lines made up for the test, two of them deliberately broken.
    with open(os.path.join(src, "prices.csv"), "w") as fh:
        fh.write("date,open,high,low,close,volume,name\n")
        fh.write("2019-09-02,1.0,2.0,0.5,1.5,10,AAA\n")
        fh.write("2019-09-02,1.0,2.0,0.5,1.5,10,AAA\n")
        fh.write("2019-09-03,NaN,,0.5,1.5,,AAA\n")
        fh.write("2019-02-30,1.0,2.0,0.5,1.5,10,BBB\n")
        fh.write("2019-09-02,1.0,2.0,0.5,n/a,10,CCC\n")
        fh.write("2019-09-02,1.0,2.0,0.5,1.5,10,\n")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    panel = files.ingest_csv_panel(spark, src, os.path.join(out, "panel"), os.path.join(out, "quarantine"))
    got = sorted((r["date"], r["open"], r["high"], r["volume"], r["name"]) for r in panel.collect())
    assert got == [(D0, 1.0, 2.0, 10, "AAA"), (dt.date(2019, 9, 3), None, None, None, "AAA")]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert len(bad) == 3 and all(r["file"].endswith("prices.csv") for r in bad)


def test_benchmark_reports_rows_and_missing_codecs(spark):
    out = tempfile.mkdtemp(prefix="bench-")
    variants = [files.Variant("csv", None), files.Variant("parquet", "snappy"),
                files.Variant("parquet", "no-such-codec")]
    res = {(r["format"], r["codec"]): r for r in
           files.benchmark_formats(spark, odd_panel(spark), out, scales=(2,), repeats=2,
                                   variants=variants).collect()}
    assert res[("csv", None)]["rows"] == 16 and res[("parquet", "snappy")]["rows"] == 16
    assert res[("parquet", "snappy")]["file_size_mb"] > 0 and res[("csv", None)]["error"] is None
    broken = res[("parquet", "no-such-codec")]
    assert broken["rows"] is None and broken["write_time"] is None and broken["error"]


def test_format_benchmark_uses_many_tasks_for_one_file(spark):
    """A table that one task reads is copied and written by several, row for row the same."""
    row = lambda i: (D0 + dt.timedelta(days=i // 3), 1.0, 2.0, 0.5, 1.5, i, "ABC"[i % 3])
    panel = spark.createDataFrame([row(i) for i in [*range(300), 7]], PANEL_SCHEMA).coalesce(1)
    out = tempfile.mkdtemp(prefix="formats-")
    files.benchmark_formats(spark, panel, out, scales=(3,), repeats=1, variants=[files.Variant("parquet", "snappy")])
    stored = spark.read.schema(PANEL_SCHEMA).parquet(os.path.join(out, "3x", "parquet_snappy"))
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * 903 / len(sizes)
    assert stored.count() == 903 and stored.exceptAll(files.scale_panel(panel, 3)).isEmpty()


def test_one_large_csv_file_is_split(spark):
    """Unless a quoted name holds a line break, which the ingest keeps too. Names are made up."""
    row = lambda name, i: (D0 + dt.timedelta(days=i), 1.0, 2.0, 0.5, 1.5, 10, name)
    folder = tempfile.mkdtemp(prefix="csv-split-")
    plain, broken = os.path.join(folder, "plain"), os.path.join(folder, "broken")
    files.write_csv(spark.createDataFrame([row('quo"te', i) for i in range(500)], PANEL_SCHEMA).coalesce(1), plain)
    files.write_csv(spark.createDataFrame([row("two\nlines", i) for i in range(500)], PANEL_SCHEMA).coalesce(1), broken)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4000")
    try:
        whole, split = files.read_csv(spark, broken), files.read_csv(spark, plain)
        assert (whole.count(), split.count()) == (500, 500)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        panel = files.ingest_csv_panel(spark, broken, os.path.join(folder, "out"), os.path.join(folder, "bad"))
        assert panel.count() == 500 and {r[0] for r in panel.select("name").distinct().collect()} == {"two\nlines"}
    finally:
        spark.conf.set(key, before)


def pub(pid, hour, name, day, close):
    t = dt.datetime(2019, 9, 2 + day, hour)
    return (pid, t, t, "final", name, D0 + dt.timedelta(days=day), 1.0, None, None, close, 5)


def test_stream_restart_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    # Publications made up for the test: arrival files hold late and repeated rows.
    batches = [
        [pub(1, 10, "A", 0, 1.0), pub(2, 11, "A", 0, 2.0), pub(3, 10, "B", 1, 3.0)],
        [pub(5, 12, "A", 1, 4.0), pub(2, 11, "A", 0, 2.0), pub(4, 9, "A", 0, 9.0)],
        [pub(6, 13, "B", 1, 5.0), pub(7, 14, "B", 0, 0.0), pub(8, 15, "B", 0, 6.0)],
    ]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, fd.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    feed_stream.run_bars_in_force(spark, os.path.join(landing, "*"), work)
    spark.createDataFrame(batches[2], fd.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "f2"))
    got = feed_stream.run_bars_in_force(spark, os.path.join(landing, "*"), work)
    everything = spark.createDataFrame([r for b in batches for r in b], fd.FEED_SCHEMA)
    want = fd.bars_in_force(fd.valid_publications(everything))
    cols = ["name", "date", "pub_id", "close"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    assert sorted((r["name"], r["pub_id"]) for r in got.collect()) == [("A", 2), ("A", 5), ("B", 6), ("B", 8)]
    rejected = feed_stream.read_quarantine(spark, os.path.join(work, "quarantine")).collect()
    assert [r["pub_id"] for r in rejected] == [7]


@pytest.mark.parametrize("recent_months", [1, 6])
def test_stream_forecasts_match_a_batch_over_everything(spark, sf001, monkeypatch, recent_months):
    """Late, repeated and invalid publications made up for the test, over a stop and restart."""
    monkeypatch.setattr(feed_stream, "RECENT_MONTHS", recent_months)  # one month never holds 50 days
    names = ["IDXQ"] + [r[0] for r in load_panel(spark, sf001).select("name").distinct().orderBy("name").limit(3).collect()]
    history = load_panel(spark, sf001).where(F.col("name").isin(names)).checkpoint()
    last = history.groupBy("name").agg(F.max("date")).orderBy("name").collect()
    day = lambda name, back: dict(last)[name] - dt.timedelta(days=back)
    at = lambda hour: dt.datetime(2019, 12, 2, hour)

    def bar(pid, hour, name, date, close):
        return (pid, at(hour), at(hour), "correction", name, date, close, close + 1, close - 1, close, 1000)

    a, b = names[0], names[1]
    files = [[bar(1, 10, a, day(a, 0), 50.0), bar(2, 11, a, day(a, 0), 60.0), bar(3, 9, "NEW", day(a, 0), 5.0)],
             [bar(4, 8, a, day(a, 40), 500.0), bar(2, 11, a, day(a, 0), 60.0), bar(5, 7, a, day(a, 0), 1.0)],
             [bar(6, 12, b, day(b, 1), 0.0), bar(7, 12, b, day(b, 2), 33.0)]]
    work = tempfile.mkdtemp(prefix="stream-forecast-")
    landing = os.path.join(work, "landing")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, fd.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
        if i:  # the first run meets two files, the second one more
            got = feed_stream.run_latest_forecast(spark, history, os.path.join(landing, "*"), work)
    settled = fd.settle(history, spark.createDataFrame([r for rows in files for r in rows], fd.FEED_SCHEMA))
    want = forecast_headline(ind.add_features(settled.drop("source")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.name: r.close for r in got.collect()}[a] == 60.0


def test_feed_is_reduced_without_sorting(spark):
    feed = spark.createDataFrame([pub(1, 10, "A", 0, 1.0)], fd.FEED_SCHEMA)
    best = fd.bars_in_force(feed)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert best.first()["status"] == "final"


def test_stream_latest_bar_ignores_late_older_dates(spark):
    work = tempfile.mkdtemp(prefix="stream-latest-")
    landing = os.path.join(work, "landing")
    # Made-up publications: the second file brings a late row for an older day.
    spark.createDataFrame([pub(1, 10, "A", 1, 2.0)], fd.FEED_SCHEMA).write.parquet(os.path.join(landing, "f0"))
    spark.createDataFrame([pub(2, 20, "A", 0, 9.0)], fd.FEED_SCHEMA).write.parquet(os.path.join(landing, "f1"))
    got = feed_stream.run_latest_bar_per_ticker(spark, os.path.join(landing, "*"), work).collect()
    assert [(r["name"], r["date"], r["close"]) for r in got] == [("A", D0 + dt.timedelta(days=1), 2.0)]
