"""Similar vectors against all pairs, and captures against dated lists."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel.llm import similar_vectors, tables, url_lists
from pricepanel.llm.tables import numbered


@pytest.mark.parametrize("block, smallest", [(2_000, 128), (40, 8)])
def test_links_match_all_pairs(spark, monkeypatch, block, smallest):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    monkeypatch.setattr(similar_vectors, "SMALLEST", smallest)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * draw.choice([0.1, 0.3, 0.5])).tolist(), i % 3) for i in range(300)]
    rows += [(400 + i, rows[5][1], rows[5][2]) for i in range(20)] + [(425, rows[5][1], 1 - rows[5][2] % 2)]
    odd = [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [None] + [1.0] * 15, 1), (504, [math.nan] * 16, 1),
           (505, [math.inf] * 16, 1), (506, rows[0][1], None), (507, rows[0][1][:8], 0), (508, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)

    good = [r for r in rows + odd if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links, top = {r[0]: 0 for r in rows + odd}, {r[0]: r[0] for r in rows + odd}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i, (a, x, label) in enumerate(good):
        for b, y, other in good[:i]:
            if label == other and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                top[high] = low
    want = sorted((i, n, find(i), find(i) == i) for i, n in links.items())
    assert sum(links.values()) > 500
    assert sorted(tuple(r) for r in similar_vectors.similar_vectors(table).collect()) == want
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_very_long_and_very_short_vectors(spark):
    x = [1.0, 2.0, 3.0]
    scales = [1.0, 1e-200, 1e200, 1e-310, 5.0]
    rows = [(i, [v * s for v in x], 1) for i, s in enumerate(scales)] + [(9, [-3e-200, 2e-200, 1e-200], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in similar_vectors.similar_vectors(table).collect()}
    assert found == {0: 4, 1: 4, 2: 4, 3: 4, 4: 4, 9: 0}


def test_a_full_cell_is_ordered_in_ranges(spark, monkeypatch):
    """All vectors lie close together, and still no run of the order holds more than a part."""
    runs = []
    monkeypatch.setattr(similar_vectors, "runs_for", lambda rows: 4)
    monkeypatch.setattr(similar_vectors, "numbered", lambda df, name, group, run, order: runs.append(
        df.groupBy(*group, run).count().agg({"count": "max"}).first()[0]) or numbered(df, name, group, run, order))
    draw = np.random.default_rng(1)
    rows = [(i, (np.eye(8)[0] + draw.normal(size=8) * 0.05).tolist(), 1) for i in range(500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.component_id for r in similar_vectors.similar_vectors(table).collect()} == {0}
    assert runs[0] < 350


def test_wide_rows_are_not_broadcast(spark):
    few = spark.range(10).select("id", F.array_repeat(F.lit("x" * 100), 1000).alias("texts"),
                                 F.sequence(F.lit(1), F.lit(500)).alias("n"))
    assert 10 * 104_000 <= tables.size_in_memory(few) < 10 * 110_000
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert not hinted(tables.small_side(few, 1_000_000)) and hinted(tables.small_side(few, 2_000_000))


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, n)


def test_captures_meet_the_list_of_their_day(spark):
    """Hosts and lists made up for the test."""
    events = spark.createDataFrame([
        ("bad", "evil.example", day(3), True), ("bad", "evil.example", day(5), True), ("bad", "evil.example", day(8), False),
        ("bad", "evil.example", day(12), True), ("bad", "evil.example", day(12), False),
        ("spam", "fine.example/ads/x", day(1), True), ("spam", "never.example", day(2), False),
        ("spam", None, day(2), True), ("spam", "null.example", None, True),
    ], "list string, entry string, at timestamp, listed boolean")
    intervals = {tuple(r) for r in url_lists.validity_intervals(events).collect()}
    assert intervals == {("bad", "evil.example", day(3), day(8)), ("bad", "evil.example", day(12), None),
                         ("spam", "fine.example/ads/x", day(1), None)}
    cases = [
        ("http://evil.example/a", day(2), []), ("http://evil.example/a", day(3), ["bad:evil.example"]),
        ("https://WWW.Sub.Evil.example:80/?q=1", day(7), ["bad:evil.example"]), ("http://evil.example", day(8), []),
        ("http://evil.example", day(20), ["bad:evil.example"]), ("http://notevil.example", day(4), []),
        ("http://fine.example/ads/x/page", day(4), ["spam:fine.example/ads/x"]), ("http://fine.example/ads/xy", day(4), []),
        ("http://null.example", day(4), []), ("not a url", day(4), []), ("", day(4), []), (None, day(4), []),
        ("http://evil.example/a", None, []), ("http://evil.example/a", day(3), ["bad:evil.example"]),
    ]
    captures = spark.createDataFrame([(u, t, "old", i) for i, (u, t, _) in enumerate(cases)],
                                     "url string, fetched_at timestamp, entries string, entry int")
    got = {r.entry: (list(r.entries), r.blocked) for r in url_lists.judge_captures(captures, events).collect()}
    assert got == {i: (found, bool(found)) for i, (_, _, found) in enumerate(cases)}
    assert url_lists.judge_captures(captures.limit(0), events).count() == 0
    assert url_lists.judge_captures(captures, events.limit(0)).where("blocked").count() == 0


def test_entries_match_at_any_path_depth(spark):
    """Hosts and lists made up for the test."""
    events = spark.createDataFrame([("deep", "site.example/a/b/c/d/e", day(1), True)],
                                   "list string, entry string, at timestamp, listed boolean")
    captures = spark.createDataFrame([("http://site.example/a/b/c/d/e/f", day(2)), ("http://site.example/a/b/c/d", day(2))],
                                     "url string, fetched_at timestamp")
    got = {r.url: list(r.entries) for r in url_lists.judge_captures(captures, events).collect()}
    assert got == {"http://site.example/a/b/c/d/e/f": ["deep:site.example/a/b/c/d/e"], "http://site.example/a/b/c/d": []}


def test_entries_match_however_they_are_written(spark):
    """Hosts and lists made up for the test."""
    written = ["www.evil.example", "Spam.example", "ads.example/Banner/", "port.example:8080", "https://WWW.full.example//x/", "www.example"]
    events = spark.createDataFrame([("bad", e, day(1), True) for e in written] + [("bad", "SPAM.example/", day(5), False)],
                                   "list string, entry string, at timestamp, listed boolean")
    cases = [("http://evil.example/a", day(2), ["bad:evil.example"]), ("http://www.spam.example", day(2), ["bad:spam.example"]),
             ("http://spam.example", day(6), []), ("http://ads.example/Banner/1", day(2), ["bad:ads.example/Banner"]),
             ("http://ads.example/banner/1", day(2), []), ("http://port.example/", day(2), ["bad:port.example"]),
             ("http://full.example/x/y", day(2), ["bad:full.example/x"]), ("http://other.example", day(2), []),
             ("http://www.example/", day(2), ["bad:www.example"])]
    captures = spark.createDataFrame([c[:2] for c in cases], "url string, fetched_at timestamp")
    got = {(r.url, r.fetched_at): list(r.entries) for r in url_lists.judge_captures(captures, events).collect()}
    assert got == {(url, at): found for url, at, found in cases}
