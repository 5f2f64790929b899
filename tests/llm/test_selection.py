"""Mixing, shards, toxicity, quality and widespread lines on made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel.llm import boilerplate_lines, mixing, quality, sharding, toxicity

from .conftest import SCHEMA, document, made_up_text


def plain_targets(sizes: dict, share: float, stop: float) -> dict:
    """Targets by sharing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        part = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += part * weight[s]
            if target[s] >= stop * sizes[s]:
                left += target[s] - stop * sizes[s]
                target[s] = stop * sizes[s]
                open_.discard(s)
    return target


def test_mix_reaches_its_targets(spark, odd_documents):
    docs = odd_documents + [document(1000 + i, made_up_text(i, 5 + i % 40), f"s{i % 7}") for i in range(600)]
    docs += [document(3000 + i, made_up_text(i, 20 if i % 12 else 300), "s9") for i in range(80)]  # some are long
    table = spark.createDataFrame(docs, SCHEMA)
    rows = mixing.mix(table).collect()
    again = mixing.mix(table.repartition(5)).collect()
    count = lambda found: Counter((r.doc_id, r.size, r.size * r.copies) for r in found)
    assert len(rows) == len(docs) and count(rows) == count(again)
    sizes = defaultdict(int)
    for _, text, _, source, *_ in docs:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes, 1.5, 2.0)
    taken, by_size = defaultdict(int), {v: s for s, v in sizes.items()}
    assert len(by_size) == len(sizes)
    for r in rows:
        source = by_size[r.source_size]
        assert r.target == pytest.approx(want[source], abs=1e-6) and 0 <= r.copies <= 2
        taken[source] += r.size * r.copies
    # s1 and s2 hold one document longer than their targets, which whole documents cannot meet.
    assert all(abs(taken[s] - want[s]) <= 20 for s in ("s3", "s4", "s5", "s6", "s9"))

    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    copies = Counter()
    for r in rows:
        copies[r.doc_id, r.size] += r.copies
    got = Counter((r.doc_id, len((r.text or "").split())) for r in mixed.collect())
    assert got == Counter({k: n for k, n in copies.items() if n})


def test_odds_raise_a_documents_chance(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("node"), F.lit(0).alias("source_no"), F.lit(10).cast("long").alias("size"),
        F.xxhash64("id").alias("draw"), F.when(F.col("id") < 2000, 4.0).otherwise(1.0).alias("odds"))
    sources = spark.createDataFrame([(0, 40_000, 12_000.0)], "source_no int, source_size long, target double")
    taken = mixing.take_copies(docs, sources, "odds").where("copies = 1")
    assert taken.count() == 1200
    favoured = taken.where("node < 2000").count()
    assert 2.5 < favoured / (1200 - favoured) < 5.5


def test_mix_prefers_long_documents(spark):
    docs = [document(i, made_up_text(i, 40 if i % 2 else 10), "s1") for i in range(2000)]
    rows = mixing.mix(spark.createDataFrame(docs, SCHEMA), share=0.4).collect()
    long, short = (sum(r.copies for r in rows if r.size == n) / 1000 for n in (40, 10))
    odds = long / (1 - long) / (short / (1 - short))
    assert 2.5 < odds < 6  # four times as long
    assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= 10


def test_shards_are_even_and_keep_equal_texts(spark, odd_documents):
    draw = random.Random(5)
    groups = [made_up_text(i, 6) for i in range(60)]
    docs = odd_documents + [document(1000 + i, groups[min(int(draw.expovariate(0.1)), 59)]) for i in range(300)]
    docs += [document(2000 + i, made_up_text(5000 + i, 4)) for i in range(300)] + [document(9, "hot")] * 250
    rows = sharding.shard_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1 and len(rows) == len(docs)
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    held = defaultdict(Counter)
    for r in rows:
        if r.text_key is not None:
            held[r.text_key][r.shard] += 1
    linked = {k: c for k, c in held.items() if sum(c.values()) > 1}
    split = [c for c in linked.values() if len(c) > 1]
    assert max(sum(c.values()) for c in split) >= 250  # more copies than a shard has room for
    assert len(split) <= 0.1 * len(linked)
    placed = sharding.with_shard(spark.createDataFrame(docs, SCHEMA))
    assert placed.columns == [c for c in SCHEMA_COLUMNS if c != "shard"] + ["shard"]
    assert sorted(Counter(r.shard for r in placed.collect()).values()) == sorted(sizes.values())


def test_large_group_stays_together_where_every_document_has_a_copy(spark):
    docs = [document(i, "hot" if i < 134 else f"pair {i // 2}") for i in range(402)]
    rows = sharding.shard_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert len({r.shard for r in rows if r.doc_id < 134}) == 3  # 134 rows at 50 or 51 a shard


def test_full_shards_swap_into_the_next_best(spark):
    # Key 1 fills shard 0; its document in shard 2 can still join the two in shard 1.
    places = [(n, 1, 0) for n in range(4)] + [(4, 1, 1), (5, 1, 1), (6, 1, 2), (7, 2, 1), (8, 2, 2), (9, 2, 2)]
    state = spark.createDataFrame(places, "node long, key long, shard int")
    wishes = sharding._wishes(state.select("node", "key"), state, 3, [0, 1, 2], next_best=True)
    assert {r.node: r.best for r in wishes.collect()}[6] == 1


SCHEMA_COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def test_maximal_segments_match_the_definition():
    """Each best stretch, then the best of what is left on both sides, and so on."""

    def plain(scores, at=0):
        best = max(((sum(scores[i:j]), -(j - i), -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[2] - best[1]
        return plain(scores[:i], at) + [(at + i, at + j, best[0])] + plain(scores[j:], at + j)

    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.choice([-7, -5, -3, -2, 2.25, 3.5, 4.125, 6.0625]) + draw.random() / 100 for _ in range(draw.randrange(14))]
        got = toxicity.maximal_segments(np.array(scores), 0.0)
        assert [g[:2] for g in got] == [p[:2] for p in plain(scores)]


@pytest.fixture(scope="module")
def labelled(spark, odd_documents):
    """Made-up insults in a tenth of the documents, in passages of a few words."""
    draw = random.Random(9)
    insults = ["zorgface", "blukhead", "zorgwit", "mudbrain", "blukling"]
    docs, labels = [], []
    for i in range(1500):
        words = made_up_text(10_000 + i, 80).split()
        toxic = i % 10 == 0
        if toxic:
            at = draw.randrange(70)
            words[at:at + 3] = draw.choices(insults, k=3)
        docs.append(document(10_000 + i, " ".join(words), f"s{i % 5}"))
        labels.append((10_000 + i, int(toxic), int(not toxic)))
    labels += [(4, 1, 1), (None, 1, 0), (5, None, None), (10_000, 0, 1)]
    return (spark.createDataFrame(docs + odd_documents, SCHEMA),
            spark.createDataFrame(labels, "doc_id long, toxic int, quality int"))


def test_toxicity_holds_on_unseen_documents(labelled, odd_documents):
    docs, labels = labelled
    held = toxicity.fold(F.col("doc_id")) == 0
    rows = toxicity.score_toxicity(docs, labels).where(held & (F.col("doc_id") >= 10_000)).collect()
    wrong = [r for r in rows if (r.score >= 0.5) != (r.doc_id % 10 == 0)]
    assert len(rows) > 200 and len(wrong) <= 0.02 * len(rows)
    assert all(r.passages for r in rows if r.score >= 0.5)
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len([i for i in ids if i is None or i < 10_000]) == len(odd_documents)
    assert sum(i is not None and i >= 10_000 and i % 10 == 0 for i in ids) <= 3


def test_toxicity_without_labels_or_documents(spark, labelled, no_documents):
    docs, labels = labelled
    some = docs.where("doc_id < 100 or doc_id is null")
    assert {round(r.score, 6) < 0.5 for r in toxicity.score_toxicity(some, labels.limit(0)).collect()} == {True}
    assert toxicity.score_toxicity(no_documents, labels).count() == 0


def test_views_teach_each_other(labelled):
    docs, labels = labelled
    rows = quality.score_quality(docs, labels.where("doc_id % 3 = 0 or doc_id is null"))
    held = rows.where("held_out and doc_id >= 10000").collect()
    bad = np.array([r.doc_id % 10 == 0 for r in held])
    score = np.array([r.score for r in held])
    assert (score[bad][:, None] < score[~bad][None]).mean() > 0.9
    assert rows.count() == docs.count() and rows.where("score is null or isnan(score)").count() == 0
    assert {r.score for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}


@pytest.mark.parametrize("case", ["no documents", "no labels", "one kind to learn from"])
def test_quality_without_enough_to_learn_from(labelled, no_documents, case):
    docs, labels = labelled
    part = quality.fold(F.col("doc_id"))
    one_kind = labels.where((part == 1) | (F.col("quality") == 0))
    docs, labels = {"no documents": (no_documents, labels), "no labels": (docs, labels.limit(0)),
                    "one kind to learn from": (docs, one_kind)}[case]
    rows = quality.score_quality(docs, labels)
    assert rows.count() == docs.count() and rows.where("not score between 0 and 1 or score is null").count() == 0


def test_all_unlabelled_documents_are_judged(labelled, monkeypatch):
    docs, labels = labelled
    some = labels.where("doc_id % 3 = 0")
    judged, with_chance = [], quality._with_chance
    monkeypatch.setattr(quality, "POOL", 50)
    monkeypatch.setattr(quality, "ROUNDS", 1)
    monkeypatch.setattr(quality, "_with_chance", lambda rows, *a: judged.append(rows) or with_chance(rows, *a))
    quality.score_quality(docs, some)
    known = some.where("quality is not null").select("doc_id").distinct()
    assert judged[0].count() == docs.join(known, "doc_id", "left_anti").count()


@pytest.mark.parametrize("sites", [3, 40])
def test_widespread_lines_match_a_plain_count(spark, odd_documents, sites):
    docs = list(odd_documents)
    for i in range(120):
        lines = [f"own line {i}", "  shared by all ", "", f"shared by {i % 4}", f"half {i % 2}" if i < 2 * sites - 1 else "x"]
        docs.append(document(5000 + i, "\n".join(lines), f"site{i}"))
    table = spark.createDataFrame(docs, SCHEMA)
    seen = defaultdict(set)
    for _, text, _, source, *_ in docs:
        for line in (text or "").split("\n"):
            if line.strip(" ") and source is not None:
                seen[line.strip(" ")].add(source)
    shared = {line for line, s in seen.items() if len(s) >= sites}
    want = []
    for doc_id, text, *_ in docs:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if x.strip(" ") not in shared]
        want.append((str(doc_id), len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    got = boilerplate_lines.remove_boilerplate(table, "source", sites).collect()
    assert shared and sorted((str(r[0]), *r[1:]) for r in got) == sorted(want, key=lambda r: tuple(map(repr, r))) or (
        sorted(map(repr, ((str(r[0]), *r[1:]) for r in got))) == sorted(map(repr, want)))


def test_empty_tables(no_documents):
    assert mixing.mix(no_documents).count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0
    assert sharding.with_shard(no_documents).count() == 0
    assert boilerplate_lines.remove_boilerplate(no_documents).count() == 0
