"""Near-duplicates, repeated passages and benchmark text against plain versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from pricepanel.llm import decontamination, kernels, near_duplicates, repeated_passages

from .conftest import SCHEMA, document, made_up_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_groups(docs):
    """Each row's component by comparing all shingle sets with each other."""
    sets = []
    for doc_id, text, *_ in docs:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                    else {tuple(words)} if words else set())
    parent = {d[0]: d[0] for d in docs if d[0] is not None}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if docs[i][0] is None or docs[j][0] is None or not a:
                continue
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = top(docs[i][0]), top(docs[j][0])
                parent[max(x, y)] = min(x, y)
    return sorted((d[0], len(s), top(d[0])) for d, s in zip(docs, sets) if d[0] is not None)


def edited(text: str, seed: int, edits: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_match_comparing_all_pairs(spark, odd_documents, monkeypatch):
    base = made_up_text(7, 150)
    docs = odd_documents + [document(100 + i, edited(base, i, i % 9)) for i in range(60)]
    table = spark.createDataFrame(docs, SCHEMA)
    want = plain_groups(docs)
    for rows, shingles in ((4_000, 4_000_000), (10, 3_000)):  # the second cuts large groups into parts
        monkeypatch.setattr(near_duplicates, "GROUP_ROWS", rows)
        monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", shingles)
        got = near_duplicates.near_duplicate_groups(table).where("doc_id is not null").collect()
        assert sorted(tuple(r) for r in got) == want


def test_exact_search_needs_none_of_the_smallest_hashes(spark):
    """A linked copy in which each of the text's smallest shingles was broken by an edit."""
    base = made_up_text(11, 1500)
    text, offsets = kernels.utf8_bytes(pa.array([base]))
    begins, ends, _ = kernels.word_spans(text, offsets)
    runs = kernels.window_hashes(kernels.word_hashes(text, begins, ends), 5)
    words = base.split()
    for at in np.argsort(runs)[:near_duplicates.KEYS]:
        words[at + 2] = f"new{at}"
    docs = [document(1, base), document(2, " ".join(words))]
    keys = [set(x[:near_duplicates.KEYS].tolist()) for x in kernels.shingle_sets(pa.array([d[1] for d in docs]), 5)]
    assert not keys[0] & keys[1] and plain_groups(docs)[1][2] == 1
    table = spark.createDataFrame(docs, SCHEMA)
    found = [{r.component_id for r in near_duplicates.near_duplicate_groups(table, exact).collect()} for exact in (False, True)]
    assert found == [{1, 2}, {1}]


def test_signature_tree_finds_every_similar_pair():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2 ** 63, 400).astype(np.uint64)
    sets = [np.unique(np.where(draw.random(400) < share, draw.integers(0, 2 ** 63, 400).astype(np.uint64), base))
            for share in np.linspace(0, 0.5, 90)]
    bits = np.stack([np.frombuffer(near_duplicates._bitmap(x), "<u8") for x in sets])
    portions = near_duplicates.tree_candidates(np.array([len(x) for x in sets]), bits)
    found = {tuple(sorted(p)) for portion in portions for p in zip(*portion)}
    similar = {(i, j) for j in range(90) for i in range(j)
               if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    assert similar and similar <= found and len(found) < 90 * 89 / 2


def test_one_document_of_each_group_stays(odd_table, odd_documents):
    kept = near_duplicates.one_per_group(odd_table)
    assert kept.columns == odd_table.columns
    want = {d for d, _, top in plain_groups(odd_documents) if d == top} | {None}
    rows = kept.collect()
    assert {r.doc_id for r in rows} == want and len(rows) == len(want)
    assert {r.shard for r in rows} == {99}


def test_documents_without_id_are_compared_too(spark):
    base, other = made_up_text(70, 100), made_up_text(71, 100)
    docs = [document(1, base), document(None, base), document(None, base + " end"), document(None, other),
            document(None, other), document(None, other + " end"), document(None, ""), document(None, ""), document(None, None)]
    table = spark.createDataFrame(docs, SCHEMA)
    groups = near_duplicates.near_duplicate_groups(table).where("n_shingles > 0").collect()
    assert sorted(sum(r.component_id == c for r in groups) for c in {r.component_id for r in groups}) == [3, 3]
    assert sum(r.component_id == 1 for r in groups) == 3
    kept = near_duplicates.one_per_group(table).collect()
    assert sorted(str(r.doc_id) for r in kept if r.text) == ["1", "None"] and sum(not r.text for r in kept) == 3


def plain_repeats(docs):
    words = [WORD.findall(d[1] or "") for d in docs]
    first = {}
    for d, w in zip(docs, words):
        for k in range(len(w) - 49):
            if d[0] is not None:
                key = tuple(w[k:k + 50])
                first[key] = min(first.get(key, d[0]), d[0])
    out = []
    for d, w in zip(docs, words):
        gone = set()
        for k in range(len(w) - 49):
            if d[0] is not None and first[tuple(w[k:k + 50])] < d[0]:
                gone.update(range(k, k + 50))
        out.append((str(d[0]), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_repeats_match_comparing_all_windows(spark, odd_documents, monkeypatch):
    passage, other = made_up_text(50, 70), made_up_text(51, 52)
    docs = odd_documents + [document(200 + i, " ".join([
        made_up_text(300 + i, 20 + i), passage if i % 3 else other, made_up_text(400 + i, i), other[:-1 * (i % 2)] or other,
    ])) for i in range(20)] + [document(230, " ".join(["same"] * 130)), document(231, " ".join(["same"] * 60))]
    table = spark.createDataFrame(docs, SCHEMA)
    want = plain_repeats(docs)
    for owners, readers, size in ((1_000, 5_000, 1_000_000), (2, 3, 100)):  # the second makes many small shards
        monkeypatch.setattr(repeated_passages, "SHARD_OWNERS", owners)
        monkeypatch.setattr(repeated_passages, "SHARD_READERS", readers)
        monkeypatch.setattr(repeated_passages, "AUTOMATON_WORDS", size)
        got = repeated_passages.remove_repeats(table).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == want


def test_benchmark_words_match_a_plain_scan(spark, odd_documents):
    item = made_up_text(60, 25)
    items = [(1, item), (1, item), (2, item.upper() + "!"), (3, "Short, item"), (4, None), (5, "..."), (None, "ñandú óleo")]
    docs = odd_documents + [
        document(300, f"{made_up_text(61, 30)}\n{item}. {made_up_text(62, 4)}"), document(301, "a SHORT item, short-item"),
        document(302, " ".join(item.split()[3:14]) + " x " + " ".join(item.split()[:9])), document(303, "Ñandú óleo ñandú ÓLEO")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, SCHEMA)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        w = word.findall((text or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(i)
    want = []
    for doc_id, text, *_ in docs:
        w, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= {str(i) for i in windows[tuple(w[k:k + size])] if i is not None}
        want.append((str(doc_id), len(w), len(hit), sorted(found)))
    got = decontamination.find_benchmark_text(table, bench).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r.item_ids)) for r in got) == sorted(want)
    clean = decontamination.clean_documents(table, bench)
    assert clean.columns == table.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(d for d, _, hits, _ in want if not hits)


def test_empty_tables(spark, no_documents, odd_table):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0
    assert near_duplicates.one_per_group(no_documents).count() == 0
    assert repeated_passages.remove_repeats(no_documents).count() == 0
    assert decontamination.find_benchmark_text(no_documents, bench).count() == 0
    assert decontamination.clean_documents(odd_table, bench).count() == odd_table.count()
