"""The whole jobs on the smallest tables, and the pipeline from documents to shards."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

import corpus_pipeline
from pricepanel.llm import (boilerplate_lines, decontamination, language_id, mixing, near_duplicates, quality,
                            repeated_passages, sharding, similar_vectors, toxicity)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(os.path.join(tables, "documents.parquet")).orderBy("doc_id").collect()


def lower(text: str | None) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_what_earlier_documents_hold_is_removed(spark, tables, docs):
    if len({r.doc_id for r in docs}) < len(docs):
        pytest.skip("rows with one id count as one document")
    rows = by_id(repeated_passages.document_repeats(spark, tables))
    seen: set[int] = set()
    for d in docs:
        words = SPACED.findall(d.text or "")
        windows = [hash(tuple(words[i:i + 50])) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(rows[d.doc_id]) == (d.doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        seen.update(windows)


def test_benchmark_items_in_documents(spark, tables, docs):
    items = defaultdict(set)
    for r in spark.read.parquet(os.path.join(tables, "benchmark.parquet")).collect():
        words = ALPHANUMERIC.findall(lower(r.text))
        for i in range(max(1, len(words) - 9) if words else 0):
            items[tuple(words[i:i + 10])].add(str(r.item_id))
    sizes = {len(w) for w in items}
    rows = by_id(decontamination.benchmark_overlap(spark, tables))
    for d in docs:
        words, hit, found = ALPHANUMERIC.findall(lower(d.text)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (window := tuple(words[i:i + n])) in items:
                    hit.update(range(i, i + n))
                    found |= items[window]
        r = rows[d.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_the_mix_meets_its_targets(spark, tables, docs):
    rows = by_id(mixing.source_mix(spark, tables))
    taken, target = Counter(), {}
    for d in docs:
        r = rows[d.doc_id]
        assert r.size == len(SPACED.findall(d.text or "")) and 0 <= r.taken <= 2 * r.size
        taken[d.source] += r.taken
        assert target.setdefault(d.source, r.target) == r.target <= 2 * r.source_size
    longest = max(r.size for r in rows.values())
    assert all(abs(taken[s] - t) <= longest for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows.values())) < 1


def test_shards_are_even_and_gapless(spark, tables, docs):
    rows = by_id(sharding.document_shards(spark, tables))
    slots = defaultdict(list)
    for d in docs:
        r, text = rows[d.doc_id], (d.text or "").encode()
        digest = None if d.text is None else crc32(text)
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, digest, "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_scores_cover_every_document(spark, tables, docs):
    ids = sorted(d.doc_id for d in docs)
    for rows, folds, held in ((toxicity.document_toxicity(spark, tables).collect(), 5, 0),
                              (quality.document_quality(spark, tables).collect(), 5, 0),
                              (language_id.document_languages(spark, tables).collect(), 4, 2)):
        assert sorted(r.doc_id for r in rows) == ids and all(0 <= r.score <= 1 for r in rows)
        assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
    toxic = toxicity.document_toxicity(spark, tables)
    assert toxic.where("predicted <> int(score >= 0.5)").isEmpty()


def test_groups_lines_and_vectors_cover_every_row(spark, tables, docs):
    ids = sorted(d.doc_id for d in docs)
    groups = near_duplicates.document_groups(spark, tables).collect()
    assert sorted(r.doc_id for r in groups) == ids and all(r.component_id <= r.doc_id for r in groups)
    lines = boilerplate_lines.documents_without_boilerplate(spark, tables).collect()
    assert sorted(r.doc_id for r in lines) == ids and all(0 <= r.n_removed <= r.n_lines for r in lines)
    vectors = similar_vectors.embedding_links(spark, tables)
    assert vectors.count() == spark.read.parquet(os.path.join(tables, "embeddings.parquet")).count()


def test_pipeline_keeps_clean_documents(spark, tables, docs):
    shards = corpus_pipeline.run(spark, tables)
    assert shards.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and "shard" in shards.columns
    known = {(d.doc_id, d.text) for d in docs}
    rows = shards.collect()
    assert {(r.doc_id, r.text) for r in rows} <= known and len({r.doc_id for r in rows}) > 0.4 * len(known)
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    leaked = {r.doc_id for r in decontamination.benchmark_overlap(spark, tables).where("contaminated").collect()}
    assert not leaked & {r.doc_id for r in rows}
