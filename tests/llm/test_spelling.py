"""Spelling variants against a plain comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pricepanel.llm import spelling

from .conftest import SCHEMA, document


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return found


def made_up_words(seed: int, number: int, letters: str, lengths: range) -> dict[str, int]:
    draw = random.Random(seed)
    return {"".join(draw.choices(letters, k=draw.choice(lengths))): draw.choice([1, 2, 3, 5, 9, 20, 50]) for _ in range(number)}


@pytest.mark.parametrize("seed", range(20))
def test_pairs_of_one_batch(seed):
    draw = random.Random(seed)
    rows = [(g, w) for g in range(3) for w in sorted(made_up_words(10 * seed + g, draw.randint(1, 60), "abé", range(1, 7)))]
    sought = np.array(sorted(draw.sample(range(len(rows)), draw.randint(1, len(rows)))))
    a, b = spelling.one_edit_pairs([w for _, w in rows], np.array([g for g, _ in rows]), sought)
    assert sorted(zip(a.tolist(), b.tolist())) == [
        (i, j) for i in sought for j in range(len(rows)) if rows[i][0] == rows[j][0] and one_edit(rows[i][1], rows[j][1])]


@pytest.mark.parametrize("group_letters", [spelling.GROUP_LETTERS, 40])
def test_near_words_in_whole_and_cut_groups(spark, group_letters):
    counts = made_up_words(1, 400, "abcé", range(1, 8)) | {"é" * 3000: 1, "é" * 3001: 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spelling.near_words(words, group_letters).collect()]
    assert sorted(got) == sorted((w, v, counts[v]) for w in counts for v in counts if one_edit(v, w))


def test_forms_and_roots(spark):
    counts = made_up_words(2, 300, "abc", range(4, 8)) | {"house": 40, "hous": 20, "houss": 10, "hozss": 5, "hozs": 2}
    rows = spelling.with_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == plain_variants(counts)
    assert {r.word: r.root for r in rows}["hozs"] == "house"


def test_variants_of_odd_documents(spark, odd_table, odd_documents, no_documents):
    counts = Counter(w for _, text, *_ in odd_documents
                     for w in spelling.WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    rows = spelling.spelling_variants(odd_table).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == plain_variants(counts)
    assert spelling.spelling_variants(no_documents).collect() == []


def test_only_ascii_letters_are_lower_cased(spark):
    docs = [document(i, "ÉCOLE école École x-ray's") for i in range(3)]
    rows = spelling.word_counts(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.word: r.n for r in rows} == {"École".lower(): 3, "École": 6}
