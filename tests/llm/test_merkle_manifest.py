"""The manifest against a plain one built in memory."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pricepanel.llm.merkle_manifest import manifest

from .conftest import SCHEMA, document, made_up_text

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def digest(values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and per leaf what stands left and right of its path."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """``rows`` of doc_id, text, lang, source, n_chars, received text."""
    none_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    leaves = sorted((none_first(s), none_first(i), digest((i, s, g, n, t)), digest((i, s, g, n, c)), i)
                    for i, t, g, s, n, c in rows)
    groups = [list(g) for _, g in groupby(leaves, key=lambda r: r[0])]
    trees = [plain_tree([r[2] for r in g]) for g in groups]
    root, tops = plain_tree([t[0] for t in trees]) if trees else (None, [])
    found = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for (_, _, leaf, copy, doc_id), path in zip(group, paths):
            folded = copy
            for left, right in path + top:
                folded = h(left, folded, right)
            found.append((doc_id, leaf, subroot, root, h(*[d for both in path + top for d in both]), folded, folded == root))
    return found


def compare(spark, documents, **options):
    table = spark.createDataFrame(documents, SCHEMA).repartition(3).withColumn(
        "received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = [tuple(r) for r in manifest(table, COLUMNS, received={"text": "received"}, **options).collect()]
    rows = [(i, t, g, s, n, t.lower() if t and i is not None and i % 3 == 0 else t) for i, t, g, s, n, *_ in documents]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows), key=repr)
    return got


def test_odd_documents(spark, odd_documents):
    rows = compare(spark, odd_documents + [document(300, "Some Capitals")])
    assert {r[-1] for r in rows} == {True, False}


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_trees_of_every_height(spark, levels):
    sizes = {"a": 1, "b": 2, "c": 16, "d": 17, "e": 257, "f": 600, None: 33}
    docs = [document(1000 * k + i, made_up_text(i, 3), source) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    docs += [document(10_000 + i, "Single", f"s{i}") for i in range(20)]  # more than one run of groups
    compare(spark, docs, levels=levels)


@pytest.mark.parametrize("number", [0, 1])
def test_hardly_any_rows(spark, number):
    assert len(compare(spark, [document(7, "Alone")][:number])) == number
