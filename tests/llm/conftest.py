"""Documents made up for the tests: ordinary ones and every odd kind."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, shard int, copies int"


def made_up_text(seed: int, words: int) -> str:
    """Words without meaning, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 7))) for _ in range(words))


def document(doc_id, text, source="s1", lang="en"):
    """A row with extra columns whose names the operators use inside."""
    return (doc_id, text, lang, source, None if text is None else len(text), "k", "r", 99, -1)


@pytest.fixture(scope="session")
def odd_documents():
    long = made_up_text(1, 30_000)
    base = made_up_text(2, 200)
    return [
        document(1, base), document(2, base, "s2"), document(2, base, "s2"),      # copies and a repeated row
        document(3, base.replace(" ", "\t\n", 5) + " end", None), document(4, None), document(5, ""),
        document(6, " \n\t "), document(7, "one two", "s3"), document(8, "One TWO", "s3"),
        document(9, long), document(10, "prefix " + long, "s2"), document(None, "no id at all here friends", None, None),
        document(11, "ÑÓ ñó É x y z ÀÉ ß", "s1", None), document(12, made_up_text(3, 49)), document(13, made_up_text(3, 51)),
        document(14, made_up_text(3, 51).upper()), document(15, "é" * 5000, "é"),
    ] + [document(20 + i, made_up_text(100 + i // 3, 60), f"s{i % 4}") for i in range(30)]


@pytest.fixture(scope="session")
def odd_table(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
