"""Language identification on made-up languages, each with syllables of its own."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricepanel.llm import language_id

from .conftest import SCHEMA, document


def syllables(language: int) -> list[str]:
    draw = random.Random(language)
    return [draw.choice("bcdfglmnprstvz") + draw.choice("aeiouéö") + draw.choice(["", "n", "r", "s"]) for _ in range(12)]


def sentence(language: int, seed: int, words: int) -> str:
    draw = random.Random(1000 * language + seed)
    return " ".join("".join(draw.choices(syllables(language), k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


def learnt(table):
    part = language_id.fold(F.col("doc_id"))
    return language_id.fit_languages(table.where(part != language_id.HELD_OUT).select(
        "text", "lang", (part == language_id.CALIBRATION).alias("calibrate")))


@pytest.mark.parametrize("languages", [2, 4, 9])
def test_held_out_texts(spark, languages):
    """Most texts are long enough to tell; labels are wrong in one of 20."""
    docs = []
    for i in range(120 * languages):
        lang = i % languages
        docs.append(document(i, sentence(lang, i, 5 + i % 60), lang=f"l{lang if i % 20 else (lang + 1) % languages}"))
    table = spark.createDataFrame(docs, SCHEMA)
    rows = language_id.identify_languages(table, learnt(table)).where(
        language_id.fold(F.col("doc_id")) == language_id.HELD_OUT).collect()
    right = np.mean([r.lang_pred == f"l{r.doc_id % languages}" for r in rows])
    assert len(rows) > 20 * languages and right > 0.97
    again = language_id.identify_languages(table.repartition(7), learnt(table.repartition(5))).collect()
    assert {tuple(r) for r in rows} <= {tuple(r) for r in again}


@pytest.mark.parametrize("languages", range(1, 30))
def test_codewords_differ_and_use_every_bit(languages):
    code = language_id.codewords(languages).astype(int)
    assert len({tuple(word) for word in code}) == languages and (np.abs(code.sum(0)) < max(2, languages)).all()
    if languages > 3:
        assert (code.shape[1] - code @ code.T)[~np.eye(languages, dtype=bool)].min() // 2 >= 3  # corrects an error


def test_between_two_languages_is_ambiguous(spark):
    docs = [document(i, sentence(i % 2, i, 30), lang=f"l{i % 2}") for i in range(200)]
    model = learnt(spark.createDataFrame(docs, SCHEMA))
    mixed = [document(i, sentence(0, i, 1)[:-1] + " 1234 ...", lang=None) for i in range(3)] + [document(9, "x", lang=None)]
    rows = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(mixed, SCHEMA), model).collect()}
    assert rows[9].ambiguous and rows[9].score < rows[0].score


def test_odd_documents(spark, odd_table, odd_documents, no_documents):
    rows = language_id.identify_languages(odd_table, learnt(odd_table)).collect()
    assert len(rows) == len(odd_documents)
    for r in rows:
        assert 0 <= r.score <= 1
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].lang_pred for i in (4, 5, 6, 7)] == ["und", "und", "und", "en"]  # null, empty, blank, two words
    untaught = language_id.identify_languages(odd_table, learnt(no_documents)).collect()
    assert {(r.lang_pred, r.score, r.ambiguous) for r in untaught} == {("und", 0.0, False)}
    assert language_id.identify_languages(no_documents, learnt(odd_table)).collect() == []
