"""Toxic passages by maximum-scoring segments, with a calibrated score per document.

Every word gets the log-odds of standing in a toxic document, learnt from labelled
documents with Dirichlet priors: a rare word leans on the words that begin alike,
and those on the overall rate. A linear scan then finds all maximal segments, the
passages whose summed log-odds cannot be raised by adding or dropping words. How
surprising passages are follows from extreme-value statistics: in ``n`` words
without toxicity, a segment that beats the threshold by ``s`` is expected
``n * frequency * exp(-rate * s)`` times, with both constants fitted to the tail of
plain documents. Sum statistics combine a document's best segments, and a logistic
curve fitted on labelled documents that the log-odds have not seen turns this
evidence into a probability.

Word counts are kept in a fixed number of hash buckets, so the model has the same
size whatever the corpus holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import kernels
from pricepanel.llm.tables import limit_batches, read_table, saved, small_side

FOLDS = 5
BUCKETS = 1 << 19         # per level; the model is three levels of four-byte weights
BEGINNINGS = (4, 6)       # bytes of a word's beginning that inform its prior
PRIORS = (2.0, 3.0, 4.0)  # documents that each level's prior counts for
DRIFT = 1.0               # taken off every word, so that plain text scores below zero
LEAST_SCORE = 2.0         # segments below it are no evidence

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
ENDS_WORD = np.ones(256, bool)
ENDS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def fold(doc_id: Column) -> Column:
    """A fixed fifth of the documents: 0 is held out from all learning."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def _word_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: the bucket of each word on every level, and each text's first word."""
    for start, end in kernels.slices(column):
        text, offsets = kernels.utf8_bytes(column.slice(start, end - start), lower=True)
        begins, finishes, first = kernels.word_spans(text, offsets, ENDS_WORD)
        parts = [kernels.word_hashes(text, begins, np.minimum(finishes, begins + n)) for n in BEGINNINGS]
        parts.append(kernels.word_hashes(text, begins, finishes))
        levels = [(h & np.uint64(BUCKETS - 1)).astype(np.int64) + k * BUCKETS for k, h in enumerate(parts)]
        yield np.stack(levels), first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, in how many toxic and other documents its words occur."""
    counts = np.zeros((2, (len(BEGINNINGS) + 1) * BUCKETS), np.int32)
    for batch in batches:
        toxic, row = batch.column("toxic").to_numpy(), 0
        for levels, first in _word_buckets(batch.column("text")):
            for a, z in zip(first[:-1], first[1:]):
                counts[toxic[row]][kernels.unique_sorted(levels[:, a:z].ravel())] += 1
                row += 1
    used = np.flatnonzero(counts.any(0))
    for part in np.array_split(used, len(used) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[1, part]), pa.array(counts[0, part])],
                                         names=["bucket", "toxic", "other"])


@dataclass
class ToxicityModel:
    """Document rates per bucket and the calibration of segment scores."""

    toxic: np.ndarray            # documents per bucket, all levels end to end
    other: np.ndarray
    toxic_docs: int
    other_docs: int
    rate: float = 1.0            # extreme-value law: decay with the score
    frequency: float = 1e-3      # and segments per word of plain text
    curve: tuple[float, float] = (0.0, 1.0)

    def scores(self, levels: np.ndarray) -> np.ndarray:
        """The log-odds of each word, less the drift."""
        base = min(max(self.toxic_docs / max(1, self.toxic_docs + self.other_docs), 1e-4), 1 - 1e-4)
        share = np.full(levels.shape[1], base)
        for buckets, prior in zip(levels, PRIORS):
            toxic, other = self.toxic[buckets], self.other[buckets]
            share = (toxic + prior * share) / (toxic + other + prior)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share)) - math.log(base / (1 - base)) - DRIFT

    def evidence(self, segments: list[tuple[int, int, float]], words: int, peak: float) -> float:
        """How unlikely the best segments are in plain text: minus the log of their chance.

        For each ``r`` the sum of the ``r`` best normalised scores is judged, and the
        most surprising ``r`` counts. Without segments the evidence is below -1, the
        lower the further the highest word score (``peak``) stays under the threshold.
        """
        if not segments:
            return -1.0 - min(2.0, 0.5 * (LEAST_SCORE - peak))
        expected = math.log(max(words * self.frequency, 1e-9))
        best, total = -1.0, 0.0
        for r, score in enumerate(sorted((s for *_, s in segments), reverse=True), 1):
            gain = self.rate * (score - LEAST_SCORE) - expected
            total += gain
            surprise = total - (r - 1) * math.log(max(total, 1.0)) + math.lgamma(r + 1) + math.lgamma(r)
            best = max(best, surprise)
            if gain < 0:
                break
        return best

    def probability(self, evidence: float) -> float:
        a, b = self.curve
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, a + b * evidence))))


def maximal_segments(scores: np.ndarray, least: float = LEAST_SCORE) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first word, end, score)`` of at least ``least``.

    Each positive word starts as a segment of its own. It joins the segments before
    it as long as that gives more than either part; links to the last segment with a
    smaller running total keep the scan linear.
    """
    up = np.flatnonzero(scores > 0)
    if not len(up):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, link
    for i in up.tolist():
        start, end, before, after = i, i + 1, float(total[i]), float(total[i + 1])
        at = len(kept) - 1
        while True:
            while at >= 0 and kept[at][2] >= before:
                at = kept[at][4]
            if at < 0 or kept[at][3] >= after:
                kept.append((start, end, before, after, at))
                break
            start, before, link = kept[at][0], kept[at][2], kept[at][4]
            del kept[at:]
            at = link
    return [(a, z, after - before) for a, z, before, after, _ in kept if after - before >= least]


def _learn(labelled: DataFrame) -> ToxicityModel:
    """Word rates from folds 1 to 3, calibration from fold 4."""
    counted = labelled.where("fold < 4")
    sizes = {r.toxic: r["count"] for r in counted.groupBy("toxic").count().collect()}
    buckets = (counted.select("text", "toxic").mapInArrow(_count_words, "bucket long, toxic int, other int")
               .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .select(*[F.col(c).cast("int") for c in ("bucket", "toxic", "other")]).toArrow())
    size = (len(BEGINNINGS) + 1) * BUCKETS  # bounds the rows above, too
    toxic, other = np.zeros(size, np.float32), np.zeros(size, np.float32)
    at = buckets["bucket"].to_numpy()
    toxic[at], other[at] = buckets["toxic"].to_numpy(), buckets["other"].to_numpy()
    model = ToxicityModel(toxic, other, sizes.get(1, 0), sizes.get(0, 0))

    held = labelled.where("fold = 4").select("text", "toxic")
    model.rate, model.frequency = _tail_of_plain_text(held.where("toxic = 0").select("text"), model)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for e, *_ in _passages(batch.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(found, 1)), batch.column("toxic")], names=["x", "toxic"])

    points = held.mapInArrow(evidence, "x double, toxic int").groupBy("x", "toxic").count().toArrow()
    model.curve = _logistic_curve(points["x"].to_numpy(), points["toxic"].to_numpy(), points["count"].to_numpy())
    return model


def _tail_of_plain_text(plain: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Decay and frequency of the segments that plain documents have by chance."""
    shared = plain.sparkSession.sparkContext.broadcast(model)

    def tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, len(segments), sum(s - LEAST_SCORE for *_, s in segments))
                     for _, n, segments in _passages(batch.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays([pa.array([float(sum(c))]) for c in zip(*found)],
                                             names=["words", "segments", "excess"])

    sums = plain.mapInArrow(tails, "words double, segments double, excess double").groupBy().sum().first()
    words, segments, excess = (x or 0.0 for x in sums)
    return (segments + 10.0) / (excess + 10.0), (segments + 1.0) / (words + 1000.0)  # weak priors for small tables


def _logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a weak pull towards ``(0, 1)``."""
    w = np.array([0.0, 1.0])
    basis = np.stack([np.ones(len(x)), x], 1)
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(basis @ w, -50, 50)))
        slope = basis.T @ (weight * (p - y)) + 0.01 * (w - [0.0, 1.0])
        bend = (basis * (weight * p * (1 - p))[:, None]).T @ basis + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= step / max(1.0, np.abs(step).max())
    return float(w[0]), float(w[1])


def _passages(column: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, int, list]]:
    """Per text its evidence, number of words and scoring segments."""
    for levels, first in _word_buckets(column):
        scores = model.scores(levels)
        for a, z in zip(first[:-1].tolist(), first[1:].tolist()):
            segments = maximal_segments(scores[a:z])
            peak = float(scores[a:z].max()) if z > a else -DRIFT
            yield model.evidence(segments, z - a, peak), z - a, segments


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
RESULT = "doc_id long, score double, passages array<struct<start:int,stop:int,score:double>>"


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learnt from the labelled rows of ``docs`` outside fold 0.

    Labels without a value or id teach nothing; if a document has several, the toxic
    one counts. Without any labels all texts score alike.
    """
    limit_batches(docs)
    known = saved(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
                  .agg((F.max("toxic") > 0).cast("int").alias("toxic")).withColumn("fold", fold(F.col("doc_id")))
                  .where("fold > 0"), "toxicity-labels")
    return _learn(docs.select("doc_id", "text").join(small_side(known), "doc_id"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, passages`` for every row of ``docs``.

    Nothing but the text is scored. Passages are word ranges, ``stop`` excluded. An
    empty or null text has no passages and scores below plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_passages(batch.column("text"), shared.value))
            chance = [shared.value.probability(e) for e, *_ in found]
            spans = [[{"start": a, "stop": z, "score": float(s)} for a, z, s in segments] for *_, segments in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance, pa.float64()),
                                              pa.array(spans, SPANS)], names=["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(score, RESULT)


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, that score below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _passages(batch.column("text"), shared.value)
            yield batch.filter(pa.array([shared.value.probability(e) < limit for e, *_ in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it was held out from learning."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
