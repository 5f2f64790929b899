"""The language of texts, by error-correcting output codes.

Every language has a codeword of several bits. For each bit, a classifier over the byte
n-grams of a text tells the languages with a 1 from those with a 0. It weighs an n-gram by
the log-ratio of its mean frequencies in both sets of languages. A text gets the language
whose codeword is nearest to the classifiers' answers, where each bit counts by how sure
the answer is and how often that classifier errs. As codewords differ in several bits, a
few wrong answers do no harm, and a text between two codewords is flagged as ambiguous.

N-grams are counted in a fixed number of hash buckets over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import kernels
from pricepanel.llm.tables import limit_batches, read_table

SIZES = (2, 3, 4)           # bytes of an n-gram
BUCKETS = 1 << 16           # per size
EXHAUSTIVE = 5              # up to so many languages, codewords have all useful bits
LANGUAGES_AT_ONCE = 32      # whose counts a task holds
UNIT = 1000.0               # weights are whole thousandths, so that sums do not depend on their order
UNSURE = 0.6                # a text is ambiguous if its score is lower
UNDETERMINED = "und"

FOLDS = 4
HELD_OUT, CALIBRATION = 2, 3

# Letters A-Z are lower-cased, other ASCII bytes become blanks, and all further bytes stay.
_AS_READ = np.full(256, 0x20, np.uint8)
_AS_READ[0x61:0x7B] = range(0x61, 0x7B)
_AS_READ[0x80:] = range(0x80, 0x100)


def fold(doc_id: Column) -> Column:
    """A fixed quarter of the documents: ``HELD_OUT`` is kept from all learning."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every n-gram, in portions."""
    for start, end in kernels.slices(column):
        text, offsets = kernels.utf8_bytes(column.slice(start, end - start), lower=True)
        text, row = _AS_READ[text], np.repeat(np.arange(start, end), np.diff(offsets))
        keep = np.ones(len(text), bool)  # of several blanks, the first
        keep[1:] = (text[1:] != 0x20) | (text[:-1] != 0x20) | (row[1:] != row[:-1])
        text, row = text[keep], row[keep]
        four = np.ndarray((len(text),), "<u4", np.append(text, np.zeros(4, np.uint8)), strides=(1,))
        for k, size in enumerate(SIZES):
            inside = np.flatnonzero(row[size - 1:] == row[:max(0, len(row) - size + 1)])
            code = four[inside] & np.uint32((1 << 8 * size) - 1)
            yield row[inside], (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64) + k * BUCKETS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and bucket, how many n-grams there are in texts ``text`` of language number ``lang``."""
    counts: dict[int, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            of_lang = pa.array(np.full(len(used), lang, np.int32))
            yield pa.RecordBatch.from_arrays([of_lang, pa.array(used), pa.array(n[used])], names=["lang", "bucket", "n"])

    for batch in batches:
        langs = batch.column("lang").to_numpy()
        for row, bucket in _ngrams(batch.column("text")):
            of_row = langs[row]
            for lang in np.unique(of_row).tolist():
                if lang not in counts and len(counts) == LANGUAGES_AT_ONCE:
                    yield from counted()
                    counts.clear()
                here = np.bincount(bucket[of_row == lang], minlength=len(SIZES) * BUCKETS)
                counts[lang] = counts.get(lang, 0) + here
    yield from counted()


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 per language, each with both values in every bit.

    Few languages get all bits that split them in different ways. For more, the words
    are drawn at random, longer for more languages, and the draw with the greatest
    least distance is taken.
    """
    if languages < 2:
        return np.ones((languages, 0), np.int8)
    if languages <= EXHAUSTIVE:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.int8)
    draw = np.random.default_rng(languages)
    best, widest = None, -1
    for _ in range(200):
        words = draw.choice(np.array([-1, 1], np.int8), (languages, 15 + 3 * int(np.log2(languages))))
        words = words[:, np.abs(words.sum(0)) < languages]
        alike = words.astype(np.int32) @ words.T + np.diag(np.full(languages, -1000))
        distance = (words.shape[1] - alike.max()) // 2
        if distance > widest:
            best, widest = words, distance
    return best


@dataclass
class LanguageModel:
    """Languages with their codewords, and per bit the n-gram weights and reliability."""

    languages: list[str]
    code: np.ndarray                    # languages x bits
    weights: np.ndarray                 # buckets x bits, in thousandths
    spread: np.ndarray                  # per bit, the usual size of an answer
    trust: np.ndarray                   # per bit, the log-odds of a right answer

    def answers(self, column: pa.Array) -> np.ndarray:
        """Per text and bit, how far its n-grams speak for a 1 (positive) or a 0."""
        bits = self.code.shape[1]
        total, n = np.zeros((len(column), bits), np.int64), np.zeros(len(column), np.int64)
        step = max(1, (1 << 20) // max(1, bits))
        for rows, buckets in _ngrams(column):
            n += np.bincount(rows, minlength=len(column))
            for at in range(0, len(rows) if bits else 0, step):
                row, bucket = rows[at:at + step], buckets[at:at + step]
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                total[row[first]] += np.add.reduceat(self.weights[bucket], first, axis=0, dtype=np.int64)
        return total / UNIT / np.sqrt(np.maximum(n, 1))[:, None]

    def decode(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest language per text, and its share of the belief in all of them."""
        sure = np.clip(answers / self.spread, -30, 30)
        loss = np.log1p(np.exp(-sure[:, None, :] * self.code)) @ self.trust  # texts x languages
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), belief.max(1) / belief.sum(1)


def fit_languages(texts: DataFrame) -> LanguageModel:
    """A model learnt from ``text, lang, calibrate``.

    Texts without language or letters teach nothing. N-grams are counted in those with
    ``calibrate`` false; the others measure how reliable each bit is.
    """
    limit_batches(texts)
    known = texts.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    languages = sorted(r.lang for r in known.where("not calibrate").select("lang").distinct().collect())
    number = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast("int") - 1
    known = known.select("text", number.alias("lang"), "calibrate").where("lang >= 0")

    found = (known.where("not calibrate").select("text", "lang").mapInArrow(_count_ngrams, "lang int, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())  # at most languages x buckets rows
    counts = np.zeros((len(languages), len(SIZES) * BUCKETS))
    counts[found["lang"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(len(languages), len(SIZES), BUCKETS)
    share = (counts + 0.5) / (counts.sum(2, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    ratio = [np.log(share[bit > 0].mean(0) / share[bit < 0].mean(0)).ravel() for bit in code.T]
    weights = np.rint(np.reshape(ratio, (code.shape[1], len(SIZES) * BUCKETS)).T * UNIT).astype(np.int32)
    model = LanguageModel(languages, code, np.ascontiguousarray(weights), np.ones(code.shape[1]), np.ones(code.shape[1]))
    if not code.shape[1]:
        return model

    shared = texts.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers, truth = shared.value.answers(batch.column("text")), code[batch.column("lang").to_numpy()]
            bits = np.arange(code.shape[1])
            sums = bits, len(answers) + 0 * bits, np.rint(np.abs(answers).sum(0) * UNIT), (answers * truth <= 0).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(s.astype(np.int64)) for s in sums], names=["bit", "n", "size", "wrong"])

    sums = (known.where("calibrate").select("text", "lang").mapInArrow(judged, "bit long, n long, size long, wrong long")
            .groupBy("bit").sum("n", "size", "wrong").orderBy("bit").toArrow().to_pydict())
    if sums["bit"]:
        n, size, wrong = (np.array(sums[f"sum({c})"], float) for c in ("n", "size", "wrong"))
        model.spread = np.maximum(size / UNIT / np.maximum(n, 1), 1e-3) / 4  # usual answers are quite sure
        model.trust = np.maximum(np.log((n - wrong + 1) / (wrong + 1)), 0.1)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``, from its whole text.

    ``score`` is the share of belief in the nearest language, 1 if only one was learnt.
    Texts without letters, and all texts if nothing was learnt, are undetermined with
    score 0 and not ambiguous.
    """
    limit_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = shared.value.decode(shared.value.answers(batch.column("text")))
            lang = pa.array(shared.value.languages, pa.string()).take(pa.array(lang))
            columns = [batch.column("doc_id"), batch.column("known"), lang, pa.array(np.round(score, 6))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "known", "lang", "score"])

    docs = docs.select("doc_id", "text", has_letter(F.col("text")).alias("known"))
    if model.languages:
        found = docs.mapInArrow(nearest, "doc_id long, known boolean, lang string, score double")
    else:
        found = docs.select("doc_id", F.lit(False).alias("known"), F.lit(None).alias("lang"), F.lit(0.0).alias("score"))
    return found.select("doc_id", F.when(F.col("known"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score"),
                        (F.col("known") & (F.col("score") < UNSURE)).alias("ambiguous"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    part = fold(F.col("doc_id"))
    model = fit_languages(docs.where(part != HELD_OUT).select("text", "lang", (part == CALIBRATION).alias("calibrate")))
    return identify_languages(docs, model).select("doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"),
                                                  "lang_pred", "score", "ambiguous")
