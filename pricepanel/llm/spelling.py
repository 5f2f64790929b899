"""Spelling variants: words of a corpus that are one edit apart, grouped under the usual form.

A word's near words differ from it by one inserted, deleted or replaced letter. They
are found by dynamic programming along the sorted vocabulary. Neighbours in sorted
order share a beginning, so the edit matrix has one row per distinct beginning, not
per word, and only the band of three cells that one edit can reach. A range of words is
left as soon as its shared beginning is more than one edit away from the word sought.

One edit leaves the first or the last half of a word as it is. Words are therefore
dealt to tasks by either half (by the last one spelt backwards, which turns it into a
beginning), and no word is compared with the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm import kernels
from pricepanel.llm.tables import limit_batches, saved, small_side

WORD = re.compile("[A-Za-zÀ-ÿ]+")
FLUSH_WORDS = 200_000     # distinct words that a task counts before it hands them on
GROUP_LETTERS = 300_000   # letters of words with a half in common that one task compares
QUERIES = 5_000           # words sought at once
TASK_ROWS = 50_000

FAR = 2                   # edits; more than one are not told apart


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            if text.is_valid:  # lower() on bytes changes A-Z only
                counts.update(WORD.findall(text.as_py().lower().decode()))
            if len(counts) > FLUSH_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` over all texts of ``docs``; A-Z are lower-cased, other letters kept as they are.

    Only words of at least ``min_length`` letters that occur ``min_count`` times are
    returned. Null and empty texts have none.
    """
    limit_batches(docs)
    return (docs.select("text").mapInArrow(_count, "word string, n long").where(F.length("word") >= min_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def one_edit_pairs(texts: list[str], group: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of all words ``a`` in ``sought`` and ``b`` of its group one edit apart.

    ``texts`` are sorted by group and text, and distinct within a group.
    """
    n = len(texts)
    letters = np.frombuffer("".join(t + "\0\0\0" for t in texts).encode("utf-32-le"), "<u4")
    length = np.fromiter(map(len, texts), np.int64, n)
    at = np.cumsum(length + 3) - length - 3
    # Whether a word shares its first ``depth`` letters with the word before it. Runs of
    # such words are the ranges with a common beginning; at depth 0 they are the groups.
    joined = np.concatenate([[False], group[1:] == group[:-1]])
    start, stop = _ranges(joined, np.flatnonzero(~joined))
    # One row per sought word and live range: edits that turn the range's beginning into the
    # word's first depth - 1, depth and depth + 1 letters.
    word, range_ = sought, np.searchsorted(start, sought, "right") - 1
    less, same, more = (np.full(len(word), edits, np.int8) for edits in (FAR, 0, 1))
    found, depth = [], 0
    while len(word):
        # The word that ends here comes first in its range.
        whole = length[start[range_]] == depth
        spare = length[word] - depth
        edits = np.select([spare == -1, spare == 0, spare == 1], [less, same, more], FAR)
        hit = whole & (edits == 1)
        found.append((word[hit], start[range_[hit]]))

        longer = np.flatnonzero(length > depth)
        joined[length <= depth] = False
        joined[longer] &= letters[at[longer] + depth] == letters[at[np.maximum(longer - 1, 0)] + depth]
        begins = longer[~joined[longer]]
        low, high = np.searchsorted(begins, start[range_]), np.searchsorted(begins, stop[range_])
        parts = high - low
        row = np.repeat(np.arange(len(word)), parts)
        range_ = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts - low, parts)
        start, stop = _ranges(joined, begins)

        word, less, same, more = word[row], less[row], same[row], more[row]
        letter, spot = letters[at[start[range_]] + depth], at[word] + depth
        one_less = np.minimum(same + 1, less + (letters[spot - 1] != letter))
        equal = np.minimum(np.minimum(more, one_less) + 1, same + (letters[spot] != letter))
        one_more = np.minimum(equal + 1, more + (letters[spot + 1] != letter))
        near = np.minimum(np.minimum(one_less, equal), one_more) < FAR
        word, range_ = word[near], range_[near]
        less, same, more = (np.minimum(row[near], FAR) for row in (one_less, equal, one_more))
        depth += 1
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (sought, sought)


def _ranges(joined: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ranges that begin at ``start`` end."""
    breaks = np.flatnonzero(~joined)
    return start, np.append(breaks, len(joined))[np.searchsorted(breaks, start, "right")]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words in the groups of a sorted stream."""
    for table in kernels.whole_groups(batches, "key"):
        texts, group = table["text"].to_pylist(), table["key"].to_numpy()
        sought = np.flatnonzero(table["sought"].to_numpy())
        for chunk in np.split(sought, range(QUERIES, len(sought), QUERIES)):
            a, b = one_edit_pairs(texts, group, chunk)
            words = table["word"].combine_chunks()
            for one, other in ((a, b), (b, a)):
                yield pa.RecordBatch.from_arrays([words.take(pa.array(one)), words.take(pa.array(other)),
                                                  table["n"].combine_chunks().take(pa.array(other))],
                                                 names=["word", "near", "near_n"])


def near_words(words: DataFrame, group_letters: int = GROUP_LETTERS) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (a stored table ``word, n``) one edit apart.

    Pairs appear in both directions. ``words`` are distinct and not null.
    """
    # A pair is compared among words that are as long as its shorter word, or one letter longer.
    size = F.length("word")
    classes = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("class")).where("class > 0")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")),
                    F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text")))
    half = F.substring("text", F.lit(1), F.floor(F.col("class") / 2).cast("int"))
    dealt = (classes.select("word", "n", "class", (size == F.col("class")).alias("sought"), F.inline(sides))
             .withColumn("group", F.xxhash64("side", "class", half)))

    # Large groups are cut into parts, and every two parts meet in a task.
    parts = F.ceil(F.sum(F.length("text")) / group_letters).cast("int").alias("parts")
    large = saved(dealt.groupBy("group").agg(parts).where("parts > 1"), "large-groups")
    part = F.pmod(F.xxhash64("text"), F.col("parts")).cast("int")
    dealt = (dealt.join(small_side(large), "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    key = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
    tasks = max(1, -(-4 * words.count() // TASK_ROWS))
    pairs = (dealt.select(key.alias("key"), "text", "word", "n", "sought").repartition(tasks, "key")
             .sortWithinPartitions("key", "text").mapInArrow(_compare, "word string, near string, near_n long"))
    return pairs.repartition("word").dropDuplicates(["word", "near"])


def with_forms(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """``words`` (``word, n``) with the usual form of each word and the root of its group.

    ``form`` is the near word that occurs most, the first in code-point order on ties,
    if that is at least ``ratio`` (above 1) times as often as the word itself, else
    null; ``form_n`` is its count and ``n_near`` the number of near words. ``root``
    follows forms from word to word to the last; a word without form is its own root.
    """
    words = saved(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * F.lit(ratio)
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")

    # Each turn doubles the number of forms followed; counts grow from form to form, so there is an end.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of all texts of ``docs``.

    See ``word_counts`` for what counts as a word and ``with_forms`` for the columns.
    Without documents or words the result is empty.
    """
    return with_forms(word_counts(docs, min_length, min_count), ratio)
