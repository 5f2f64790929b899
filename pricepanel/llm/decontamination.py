"""Removal of benchmark text from training documents.

Benchmark items are cut into windows of ten normalised words, and every document
word inside an occurrence of such a window is a hit. The scan has two steps, both
in DataFrame functions:

1. Any ten consecutive words hold a six-word gram that starts at a multiple of
   five. So only every fifth position of a document is hashed and looked up in a
   broadcast set of the items' grams; no occurrence can slip through.
2. Documents with a match are scanned at every position, and whole windows are
   compared as text, which removes chance matches and finds the exact words.

The gram step compares upper-cased text: that maps each character by itself, so it
finds at least what comparing with A-Z lower-cased finds, at a fraction of the cost.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricepanel.llm.tables import packed, read_table, saved, small_side

WINDOW_WORDS = 10
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_UPPER_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x7F]+"


def _words(text: Column, between: str = BETWEEN_WORDS) -> Column:
    return F.filter(F.split(text, between), lambda w: w != "")


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _gram(length: int) -> tuple[int, int]:
    """Gram size and step such that any ``length`` words hold a gram at a multiple of the step."""
    size = (length + 2) // 2
    return size, length - size + 1


def _gram_hashes(words: str, length: int, step: int) -> Column:
    size, _ = _gram(length)
    starts = F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(step))
    grams = F.transform(starts, lambda i: F.xxhash64(F.lit(length), F.slice(words, i, size)))
    return F.when(F.size(words) >= size, grams).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, length, window)``: the word windows of every benchmark item.

    An item with fewer than ``width`` words is one window; one without words or
    text has none. Repeated items and windows appear once.
    """
    items = benchmark.select("item_id", _words(_lower(F.col("text"))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(width))
    return items.select("item_id", length.alias("length"), F.explode(_windows(length)).alias("window")).distinct()


def _windows(length: Column) -> Column:
    """The texts of all runs of ``length`` words in the column ``words``."""
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: words, words hit, and the benchmark items that occur in it.

    Returns ``doc_id, doc_key, n_words, n_hit, item_ids``: ``doc_key`` is a hash of
    id and text, so rows that share an id but not the text are told apart, and
    exact repeats get equal results. ``item_ids`` are sorted as strings. A null or
    wordless text has no words and no hits.
    """
    key = F.xxhash64("doc_id", "text").alias("doc_key")
    windows = saved(benchmark_windows(benchmark, width), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most ``width`` values

    grams = F.flatten(F.array(*[_gram_hashes("words", n, _gram(n)[1]) for n in lengths])) if lengths else (
        F.array().cast("array<bigint>"))
    scanned = saved(
        docs.select("doc_id", key, _words(F.upper("text"), BETWEEN_UPPER_WORDS).alias("words"))
        .select("doc_id", "doc_key", F.greatest(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
                F.coalesce(grams, F.array()).alias("grams")), "document-grams")
    item_words = windows.select("length", F.split(F.upper("window"), " ").alias("words"))
    wanted = None
    for n in lengths:
        part = item_words.where(F.col("length") == n).select(F.explode(_gram_hashes("words", n, 1)).alias("gram"))
        wanted = part if wanted is None else wanted.union(part)
    if wanted is None:
        return scanned.select("doc_id", "doc_key", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("item_ids"))
    wanted = saved(wanted.distinct(), "benchmark-grams")
    suspects = saved(scanned.select("doc_key", F.explode("grams").alias("gram"))
                     .join(small_side(wanted), "gram", "left_semi").select("doc_key").distinct(), "suspects")

    texts = docs.select(key, "text").join(small_side(suspects), "doc_key", "left_semi")
    hits = _occurrences(texts, windows, lengths)
    found = saved(hits, "benchmark-hits")
    earlier = Window.partitionBy("doc_key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    covered = (found.select("doc_key", fresh.alias("fresh")).groupBy("doc_key")
               .agg(F.sum("fresh").cast("long").alias("n_hit")))
    items = (found.select("doc_key", "window").distinct()
             .join(small_side(windows.select("window", F.col("item_id").cast("string"))), "window")
             .groupBy("doc_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (scanned.select("doc_id", "doc_key", "n_words").join(covered.join(items, "doc_key"), "doc_key", "left")
            .select("doc_id", "doc_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array()).alias("item_ids")))


def _occurrences(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``(doc_key, start, length, window)`` for every place where a window's words stand in a text."""
    words = texts.select("doc_key", _words(_lower(F.col("text"))).alias("words"))
    distinct = small_side(windows.select("window").distinct())
    parts = []
    for n in lengths:
        runs = F.posexplode(_windows(F.lit(n))).alias("start", "window")
        parts.append(words.where(F.size("words") >= n).select("doc_key", runs)
                     .join(distinct, "window").select("doc_key", "start", F.lit(n).alias("length"), "window"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no benchmark window."""
    found = saved(find_benchmark_text(docs, benchmark, width).where("n_hit > 0").select("doc_key").distinct(),
                  "contaminated")
    keyed = packed(docs, doc_key=F.xxhash64("doc_id", "text"))
    return keyed.join(small_side(found), "doc_key", "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found in it."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
