"""Removal of passages that an earlier document holds already.

A window is 50 consecutive words. Every word inside a window that also starts in a
document with a smaller id is removed. The work runs in these steps:

1. Each window names an anchor, the smallest hash among its 25-word runs. Equal
   windows name equal anchors, and neighbours mostly share theirs, so a few anchors
   per hundred words show where text can recur at all.
2. Windows with an anchor that several documents have are grouped by hash. That
   confirms recurring passages and tells the first document that has each.
3. First documents are dealt into shards. A shard compiles one Aho-Corasick automaton
   from pieces of its recurring passages, with one character per word, and streams
   every document that shares text with it. Each hit is extended word by word to the
   full common passage, so what is removed has been compared, not only hashed.

Exact copies are recognised by their text and skip these steps. Common passages cost
one row per window and document; a shard that many documents need is repeated, and
the documents are split over the repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import kernels
from pricepanel.llm.tables import limit_batches, read_table, saved, small_side

WINDOW = 50
PIECE = 25                 # any window inside a passage holds a whole piece of every 25 words
SHARD_OWNERS = 1_000       # documents whose passages share an automaton
SHARD_WORDS = 2_000_000    # and words that they have together
SHARD_READERS = 5_000      # documents that one repeat of a shard streams
AUTOMATON_WORDS = 1_000_000  # one automaton's words; each is a character of its own


def _documents(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for start, end in kernels.slices(column):
        text, offsets = kernels.utf8_bytes(column.slice(start, end - start))
        begins, finishes, first = kernels.word_spans(text, offsets)
        words = kernels.word_hashes(text, begins, finishes)
        for a, z in zip(first[:-1], first[1:]):
            yield words[a:z]


def _anchors(words: np.ndarray) -> np.ndarray:
    """Each window's anchor: the smallest hash of the runs of ``PIECE`` words inside it."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64)
    runs, span, size = kernels.window_hashes(words, PIECE), WINDOW - PIECE + 1, 1
    while 2 * size <= span:
        runs, size = np.minimum(runs[:-size], runs[size:]), 2 * size
    return np.minimum(runs[:len(words) - WINDOW + 1], runs[span - size:])


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, sizes = [], []
        for words in _documents(batch.column("text")):
            found.append(kernels.unique_sorted(_anchors(words)).view(np.int64))
            sizes.append(len(words))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        flat = np.concatenate([*found, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "doc_key", "text_a", "text_b")), pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(offsets, flat)],
            names=["doc_id", "doc_key", "text_a", "text_b", "n_words", "anchors"])


def _shared_windows(words: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The starts of the windows whose anchor is among ``anchors``."""
    return np.flatnonzero(np.isin(_anchors(words), anchors))


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors = batch.column("anchors")
        for i, words in enumerate(_documents(batch.column("text"))):
            at = _shared_windows(words, np.array(anchors[i].as_py(), np.int64).view(np.uint64))
            hashes = kernels.unique_sorted(kernels.window_hashes(words, WINDOW)[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), batch.column("doc_id")[i].as_py()))],
                names=["window", "id"])


class _Shard:
    """The automata over the recurring passages of some documents."""

    def __init__(self, owners: list[tuple[int, np.ndarray, np.ndarray]]):
        """``owners``: id, word hashes, and the starts of windows that recur."""
        self.texts: list[tuple[int, np.ndarray]] = [(i, words) for i, words, _ in owners]
        self.automata = []
        group, size = [], 0
        for n, (_, words, starts) in enumerate(owners):
            breaks = np.flatnonzero(np.diff(starts) > 1) + 1
            for run in np.split(starts, breaks) if len(starts) else []:
                for a in range(int(run[0]), int(run[-1]) + WINDOW - PIECE + 1, PIECE):
                    group.append((n, a))
                    size += PIECE
                    if size >= AUTOMATON_WORDS:
                        self.automata.append(self._compile(group))
                        group, size = [], 0
        if group:
            self.automata.append(self._compile(group))

    def _compile(self, pieces: list[tuple[int, int]]):
        runs = np.stack([self.texts[n][1][a:a + PIECE] for n, a in pieces])
        vocabulary = kernels.unique_sorted(runs.ravel())
        places: dict[str, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        text = _characters(runs.ravel(), vocabulary)
        for k, (n, a) in enumerate(pieces):
            places[text[k * PIECE:(k + 1) * PIECE]][self.texts[n][0]].append((n, a))
        automaton = ahocorasick.Automaton()
        for piece, owners in places.items():
            automaton.add_word(piece, owners)
        automaton.make_automaton()
        return vocabulary, automaton

    def common_passages(self, words: np.ndarray, owners: list[int]) -> list[tuple[int, int]]:
        """Word ranges of at least a window that ``words`` shares with one of ``owners``."""
        found, reached = set(), {}
        for vocabulary, automaton in self.automata:
            for last, places in automaton.iter(_characters(words, vocabulary)):
                start = last - PIECE + 1
                for owner in owners:
                    for n, a in places.get(owner, ()):
                        if reached.get((n, start - a), -1) >= start + PIECE:
                            continue
                        begin, end = _extend(words, self.texts[n][1], start, a)
                        reached[n, start - a] = end
                        if end - begin >= WINDOW:
                            found.add((begin, end))
        return sorted(found)


def _characters(words: np.ndarray, vocabulary: np.ndarray) -> str:
    """One character per word: its place in the vocabulary, or the character 0 if unknown."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    code = np.where(vocabulary[at] == words, at + 1, 0).astype("<u4")
    code[code >= 0xD800] += 0x800  # no character has the codes of surrogates
    return code.tobytes().decode("utf-32-le")


def _extend(words: np.ndarray, other: np.ndarray, start: int, a: int) -> tuple[int, int]:
    """The longest range around ``start`` in which ``words`` equals ``other`` around ``a``."""
    left, right = min(start, a), min(len(words) - start, len(other) - a)
    before = words[start - left:start] != other[a - left:a]
    after = words[start:start + right] != other[a:a + right]
    begin = start - left + (int(np.flatnonzero(before)[-1]) + 1 if before.any() else 0)
    return begin, start + (int(after.argmax()) if after.any() else right)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams each shard: first the owners' texts, then the documents that share with them."""
    unit, owners, shard = None, [], None
    for batch in batches:
        keys, starts, stops = [], [], []
        for i, words in enumerate(_documents(batch.column("text"))):
            row = {c: batch.column(c)[i].as_py() for c in ("unit", "reader", "id", "doc_key", "members")}
            if row["unit"] != unit:
                unit, owners, shard = row["unit"], [], None
            if not row["reader"]:
                owners.append((row["id"], words, _shared_windows(words, np.array(row["members"], np.int64).view(np.uint64))))
                continue
            shard = shard or _Shard(owners)
            for begin, end in shard.common_passages(words, row["members"]):
                keys.append(row["doc_key"])
                starts.append(begin)
                stops.append(end)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()),
                                          pa.array(stops, pa.int64())], names=["doc_key", "start", "stop"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their ranges, joined by single spaces."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            # Splitting bytes parts at ASCII whitespace only.
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for r in ranges.as_py() or ():
                keep[r["start"]:r["stop"]] = False
            sizes.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join(words if keep.all() else [w for w, k in zip(words, keep) if k]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_key, start, stop)``: word ranges that an earlier document holds; they may overlap.

    ``docs`` has ``doc_id, text, doc_key``, the last a hash of the other two.
    """
    keyed = docs.select("doc_id", "doc_key", "text", F.xxhash64("text").alias("text_a"),
                        F.xxhash64(F.lit(1), "text").alias("text_b")).where("doc_id is not null and text is not null")
    listed = saved(keyed.mapInArrow(_list_anchors, "doc_id long, doc_key long, text_a long, text_b long, "
                                                   "n_words long, anchors array<long>").where(f"n_words >= {WINDOW}"),
                   "anchors")
    texts = saved(listed.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("id"),
                                                         F.first("anchors").alias("anchors"), F.first("n_words").alias("size")), "distinct-texts")
    copies = (listed.select("doc_id", "doc_key", "n_words", "text_a", "text_b")
              .join(texts.drop("anchors", "size"), ["text_a", "text_b"])
              .where("doc_id > id").select("doc_key", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("stop")))

    anchored = texts.select("id", F.explode("anchors").alias("anchor"))
    recurring = anchored.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z").select("anchor")
    shared = saved(anchored.join(recurring, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors")),
                   "shared-anchors")
    sources = docs.select(F.col("doc_id").alias("id"), "doc_key", "text")
    windows = saved(sources.join(small_side(shared), "id").select(F.col("id").alias("doc_id"), "text", "anchors")
                    .mapInArrow(_list_windows, "window long, id long"), "shared-windows")
    first = windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    routes = saved(windows.join(first, "window").where("owner < id").select("id", "owner").distinct(), "routes")

    sizes = texts.select(F.col("id").alias("owner"), "size").join(routes.select("owner").distinct(), "owner")
    owners, words = sizes.groupBy().agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, owners // SHARD_OWNERS, -(-words // SHARD_WORDS))
    routes = routes.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(shards)))
    readers = routes.groupBy("id", "shard").agg(F.collect_set("owner").alias("members"))
    repeats = saved(readers.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_READERS).alias("repeats")), "repeats")
    readers = readers.join(small_side(repeats), "shard").select(
        "id", "members", F.xxhash64("shard", F.pmod(F.xxhash64("id"), "repeats")).alias("unit"), F.lit(True).alias("reader"))
    owners = (routes.select(F.col("owner").alias("id"), "shard").distinct().join(small_side(shared), "id")
              .join(small_side(repeats), "shard")
              .withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), F.col("repeats") - 1)))
              .select("id", F.col("anchors").alias("members"), F.xxhash64("shard", "repeat").alias("unit"),
                      F.lit(False).alias("reader")))
    work = saved(owners.union(readers), "shard-work")
    found = (sources.join(small_side(work), "id").repartition("unit").sortWithinPartitions("unit", "reader")
             .mapInArrow(_locate, "doc_key long, start long, stop long"))
    return found.union(copies)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without what earlier documents hold.

    ``kept`` has the remaining words, joined by single spaces. Documents of fewer
    than 50 words stay whole. Rows with equal ids count as one document, so none is
    earlier than the other; a row without an id neither loses words nor takes any. A
    null or empty text has no words.
    """
    limit_batches(docs)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    ranges = saved(repeated_ranges(docs).groupBy("doc_key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges")),
                   "repeated-ranges")
    return docs.join(small_side(ranges), "doc_key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones hold, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
