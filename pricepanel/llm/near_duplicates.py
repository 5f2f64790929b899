"""Near-duplicate texts by word-shingle Jaccard similarity, with signature trees.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75. The join runs in three steps:

1. Every set gives its smallest shingle hashes as keys. In hash order each of the
   ``k`` smallest shingles of two linked sets together is shared with a chance of
   0.75 or more, so linked sets miss each other's keys with a chance below
   ``0.25 ** k`` (2e-10 for 16); for sets of up to 60 shingles never. With ``exact``
   a quarter of each set become keys. Linked sets differ in less than that, so none
   is ever missed, at several times the shuffle.
2. Sets with a common key meet in one task, where a signature tree is built over
   them: each node holds the OR of its members' shingle bitmaps and their size
   range. A dual traversal drops node pairs whose greatest possible overlap is too
   small. What passes at the leaves is a candidate link.
3. Connected candidates form clusters. The full shingle sets of a cluster are
   compared exactly, and only links that hold are kept.

Equal sets are merged first. Tasks return spanning links, never all pairs. Groups
too large for a task are cut into parts, and every two parts meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricepanel.llm import kernels
from pricepanel.llm.tables import components, limit_batches, packed, read_table, saved, small_side

SHINGLE_WORDS = 5
KEYS = 16
PERCENT = 75
GROUP_ROWS = 4_000         # sets that one task compares by signature
GROUP_BITS = 1 << 28       # and bits that their bitmaps have together
GROUP_SHINGLES = 1_000_000  # shingles that one task compares exactly
LEAF, FANOUT = 16, 8

SETS = "doc_id long, id long, n_shingles long, set_a long, set_b long, keys array<long>, bits binary"


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle hash; two to four bits of room for each shingle, 512 at least."""
    bits = max(512, 1 << int(2 * len(shingles) - 1).bit_length())
    marks = np.zeros(bits, np.uint8)
    marks[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(marks, bitorder="little").tobytes()


def key_count(shingles: int, exact: bool) -> int:
    """How many of a set's smallest hashes are keys.

    A linked set holds at least ``PERCENT`` of the shingles, so it can lack all but one
    of the keys of an exact search.
    """
    return shingles + PERCENT * -shingles // 100 + 1 if exact else KEYS


def _describe(batches: Iterator[pa.RecordBatch], exact: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, sums, mixed, keys, bits = [], [], [], [], []
        for x in kernels.shingle_sets(batch.column("text"), SHINGLE_WORDS):
            count.append(len(x))
            sums.append(int(x.sum().view(np.int64)) if len(x) else 0)
            mixed.append(int(kernels.mix(x + np.uint64(1)).sum().view(np.int64)) if len(x) else 0)
            keys.append(x[:key_count(len(x), exact)].copy().view(np.int64))
            bits.append(_bitmap(x) if len(x) else b"")
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        flat = np.concatenate([*keys, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("id"), pa.array(count, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(mixed, pa.int64()), pa.ListArray.from_arrays(offsets, flat), pa.array(bits, pa.binary())],
            names=["doc_id", "id", "n_shingles", "set_a", "set_b", "keys", "bits"])


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (rows of 64-bit words) made narrower: bits that fall together are OR-ed."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] | bits[:, half:]
    return bits


def _overlap_possible(bits_a, size_a, slack_a, bits_b, size_b, slack_b, top_a, top_b):
    """Whether sets under two nodes can still be similar enough.

    ``size`` is the smallest and ``top`` the largest set size below a node. Common
    bits plus the shingles that share a bit (``slack``) bound the overlap.
    """
    common = np.bitwise_count(bits_a & bits_b).sum(-1, dtype=np.int64) + np.minimum(slack_a, slack_b)
    return (((100 + PERCENT) * common >= PERCENT * (size_a + size_b))
            & (100 * top_a >= PERCENT * size_b) & (100 * top_b >= PERCENT * size_a))


def tree_candidates(sizes: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may be similar, by a dual traversal of one signature tree.

    ``bits`` has a row of 64-bit words per set. Rows are ordered by size, so nodes
    have narrow size ranges. Pairs come in portions, so they need not all be held.
    """
    order = np.argsort(sizes, kind="stable")
    slack = sizes[order] - np.bitwise_count(bits[order]).sum(1, dtype=np.int64)
    levels = [(bits[order], sizes[order], sizes[order], slack)]
    step = LEAF
    while len(levels[-1][1]) > 1:
        b, low, high, s = levels[-1]
        cuts = np.arange(0, len(low), step)
        levels.append((np.bitwise_or.reduceat(b, cuts), np.minimum.reduceat(low, cuts),
                       np.maximum.reduceat(high, cuts), np.maximum.reduceat(s, cuts)))
        step = FANOUT
    left = right = np.zeros(1 if len(levels) > 1 else 0, np.int64)
    for depth in range(len(levels) - 2, -1, -1):
        b, low, high, s = levels[depth]
        fan, found = (LEAF if depth == 0 else FANOUT), []
        a_off, b_off = (x.ravel() for x in np.meshgrid(np.arange(fan), np.arange(fan), indexing="ij"))
        room = max(1, (1 << 19) // (fan * fan * b.shape[1]))
        for at in range(0, len(left), room):
            i = (left[at:at + room, None] * fan + a_off).ravel()
            j = (right[at:at + room, None] * fan + b_off).ravel()
            inside = (i < len(low)) & (j < len(low)) & ((i < j) if depth == 0 else (i <= j))
            i, j = i[inside], j[inside]
            keep = _overlap_possible(b[i], low[i], s[i], b[j], low[j], s[j], high[i], high[j])
            if depth:
                found.append((i[keep], j[keep]))
            elif keep.any():
                yield order[i[keep]], order[j[keep]]
        if depth:
            left, right = (np.concatenate(x) for x in zip(*found)) if found else (left[:0], right[:0])


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links between the sets of each unit that may be similar."""
    for table in kernels.whole_groups(batches, "unit"):
        unit, ids = table.column("unit").to_numpy(), table.column("id").to_numpy()
        sizes, bitmaps = table.column("n_shingles").to_numpy(), table.column("bits").combine_chunks()
        if isinstance(bitmaps, pa.ChunkedArray):
            bitmaps = bitmaps.chunk(0)
        offsets = kernels.string_offsets(bitmaps)
        data = np.frombuffer(bitmaps.buffers()[2], np.uint8)
        width = np.diff(offsets) // 8
        lefts, rights = [], []
        starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        for a, z in zip(starts, np.r_[starts[1:], len(unit)]):
            if z - a < 2:
                continue
            for words in np.unique(width[a:z]):
                # Similar sets have sizes within a third, so bitmaps of the same or the next width.
                rows = a + np.flatnonzero((width[a:z] == words) | (width[a:z] == 2 * words))
                if len(rows) < 2:
                    continue
                bits = np.stack([_fold(data[offsets[r]:offsets[r + 1]].view("<u8")[None], words)[0] for r in rows])
                label = own = np.arange(len(rows))
                for i, j in tree_candidates(sizes[rows], bits):
                    new = label[i] != label[j]
                    if new.any():
                        label = kernels.join_labels(len(rows), np.r_[own, i[new]], np.r_[label, j[new]])
                moved = np.flatnonzero(label != own)
                lefts.append(ids[rows[moved]])
                rights.append(ids[rows[label[moved]]])
        if lefts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lefts)), pa.array(np.concatenate(rights))],
                                             names=["a", "b"])


def exact_links(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set the smallest index it is connected with by links that hold.

    A search from set to set: one pass over the postings of a set's shingles gives
    its overlap with all sets not reached yet. Reached sets leave the postings.
    """
    n = np.array([len(x) for x in sets])
    label = np.arange(len(sets))
    rest = label.copy()
    while len(rest) > 1:
        owner = np.repeat(rest, n[rest])
        tokens = np.concatenate([sets[r] for r in rest])
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        reached = np.zeros(len(sets), bool)
        waiting, budget = [rest[0]], len(rest) // 2 + 1
        reached[rest[0]] = True
        start = rest[0]
        left = len(rest) - 1
        while waiting and left:
            i = waiting.pop()
            low, high = np.searchsorted(tokens, sets[i]), np.searchsorted(tokens, sets[i], "right")
            many = high - low
            places = np.repeat(low - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
            overlap = np.bincount(owner[places], minlength=len(sets))
            near = np.flatnonzero(~reached & (overlap > 0) & ((100 + PERCENT) * overlap >= PERCENT * (n + n[i])))
            reached[near] = True
            label[near] = start
            waiting += list(near)
            left -= len(near)
            if len(near) and left and left < budget:
                keep = ~reached[owner]
                tokens, owner, budget = tokens[keep], owner[keep], left // 2
        rest = rest[~reached[rest]]
    return label


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in kernels.whole_groups(batches, "unit"):
        unit, ids = table.column("unit").to_numpy(), table.column("id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        lefts, rights = [], []
        for a, z in zip(starts, np.r_[starts[1:], len(unit)]):
            label = exact_links(sets[a:z])
            moved = np.flatnonzero(label != np.arange(z - a))
            lefts.append(ids[a + moved])
            rights.append(ids[a + label[moved]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lefts)), pa.array(np.concatenate(rights))],
                                         names=["a", "b"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.tobytes() for x in kernels.shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array(sets, pa.binary())],
                                         names=["id", "cluster", "shingles"])


def _in_units(rows: DataFrame, group: str, parts: str) -> DataFrame:
    """``rows`` with a ``unit``, dealt out so that all members of a group meet.

    A group of one part is one unit. A larger group gives a unit for every two of
    its parts, and each row goes to the units of its own part.
    """
    part = F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col(parts).cast("int") - 1))
    dealt = rows.withColumn("part", part).withColumn("other", other)
    unit = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    dealt = dealt.withColumn("unit", unit).drop("part", "other", group, parts)
    return dealt.repartition("unit").sortWithinPartitions("unit")


def _row_id() -> Column:
    """``doc_id``, or a number below zero made from the text where there is none."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63))))


def near_duplicate_groups(docs: DataFrame, exact: bool = False) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the
    row's own included. A text without words, or null, has no shingles and no links.
    Rows that share an id count as one document, so they share a component unless
    their text has no words. Rows without ``doc_id`` are linked like others; a group
    in which no row has one gets a number below zero, and a row without id and words null.
    ``exact`` rules out even the rare misses among long texts; see above.
    """
    return _groups(docs, exact).drop("id")


def _groups(docs: DataFrame, exact: bool = False) -> DataFrame:
    """``near_duplicate_groups`` with each row's ``id`` by ``_row_id``."""
    limit_batches(docs)
    sets = saved(docs.select("doc_id", _row_id().alias("id"), "text").mapInArrow(partial(_describe, exact=exact), SETS),
                 "shingle-sets")
    merged = saved(sets.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                   .agg(F.coalesce(F.min("doc_id"), F.min("id")).alias("id"), F.min("doc_id").alias("first_id"),
                        F.first("keys").alias("keys"), F.first("bits").alias("bits")), "distinct-sets")

    keyed = merged.select("id", F.explode("keys").alias("key"), (8 * F.octet_length("bits")).alias("width"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.sum("width").alias("bits")).where("count > 1")
    groups = keyed.drop("width").join(shared, "key").select(
        "id", "key", F.ceil(F.greatest(F.col("count") / GROUP_ROWS, F.col("bits") / GROUP_BITS)).alias("parts"))
    units = _in_units(groups.join(merged.select("id", "n_shingles", "bits"), "id"), "key", "parts")
    candidates = components(units.select("unit", "id", "n_shingles", "bits")
                            .mapInArrow(_candidate_links, "a long, b long"))

    # A cluster may hold an id more than once where ids repeat; its sets are then all compared.
    members = saved(candidates.select("id", F.col("component").alias("cluster")), "clusters")
    work = (merged.select("id", "n_shingles").join(members, "id").groupBy("cluster")
            .agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts")))
    texts = docs.select("doc_id", _row_id().alias("id"), "text").join(small_side(members), "id")
    # Copies without doc_id share their id, so one of them is enough.
    texts = texts.where("doc_id is not null").union(texts.where("doc_id is null").dropDuplicates(["id"]))
    shingles = texts.select("id", "cluster", "text").mapInArrow(_shingles, "id long, cluster long, shingles binary")
    exact = components(_in_units(shingles.join(small_side(saved(work, "cluster-sizes")), "cluster"), "cluster", "parts")
                       .select("unit", "id", "shingles").mapInArrow(_exact_links, "a long, b long"))

    found = saved(merged.join(exact, "id", "left").select(
        "set_a", "set_b", "n_shingles", "first_id", F.coalesce("component", "id").alias("component")), "set-components")
    # The smallest id of a group may be one made from a text; its smallest doc_id goes first.
    names = saved(found.where("component < 0 and first_id is not null").groupBy("component")
                  .agg(F.min("first_id").alias("name")), "component-names")
    named = found.join(small_side(names), "component", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("name", "component").alias("component_id"))
    return sets.drop("keys", "bits").join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the smallest ``doc_id`` stays.

    Rows that repeat that id are near-duplicates of it only if their text is. Of a
    group without ids one text stays, and rows with neither id nor words all stay.
    """
    groups = _groups(docs)
    alone = F.max(F.col("component_id").isNull())
    keep = saved(groups.where("id = component_id or component_id is null").groupBy("id")
                 .agg(F.when(alone, 1).otherwise(F.count(F.lit(1))).alias("copies")), "kept-documents")
    rows = packed(docs, id=_row_id(), text_key=F.xxhash64("text"))
    once = rows.join(small_side(keep.where("copies = 1")), "id", "left_semi")
    repeated = rows.join(small_side(saved(keep.where("copies > 1").select("id"), "repeated-ids")), "id")
    nth = F.row_number().over(Window.partitionBy("id", "text_key").orderBy("id"))
    repeated = repeated.withColumn("nth", nth).where("nth = 1")
    return once.select("row.*").union(repeated.select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
