"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of 16 until one
digest is left, and the groups' digests likewise give the root. A row's proof holds the
digests beside its path to the root, so a copy of the row can be checked without the rest
of the table.

The trees are worked through by time-forward processing. Nodes are labelled in the order
in which they can be computed, and digests are messages to the parent's label in a
priority queue that hands them out in label order. Afterwards the labels are swept in
reverse, and every node passes the proof from itself to the root on to its children. The
queue is external: a task holds the messages within a block of a few levels, and those that
leave it are rows of a stored table, which Spark sorts by label for the next blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pricepanel.llm.tables import limit_batches, saved

RUN = 16
LEVELS = 3  # of a block, which has up to RUN ** LEVELS leaves

# Nodes of a tree, by their position at one level of ``size`` nodes.
NODE_COLUMNS = "tree string, position long, size long, digest string"
NODES = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
# What a block is told: per level, lowest first, the digests beside the way from its top to the root.
PATH = "array<struct<left:string,right:string>>"
MESSAGE_COLUMNS = f"tree string, block long, path {PATH}, subroot string, root string"
MESSAGES = pa.schema([("tree", pa.string()), ("block", pa.int64()),
                      ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
                      ("subroot", pa.string()), ("root", pa.string())])
RESULTS = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each as its UTF-8 length, a colon and its value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def sweep_up(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level, from its ``leaves`` to its top."""
    nodes: list[list[str]] = [list(leaves)] + [[] for _ in range(levels)]
    queue = [(1, i // RUN, i, digest) for i, digest in enumerate(leaves)] if levels else []
    heapify(queue)
    while queue:
        level, label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, label):
            children.append(heappop(queue)[3])
        nodes[level].append(_hash(*children))
        if level < levels:
            heappush(queue, (level + 1, label // RUN, label, nodes[level][-1]))
    return nodes


def sweep_down(nodes: list[list[str]], above: tuple) -> Iterator[tuple[int, tuple]]:
    """The path from each leaf of a block to the root, given the one ``above`` the block's top.

    A path is ``(left, right, path of the parent)`` or empty. Leaves come in reverse order.
    """
    queue = [(1 - len(nodes), 0, above)]
    while queue:
        level, label, path = heappop(queue)
        if level == 0:
            yield -label, path
            continue
        first = -label * RUN
        run = nodes[-level - 1][first:first + RUN]
        for i in range(len(run)):
            heappush(queue, (level + 1, -(first + i), ("".join(run[:i]), "".join(run[i + 1:]), path)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block of a stream that is sorted by tree, block and position."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["tree"], row["block"]) != (held[0]["tree"], held[0]["block"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _by_block(nodes: DataFrame, levels: int) -> DataFrame:
    """Nodes and messages in the order of their labels, a message before the nodes of its block."""
    block = F.coalesce("block", F.floor(F.col("position") / RUN ** levels))
    return (nodes.withColumn("block", block).repartition("tree", "block")
            .sortWithinPartitions("tree", "block", F.asc_nulls_first("position")))


def _climb(leaves: DataFrame, levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """The nodes at every ``levels``-th level, each with the tops of their blocks.

    ``leaves`` and all results have ``tree, position, size, digest``, where ``size`` is the
    number of nodes at that level of the tree. A tree ends where its top has size 1.
    """
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"tree": rows[0]["tree"], "position": rows[0]["block"], "size": -(-rows[0]["size"] // RUN ** levels),
                  "digest": sweep_up([r["digest"] for r in rows], min(levels, _height(rows[0]["size"])))[-1][0]}
                 for rows in _blocks(batches))
        return _in_batches(found, NODES)

    bands, nodes = [], leaves.select(*NODES.names)
    while not bands or not nodes.isEmpty():
        placed = _by_block(nodes.withColumn("block", F.lit(None)), levels)
        above = saved(placed.mapInArrow(tops, NODE_COLUMNS), "merkle-nodes")
        bands.append((nodes, above))
        nodes = above.where("size > 1")
    return bands


def _messages(bands: list[tuple[DataFrame, DataFrame]], starts: DataFrame, levels: int) -> DataFrame:
    """``tree, block, path, subroot, root`` for the lowest blocks: the way from each one's top to the root.

    ``starts`` has ``tree, path, subroot, root`` for the top of every tree.
    """
    def onward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"tree": top["tree"], "block": leaf["position"], "path": _listed(path), "subroot": top["subroot"],
                  "root": top["root"]} for top, leaf, path in _delivered(batches, levels))
        return _in_batches(found, MESSAGES)

    above = None
    for i, (_, tops) in reversed(list(enumerate(bands))):
        own = tops.where("size = 1").select("tree", F.col("position").alias("block")).join(starts, "tree")
        above = own if above is None else own.unionByName(above)
        if i:
            above = _with_nodes(above, bands[i][0], levels).mapInArrow(onward, MESSAGE_COLUMNS)
    return above


def _with_nodes(messages: DataFrame, nodes: DataFrame, levels: int) -> DataFrame:
    return _by_block(nodes.unionByName(messages, allowMissingColumns=True), levels)


def _delivered(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[tuple[dict, dict, tuple]]:
    """The message to each block, each of its leaves, and the leaf's path to the root."""
    for top, *leaves in _blocks(batches):
        above: tuple = ()
        for beside in reversed(top["path"]):
            above = (beside["left"], beside["right"], above)
        nodes = sweep_up([r["digest"] for r in leaves], min(levels, _height(leaves[0]["size"])))
        for i, path in sweep_down(nodes, above):
            yield top, leaves[i], path


def _listed(path: tuple) -> list[dict]:
    levels = []
    while path:
        left, right, path = path
        levels.append({"left": left, "right": right})
    return levels


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, stored, with their ``position`` in their ``tree`` and the tree's ``size``.

    Rows are cut into ranges, so that a tree may hold any share of them. Only the number
    of rows per tree and range is summed up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(ranges.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    placed = placed.withColumn("range", F.shiftright("at", 33))  # above the row's number in its range
    counts = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return (placed.join(shifts, ["tree", "range"]).withColumn("position", F.col("at") + F.col("shift"))
            .drop("at", "range", "shift"))


def manifest(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id",
             received: dict[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Every row's digests and proof, and whether a received copy of it is genuine.

    The digest of a row covers ``columns``. ``received`` names, for some of them, the
    columns that hold the copy's values; the others are taken as received unchanged.
    Returns ``order`` (by its name) and ``leaf, subroot, root``, the digests of the row,
    its group and the table; ``proof_sha256``, the digest of all digests beside the row's
    path from the lowest level up; ``folded_root``, which the copy and the proof lead to;
    and ``verified``, whether that is the root.

    Groups are ordered by name and rows by ``order``, null first in both; rows that are
    equal in it are ordered by digest. Repeated rows are leaves of their own. An empty
    table has no root and gives no rows.
    """
    limit_batches(docs)
    read = {c: F.col(f"`{c}`") for c in {*columns, group, order}}
    copy = [F.col(f"`{(received or {}).get(c, c)}`") for c in columns]
    tree = F.coalesce(F.concat(F.lit("="), read[group].cast("string")), F.lit(""))  # sorts like the group, null first
    digests = docs.select(tree.alias("tree"), read[order].alias("key"), leaf_digest(*copy).alias("copy"),
                          leaf_digest(*[read[c] for c in columns]).alias("digest"))
    leaves = _in_order(saved(digests, "merkle-digests"), "key", "digest", "copy")
    trees = _climb(leaves, levels)

    subroots = trees[0][1].where("size = 1")
    for _, tops in trees[1:]:
        subroots = subroots.union(tops.where("size = 1"))
    subroots = _in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), "key")
    whole = _climb(subroots, levels)
    root = whole[-1][1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                               F.array().cast(PATH).alias("path"))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"tree": leaf["key"], "block": 0, "path": _listed(path), "subroot": leaf["digest"], "root": top["root"]}
                 for top, leaf, path in _delivered(batches, levels))
        return _in_batches(found, MESSAGES)

    ways = _with_nodes(_messages(whole, root, levels), subroots, levels).mapInArrow(starts, MESSAGE_COLUMNS)
    ways = saved(ways.drop("block"), "merkle-subroots")

    key = leaves.select(F.col("key").alias(order)).limit(0)
    schema = pa.schema([*key.toArrow().schema, *[(name, pa.string()) for name in RESULTS]])
    result = T.StructType([*key.schema, *[T.StructField(name, T.StringType()) for name in RESULTS]])

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(({order: leaf["key"], "leaf": leaf["digest"], "subroot": top["subroot"], "root": top["root"],
                             **_proved(leaf["copy"], path)} for top, leaf, path in _delivered(batches, levels)), schema)

    found = _with_nodes(_messages(trees, ways, levels), leaves, levels).mapInArrow(proofs, result)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def _proved(digest: str, path: tuple) -> dict[str, str]:
    """The digest of a proof, and the root that it leads to from ``digest``."""
    beside = []
    while path:
        left, right, path = path
        digest = _hash(left, digest, right)
        beside += left, right
    return {"proof_sha256": _hash(*beside), "folded_root": digest}
