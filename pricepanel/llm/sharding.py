"""Shards that keep linked documents together: balanced label propagation.

Linked documents start side by side, the largest groups first, in shards dealt out
evenly. In each round a document looks at where its neighbours are and asks to move to
the shard that holds most of them. Moves are granted within row quotas: requests
between two shards cancel out as swaps, and the rest share the room that is left. Once
all shards are full, every other round asks for swaps into the next best shard.
Documents without links wait and
fill every shard to its exact quota at the end.

Neighbours are documents with a common link key. They are counted per key and
shard, so a key shared by a third of all documents costs one row of counts and no
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricepanel.llm.tables import ROWS_PER_RUN, numbered, packed, read_table, runs_for, saved, small_side

SHARDS = 8
ROUNDS = 8


def _spread(key: Column, node: Column, runs: int) -> Column:
    """Runs that keep the documents of a key near each other, yet cut a large key in 64."""
    groups = max(1, runs // 8)
    return F.pmod(F.xxhash64(key), F.lit(groups)) * 64 + F.pmod(F.xxhash64(node), F.lit(64))


def _first_shards(links: DataFrame, nodes: DataFrame, shards: int) -> DataFrame:
    """``(node, key, shard)``: documents in the order of their keys, cut into even shards.

    Large keys come first, so they reach into as few shards as possible. Each has runs
    of its own, and all others share runs by hash.
    """
    total = nodes.count()
    large = links.groupBy("key").count().where(F.col("count") > min(ROWS_PER_RUN, total // (8 * shards)))
    by_size = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("count"), "key"))
    large = saved(large.select("key", by_size.alias("nth"), F.ceil(F.col("count") / ROWS_PER_RUN).alias("pieces")), "large-keys")
    run = F.coalesce(F.col("nth") * (1 << 20) + F.pmod(F.xxhash64("node"), F.col("pieces")),
                     F.lit(1 << 60) + F.pmod(F.xxhash64("key"), F.lit(runs_for(total))))
    placed = numbered(nodes.join(small_side(large), "key", "left"), "at", [], run, [F.col("key"), F.col("node")])
    size, longer = divmod(total, shards)  # the first ``longer`` shards get one more
    split = longer * (size + 1)
    shard = F.when(F.col("at") < split, F.floor(F.col("at") / (size + 1))).otherwise(
        longer + F.floor((F.col("at") - split) / max(size, 1)))
    return placed.select("node", "key", shard.cast("int").alias("shard"))


def _grants(requests: dict[tuple[int, int], int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many of the moves asked for between each two shards fit the quotas."""
    granted = {(i, j): min(n, requests.get((j, i), 0)) for (i, j), n in requests.items()}
    for j, free in room.items():
        waiting = {i: n - granted[i, k] for (i, k), n in requests.items() if k == j}
        total = sum(waiting.values())
        for i, n in waiting.items():
            granted[i, j] += n if total <= free else free * n // total
    return granted


def propagate(links: DataFrame, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """``(node, key, shard)`` for linked documents, at most ``quotas[j]`` of them in shard ``j``.

    ``links`` is a stored table of ``(node, key)``, a document's strongest link
    first by any other row order; documents may have several keys. The number of
    rounds bounds the work; it also ends once two rounds in a row grant no move.
    """
    shards = len(quotas)
    nodes = saved(links.groupBy("node").agg(F.min("key").alias("key")), "linked-documents")
    runs = runs_for(nodes.count())
    state = saved(_first_shards(links, nodes, shards), "shards")
    idle = 0
    for turn in range(rounds):
        load = {r.shard: r["count"] for r in state.groupBy("shard").count().collect()}  # one row per shard
        room = {j: quotas[j] - load.get(j, 0) for j in range(shards)}
        open_shards = [j for j in range(shards) if turn % 2 == 0 or room[j] > 0]
        wishes = saved(_wishes(links, state, shards, open_shards or list(range(shards)), next_best=not open_shards),
                       "shard-wishes")
        asked = {(r.shard, r.best): r["count"] for r in
                 wishes.where("best <> shard").groupBy("shard", "best").count().collect()}  # shards squared
        granted = {k: n for k, n in _grants(asked, room).items() if n}
        idle = 0 if granted else idle + 1
        if idle == 2:
            break
        if not granted:
            continue
        limits = F.create_map(*[F.lit(x) for (i, j), n in granted.items() for x in (i * shards + j, n)])
        movers = numbered(wishes.where("best <> shard"), "at", ["shard", "best"],
                          _spread(F.col("key"), F.col("node"), runs), [F.col("key"), F.col("node")])
        goes = F.col("at") < F.coalesce(F.element_at(limits, F.col("shard") * shards + F.col("best")), F.lit(0))
        state = saved(movers.select("node", "key", F.when(goes, F.col("best")).otherwise(F.col("shard")).alias("shard"))
                      .union(wishes.where("best = shard").select("node", "key", "shard")), "shards")
    return state


def _wishes(links: DataFrame, state: DataFrame, shards: int, open_shards: list[int],
            next_best: bool = False) -> DataFrame:
    """``state`` with ``best``, the shard of most neighbours among those open and a document's own.

    With ``next_best``, documents outside their best shard name the one that follows.
    """
    where = links.join(state.select("node", "shard"), "node")
    held = [F.count(F.when(F.col("shard") == j, 1)).alias(f"in_{j}") for j in range(shards)]
    counts = where.groupBy("key").agg(*held)
    votes = links.join(counts, "key").groupBy("node").agg(*[F.sum(f"in_{j}").alias(f"in_{j}") for j in range(shards)])
    # Ties go to the same shard for all documents of a key, else two halves swap for ever.
    ranked = [F.struct(F.when(F.lit(j in open_shards) | (F.col("shard") == j), F.col(f"in_{j}")).otherwise(-1),
                       F.pmod(F.xxhash64("key", F.lit(j)), F.lit(1 << 20)), F.lit(j).alias("best"))
              for j in range(shards)]
    order = F.sort_array(F.array(*ranked), asc=False)
    best = order[0]["best"]
    if next_best and shards > 1:
        best = F.when(best == F.col("shard"), best).otherwise(order[1]["best"])
    return state.join(votes, "node").select("node", "key", "shard", best.alias("best"))


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``(node, shard, slot)``: row counts of the shards differ by one at most.

    ``nodes`` is a stored table of unique ``node`` ids and ``links`` of
    ``(node, key)``; documents with a common key are linked. ``slot`` counts the
    documents of a shard from 0.
    """
    total = nodes.count()
    quotas = [total // shards + (j < total % shards) for j in range(shards)]
    shared = links.groupBy("key").count().where("count > 1").select("key")
    linked = saved(links.join(shared, "key").select("node", "key"), "shard-links")
    state = propagate(linked, quotas, rounds)
    load = {r.shard: r["count"] for r in state.groupBy("shard").count().collect()}

    runs = runs_for(total)
    grouped = numbered(state, "slot", ["shard"], _spread(F.col("key"), F.col("node"), runs),
                       [F.col("key"), F.col("node")]).select("node", "shard", "slot")
    single = numbered(saved(nodes.select("node").join(state.select("node"), "node", "left_anti"), "unlinked"), "at", [],
                      F.pmod(F.xxhash64("node"), F.lit(runs)), [F.xxhash64("node"), F.col("node")])
    start, shard, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for j in range(shards):
        free = quotas[j] - load.get(j, 0)
        here = (F.col("at") >= start) & (F.col("at") < start + free)
        shard = F.when(here, F.lit(j)).otherwise(shard)
        slot = F.when(here, F.col("at") - start + load.get(j, 0)).otherwise(slot)
        start += free
    return grouped.union(single.select("node", shard.alias("shard"), slot.alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``node, doc_id, size, text_crc32, text_key`` of every row with its ``shard`` and ``slot``.

    Documents of equal text are linked; a null text links with nothing. Repeated
    rows are separate documents. ``size`` is the text's UTF-8 length plus one.
    """
    slim = saved(docs.select(
        F.monotonically_increasing_id().alias("node"), "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key")), "shard-documents")
    links = slim.where("text_key is not null").select("node", F.col("text_key").alias("key"))
    return slim.join(balanced_shards(slim.select("node"), links, shards, rounds), "node")


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` with a further column ``shard``, which replaces one of that name."""
    key = F.xxhash64("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    placed = shard_documents(docs, shards).select(F.xxhash64("doc_id", "text_key").alias("row_key"), "shard")
    one = saved(placed.groupBy("row_key").agg(F.min("shard").alias("shard"), F.max("shard").alias("last")), "places")
    kept = packed(docs.drop("shard"), row_key=key)
    whole = kept.join(small_side(one.where("shard = last").drop("last")), "row_key")
    # Rows equal in id and text that fell into several shards: the nth row takes the nth place.
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")).alias("nth")
    parted = small_side(saved(one.where("shard < last").select("row_key"), "parted"))
    places = placed.join(parted, "row_key").select("row_key", "shard", nth)
    split = kept.join(parted, "row_key").select("*", nth).join(places, ["row_key", "nth"]).drop("nth")
    return whole.unionByName(split).select("row.*", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts that keep equal texts together."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
