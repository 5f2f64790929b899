"""Links between similar embedding vectors by an epsilon grid order join.

Two vectors of the same label are linked when their cosine is at least 0.93, which
means that their unit vectors are at most ``epsilon = sqrt(2 - 2 * 0.93)`` apart.
Unit vectors are projected on a few leading principal directions and laid in a grid
of that cell size. Sorted by cell, each label's vectors form a sequence, which is cut
into blocks with known bounds. Projected distances never exceed true ones, so two
blocks whose bounds are further apart than epsilon cannot hold a link and never
meet. Other pairs of blocks are joined in tasks, which halve both intervals again and
again, skip distant halves, and multiply what is left.

The directions come from a bounded sample; they decide how much is skipped, never
what is found. Equal vectors are joined once and counted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm import kernels
from pricepanel.llm.tables import components, limit_batches, numbered, read_table, runs_for, saved, small_side

COSINE = 0.93
SAMPLE = 4_096        # vectors that the principal directions are fitted on
DIRECTIONS = 6        # leading directions used for bounds; the first three make the grid
GRID = 3
BLOCK = 2_000         # vectors in a block of the sequence
SMALLEST = 128        # intervals up to this length are multiplied at once


def _directions(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal directions of a fixed sample of vectors of one length."""
    rows = (vectors.where(F.size("vector") == size).orderBy(F.xxhash64("id")).limit(SAMPLE)
            .select("vector").toPandas()["vector"])
    unit = np.stack(rows).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return np.linalg.svd(unit - unit.mean(0), full_matrices=False)[2][:DIRECTIONS]


def _projected(vectors: DataFrame, axes: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """``id, part, place, cell`` with the projection of each vector and its grid cell."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, cells = [], []
            for vector in batch.column("vector"):
                x = np.array(vector.as_py(), float)
                place = axes[len(x)] @ (x / np.linalg.norm(x))
                places.append(np.pad(place, (0, DIRECTIONS - len(place))).tolist())
                cell = np.floor(np.array(places[-1][:GRID]) / epsilon).astype(np.int64) + 512
                cells.append(int(cell @ (1024 ** np.arange(GRID)[::-1])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array(places, pa.list_(pa.float64())),
                 pa.array(cells, pa.int64())], names=["id", "part", "place", "cell"])

    return vectors.select("id", "part", "vector").mapInArrow(project, "id long, part long, place array<double>, cell long")


def _join_intervals(x, y, px, py, epsilon, same, at=(0, 0)) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks of cosines between two intervals, without those that are provably distant."""
    gap = np.maximum(0, np.maximum(px.min(0) - py.max(0), py.min(0) - px.max(0)))
    if gap @ gap > epsilon * epsilon * (1 + 1e-9):
        return
    if len(x) <= SMALLEST and len(y) <= SMALLEST:
        yield (*at, (x @ y.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)))
        return
    half_x, half_y = (len(x) + 1) // 2, (len(y) + 1) // 2
    for a, z in ((0, half_x), (half_x, len(x))):
        for b, w in ((0, half_y), (half_y, len(y))):
            if a < z and b < w and not (same and a > b):
                yield from _join_intervals(x[a:z], y[b:w], px[a:z], py[b:w], epsilon, same and a == b,
                                           (at[0] + a, at[1] + b))


def _links(cosine: float, epsilon: float):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows ``(a, b, links)``: spanning links with 0, and a vector's number of links without ``b``."""
        for table in kernels.whole_groups(batches, "unit"):
            unit, ids = table.column("unit").to_numpy(), table.column("id").to_numpy()
            second, copies = table.column("second").to_numpy(), table.column("copies").to_numpy()
            vectors = [v.as_py() for v in table.column("vector")]
            places = np.array([p.as_py() for p in table.column("place")])
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            for a, z in zip(starts, np.r_[starts[1:], len(unit)]):
                rows = np.arange(a, z)
                left, right = rows[~second[a:z]], rows[second[a:z]]
                same = len(right) == 0
                if same:
                    right = left
                if not len(left):
                    continue
                x, y = (np.array([vectors[r] for r in part], float) for part in (left, right))
                links, pairs = np.zeros(z - a, np.int64), []
                for i, j, close in _join_intervals(x, y, places[left], places[right], epsilon, same):
                    m, n = np.nonzero(close >= cosine)
                    m, n = left[m + i], right[n + j]
                    if same and i == j:
                        m, n = m[m < n], n[m < n]
                    np.add.at(links, m - a, copies[n])
                    np.add.at(links, n - a, copies[m])
                    if len(m):  # spanning links are enough to connect
                        label = kernels.join_labels(z - a, m - a, n - a)
                        moved = np.flatnonzero(label != np.arange(z - a))
                        pairs.append(np.stack([moved, label[moved]]))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a + some]), pa.nulls(len(some), pa.int64()),
                                                  pa.array(links[some])], names=["a", "b", "links"])
                if pairs:
                    m, n = np.concatenate(pairs, 1)
                    label = kernels.join_labels(z - a, m, n)
                    moved = np.flatnonzero(label != np.arange(z - a))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[a + moved]), pa.array(ids[a + label[moved]]),
                         pa.array(np.zeros(len(moved), np.int64))], names=["a", "b", "links"])

    return join


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    ``embeddings`` has ``vec_id, embedding, label``. ``n_links`` counts the other rows
    linked directly, and ``component_id`` is the smallest ``vec_id`` in reach. A row
    without label, and a vector that is null, empty, zero, or holds null or
    non-finite components, links with nothing, as do vectors of unequal length.
    ``kept`` marks one row per component, or more where an id repeats.
    """
    limit_batches(embeddings)
    epsilon = math.sqrt(2 - 2 * cosine)
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)
    # The squares of very long and very short vectors would leave the range of a double.
    size = F.array_max(F.transform(numbers, F.abs))
    in_range = F.when(size.between(1e-100, 1e100), numbers).otherwise(F.transform(numbers, lambda x: x / size))
    rows = saved(embeddings.select(
        "vec_id", F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("part"),
        F.xxhash64("label", numbers).alias("key"), F.xxhash64(F.lit(1), numbers).alias("check"),
        F.when(usable, in_range).alias("vector")), "vectors")
    distinct = saved(rows.where("part is not null and vec_id is not null").groupBy("part", "key", "check")
                     .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
                     "distinct-vectors")
    lengths = [r.n for r in distinct.select(F.size("vector").alias("n")).distinct().collect()]
    placed = _projected(distinct, {n: _directions(distinct, n) for n in lengths}, epsilon)
    placed = saved(placed, "projected-vectors")
    # Within a cell, vectors follow the next direction, so a full cell is cut into ranges of it.
    ranges = 16 * runs_for(placed.count())
    ahead = F.element_at("place", GRID + 1)
    range_ = F.greatest(F.lit(0), F.least(F.lit(ranges - 1), F.floor((ahead + 1) / 2 * ranges)))
    ordered = saved(numbered(placed, "at", ["part"], F.col("cell") * ranges + range_, [ahead, F.col("id")])
                    .withColumn("block", F.floor(F.col("at") / BLOCK)), "vector-order")

    bounds = [f(F.element_at("place", k + 1)).alias(f"{n}{k}") for k in range(DIRECTIONS)
              for n, f in (("low", F.min), ("high", F.max))]
    blocks = saved(ordered.groupBy("part", "block").agg(*bounds), "vector-blocks")
    # Blocks meet by the grid columns of the first direction that they touch or lie next to.
    first, last = (F.floor(F.col(c) / epsilon) for c in ("low0", "high0"))
    left = blocks.withColumn("column", F.explode(F.sequence(first, last))).alias("l")
    right = blocks.withColumn("column", F.explode(F.sequence(first - 1, last + 1))).alias("r")
    gaps = [F.greatest(F.lit(0.0), F.col(f"l.low{k}") - F.col(f"r.high{k}"), F.col(f"r.low{k}") - F.col(f"l.high{k}"))
            for k in range(DIRECTIONS)]
    near = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= epsilon * epsilon * (1 + 1e-9)
    pairs = saved(left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.column") == F.col("r.column"))
                            & (F.col("l.block") <= F.col("r.block")) & near)
                  .select(F.col("l.part").alias("part"), F.col("l.block").alias("i"), F.col("r.block").alias("j")).distinct(),
                  "block-pairs")
    unit = F.xxhash64("part", "i", "j").alias("unit")
    routes = pairs.select("part", F.col("i").alias("block"), unit, F.lit(False).alias("second")).union(
        pairs.where("i < j").select("part", F.col("j").alias("block"), unit, F.lit(True).alias("second")))
    members = ordered.select("id", "part", "block", "place", "at").join(distinct.select("id", "part", "copies", "vector"), ["id", "part"])
    links = saved(members.join(small_side(saved(routes, "block-routes")), ["part", "block"])
                  .select("unit", "second", "at", "id", "copies", "vector", "place")
                  .repartition("unit").sortWithinPartitions("unit", "second", "at")
                  .mapInArrow(_links(cosine, epsilon), "a long, b long, links long"), "vector-links")

    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(links.where("b is not null").select("a", "b"))
    found = saved(distinct.drop("vector").join(counts, "id", "left").join(groups, "id", "left").select(
        "part", "key", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-groups")
    return rows.drop("vector").join(small_side(found), ["part", "key", "check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similar vectors of every embedding."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
