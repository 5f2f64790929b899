"""Mixing sources to target sizes by Pareto order sampling.

A source that should give ``r`` times its own words repeats every document
``floor(r)`` times. The rest is a sample without replacement: each document draws a
fixed random number ``u`` and is ranked by ``u / (1 - u)`` divided by its inclusion
odds, and the lowest ranks are taken until the missing words are reached. Inclusion
odds grow with a document's length, as sources are measured in words. The order
depends on the documents alone, so reruns and other partitionings give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricepanel.llm.tables import numbered, packed, read_table, runs_for, saved, small_side

TURNS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
FILLINGS = 8    # times the rank order is walked to fill gaps that long documents leave
GAP = 0.001     # gaps below this share of a source are left to the closing document
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame, turns: tuple[float, ...] = TURNS) -> DataFrame:
    """``sources`` with their number by code point, null last, and the ``weight`` it gets in turn."""
    first_letter = F.coalesce(F.ascii("source"), F.lit(0x110000))
    placed = numbered(sources, "source_no", [], first_letter, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, turns)), (F.col("source_no") % len(turns) + 1).cast("int"))
    return placed.withColumn("weight", weight)


def targets_for(sources: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source_size, weight``) with a ``target`` size each.

    ``share`` of all sizes is dealt out by weight. A target stops at
    ``max_repeats`` times its source, and what is left over goes to the others by
    weight again until none is above its stop. Needs ``share <= max_repeats``.
    """
    stop = F.col("source_size") * F.lit(float(max_repeats))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = share * (total or 0) / (weights or 1.0), None
    while level != before:
        full = F.col("weight") * F.lit(level) >= stop
        fixed, open_weight = sources.agg(F.sum(F.when(full, stop)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        before, level = level, (share * total - (fixed or 0.0)) / open_weight
    return sources.withColumn("target", F.least(stop, F.col("weight") * F.lit(level)))


def take_copies(docs: DataFrame, sources: DataFrame, odds: str | None = None) -> DataFrame:
    """``(node, copies)``: how often each document goes into the mix.

    ``docs`` is a stored table with ``node`` (unique), ``source_no``, ``size`` and
    ``draw`` (a fixed hash); ``sources`` holds ``source_no, source_size, target``.
    ``odds`` names a positive column that raises or lowers a document's inclusion
    odds within its source.

    Whole copies are certain. The missing words come from the lowest Pareto ranks, up
    to the document that would overshoot. Documents are never cut; if one was too long
    and left a gap, the order goes on with those that fit in. At the end the one
    document whose size is closest to the gap is added if that brings the source
    nearer to its target. Empty documents get whole copies only.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = sources.select("source_no", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"),
                          (F.col("target") - F.floor(ratio) * F.col("source_size")).alias("missing"))
    u = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    drawn = u / (1 - u) / (F.col(odds) if odds else F.lit(1.0))
    inclusion = F.greatest("chance", F.lit(1e-12)) / F.greatest(1 - F.col("chance"), F.lit(1e-12))
    # ``inclusion`` is the same for a whole source, so cutting ``drawn`` into runs cuts the ranks too.
    runs = runs_for(docs.count())
    ranked = docs.join(small_side(plan), "source_no").select(
        "node", "source_no", "size", "whole", "missing", (drawn / inclusion).alias("rank"),
        F.floor(drawn / (1 + drawn) * runs).alias("run"), F.lit(False).alias("taken"))

    taken_words = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))
    state = ranked
    for _ in range(FILLINGS):
        gaps = saved(state.groupBy("source_no").agg((F.first("missing") - taken_words).alias("gap"),
                                                    F.sum("size").alias("all")), "mix-gaps")
        state = saved(_take_lowest(state.join(small_side(gaps), "source_no")).drop("gap", "all"), "mix-choice")
        gaps = saved(state.groupBy("source_no").agg((F.first("missing") - taken_words).alias("gap"),
                                                    F.sum("size").alias("all")), "mix-gaps")
        fits = (~F.col("taken")) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
        wide = F.col("gap") > GAP * F.col("all")
        if state.join(small_side(gaps.where(wide)), "source_no").where(fits).isEmpty():
            break

    off = F.abs(F.col("size") - F.col("gap"))
    closing = (state.where("not taken").join(small_side(gaps), "source_no").where(off < F.col("gap"))
               .groupBy("source_no").agg(F.min(F.struct(off.alias("off"), "rank", "node")).alias("fit"))
               .select("source_no", F.col("fit.node").alias("closing")))
    extra = (F.col("taken") | F.coalesce(F.col("node") == F.col("closing"), F.lit(False))).cast("long")
    return state.join(small_side(closing), "source_no", "left").select("node", (F.col("whole") + extra).alias("copies"))


def _take_lowest(state: DataFrame) -> DataFrame:
    """``state`` with more documents ``taken``: the lowest ranks that fill each source's ``gap``.

    Documents longer than the gap stand back. Sums per run of ranks show where the
    gap is filled, and only the documents of that run are put in order.
    """
    open_ = ~F.col("taken") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = saved(state.where(open_).groupBy("source_no", "run").agg(F.sum("size").alias("run_size"))
                 .withColumn("before", F.coalesce(F.sum("run_size").over(earlier), F.lit(0))), "mix-runs")
    placed = state.join(small_side(sums), ["source_no", "run"], "left")
    inside = F.col("before") + F.col("run_size") <= F.col("gap")
    at_edge = F.coalesce(open_ & ~inside & (F.col("before") <= F.col("gap")), F.lit(False))
    in_order = Window.partitionBy("source_no").orderBy("rank", "node").rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where(at_edge).withColumn("taken", F.col("before") + F.sum("size").over(in_order) <= F.col("gap"))
    rest = placed.where(~at_edge).withColumn("taken", F.col("taken") | F.coalesce(open_ & inside, F.lit(False)))
    return edge.unionByName(rest).drop("run_size", "before")


def mix(docs: DataFrame, share: float = SHARE, turns: tuple[float, ...] = TURNS,
        max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text, source``): its size, its source's target, its copies.

    Where a source is sampled, a document's inclusion odds are in proportion to its size.
    Returns ``node, doc_id, size, source_size, target, copies``. Sizes count words;
    a null text has none. Repeated rows are separate documents.
    """
    numbered_docs = docs.select(F.monotonically_increasing_id().alias("node"), "doc_id", "source",
                                word_count(F.col("text")).alias("size"),
                                F.xxhash64("doc_id", "text").alias("draw"))
    return _mix(saved(numbered_docs, "mix-sizes"), share, turns, max_repeats)


def _mix(sized: DataFrame, share: float, turns: tuple[float, ...], max_repeats: float) -> DataFrame:
    totals = saved(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("usual_size")), "source-sizes")
    sources = saved(targets_for(saved(weights_in_turn(totals, turns), "source-weights"), share, max_repeats),
                    "source-targets")
    plan = small_side(sources.select(F.col("source").alias("name"), "source_no", "source_size", "usual_size", "target"))
    # Relative to the source's mean, so that the ranks of every source spread alike.
    odds = F.when(F.col("size") > 0, F.col("size") / F.col("usual_size")).otherwise(F.lit(1.0))
    placed = saved(sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("odds", odds)
                   .drop("name", "source", "usual_size"), "mix-sources")
    return placed.join(take_copies(placed, sources, "odds"), "node").select(
        "node", "doc_id", "draw", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, share: float = SHARE, turns: tuple[float, ...] = TURNS,
                    max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs`` as the mix holds them: left out, kept once or repeated."""
    copies = saved(mix(docs, share, turns, max_repeats).groupBy("draw")
                   .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0"), "copies")
    kept = packed(docs, draw=F.xxhash64("doc_id", "text")).join(small_side(copies), "draw")
    # Exact repeats of a row share one total, which is dealt out among them.
    nth = F.row_number().over(Window.partitionBy("draw").orderBy("rows"))
    repeats = (kept.where("rows > 1").withColumn("nth", nth)
               .withColumn("copies", F.floor(F.col("copies") / F.col("rows"))
                           + (F.col("nth") <= F.col("copies") % F.col("rows")).cast("long")).drop("nth"))
    out = kept.where("rows = 1").unionByName(repeats).where("copies > 0")
    return out.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
