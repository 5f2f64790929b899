"""Removal of lines that many sites share.

A line seen on at least ``min_sites`` sites is boilerplate: a licence note, a cookie
notice, a navigation bar. How widely each line is spread is estimated with one
HyperLogLog sketch of its sites, which partial aggregation merges before anything is
shuffled. The sketches settle all lines but those whose estimate is near the limit,
and only for those the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import read_table, saved, small_side

MIN_SITES = 10
SKETCH_BITS = 12   # 4096 registers: a standard error of 1.6 %
BAND = 0.10        # estimates this close to the limit are counted exactly: six standard errors


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Lines count as equal without the spaces around them; blank ones have no key."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` keys that stand on at least ``min_sites`` different sites.

    ``lines`` is a stored table of ``line, site``, with any number of repeats. A null
    site counts for nothing.
    """
    spread = saved(lines.where("site is not null").groupBy("line")
                   .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
                   .where(F.col("sites") >= min_sites * (1 - BAND) - 1), "line-spread")
    clear = F.col("sites") > min_sites * (1 + BAND) + 1
    close = lines.join(small_side(spread.where(~clear).select("line")), "line", "left_semi")
    exact = close.where("site is not null").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return spread.where(clear).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` for every row: texts without widespread lines.

    The other lines keep their order and spacing. A null text has no lines and stays
    null; blank lines stay and count. A text that is boilerplate throughout becomes
    empty.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), F.col(site).cast("string").alias("site"), "text")
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col("text")), _line_key)))
    lines = saved(keyed.select("doc_key", "site", F.explode(keys).alias("line")), "lines")
    shared = saved(widespread_lines(lines.select("line", "site"), min_sites), "widespread-lines")
    found = saved(lines.join(small_side(shared), "line", "left_semi").groupBy("doc_key")
                  .agg(F.collect_set("line").alias("shared")), "boilerplate")
    kept = F.filter(_lines(F.col("text")), lambda x: _line_key(x).isNull() | ~F.array_contains("shared", _line_key(x)))
    text = F.when(F.col("shared").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    before = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    return (keyed.join(small_side(found), "doc_key", "left")
            .select("doc_id", before.alias("n_lines"),
                    F.when(F.col("shared").isNull(), 0).otherwise(before - F.size(kept)).alias("n_removed"), text.alias("text")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))
