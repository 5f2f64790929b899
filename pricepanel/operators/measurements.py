"""Summaries of repeated timing measurements (storage and table-operation runs).

The inputs are run logs: one row per timed attempt, with exact re-logged
copies. Everything here is a grouped aggregate or a join of per-group
summaries, which hold one row per session and variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import half_even, scaled, scaled_mean, scaled_std

MB = float(2 ** 20)
# Timings are summed in whole nanoseconds, exactly.
NANOS = 1e9

# Preference order for ties: storage variants and engines, earliest first.
VARIANT_ORDER = ["csv", "none", "snappy", "gzip", "zstd", "lz4", "brotli"]
ENGINE_ORDER = ["single_thread", "multi_thread", "cluster"]

STORAGE_KEYS = ["session_id", "scale", "format", "codec"]
STORAGE_METRICS = ["write_time", "read_time", "file_size_mb", "total_time"]


def _phase(name: str, value: str = "seconds") -> Column:
    return F.when(F.col("phase") == name, F.col(value))


def _order_rank(c: Column, order: list[str]) -> Column:
    """Position of a value in a preference list; unknown values sort last."""
    rank = F.lit(len(order))
    for i, v in reversed(list(enumerate(order))):
        rank = F.when(c == F.lit(v), F.lit(i)).otherwise(rank)
    return rank


def _nanos(c: Column) -> Column:
    return scaled(c, NANOS)


def storage_run_summary(runs: DataFrame) -> DataFrame:
    """Mean and population spread of write and read times per session and variant.

    Sums are exact (whole nanoseconds), so the figures do not depend on how
    the log is partitioned.
    """
    once = runs.dropDuplicates()
    write_bytes = _phase("write", "file_bytes")
    agg = once.groupBy(*STORAGE_KEYS).agg(
        scaled_mean(_nanos(_phase("write")), NANOS).alias("write_time"),
        scaled_std(_nanos(_phase("write")), NANOS).alias("write_std"),
        scaled_mean(_nanos(_phase("read")), NANOS).alias("read_time"),
        scaled_std(_nanos(_phase("read")), NANOS).alias("read_std"),
        F.when(F.count(write_bytes) > 0,
               (F.sum(write_bytes).cast("double") / F.count(write_bytes).cast("double")) / F.lit(MB))
        .alias("file_size_mb"),
        F.count_if(F.col("seconds").isNotNull()).alias("ok_attempts"),
        F.count_if(F.col("seconds").isNull()).alias("failed_attempts"),
    )
    return agg.select(
        *STORAGE_KEYS, "write_time", "write_std", "read_time", "read_std",
        (F.col("write_time") + F.col("read_time")).alias("total_time"),
        "file_size_mb", "ok_attempts", "failed_attempts",
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def storage_vs_csv(summary: DataFrame) -> DataFrame:
    """Each non-CSV variant against the CSV row of the same session and scale."""
    base = summary.where(F.col("format") == "csv").select(
        "session_id", "scale",
        F.col("write_time").alias("__bw"), F.col("read_time").alias("__br"),
        F.col("file_size_mb").alias("__bs"),
    )
    variants = summary.where(F.col("format") != "csv")
    joined = variants.join(base, ["session_id", "scale"])
    return joined.select(
        *STORAGE_KEYS,
        _ratio(F.col("__bw"), F.col("write_time")).alias("write_speedup"),
        _ratio(F.col("__br"), F.col("read_time")).alias("read_speedup"),
        (_ratio(F.col("file_size_mb"), F.col("__bs")) * 100.0).alias("size_pct"),
    )


def storage_report(summary: DataFrame) -> DataFrame:
    """The summary as people read it: rounded figures, gains over CSV and the best variant.

    Every row stays; without a csv row in its session and scale its gains are NULL. The
    best variant has the lowest total time, ties go to the earlier one in csv, none,
    snappy, gzip, zstd, lz4, brotli order. All of it is computed before rounding.
    """
    group = Window.partitionBy("session_id", "scale")
    base = {m: F.max(F.when(F.col("format") == "csv", F.col(m))).over(group) for m in STORAGE_METRICS}
    variant = F.when(F.col("format") == "csv", F.lit("csv")).otherwise(F.col("codec"))
    by_time = group.orderBy(F.asc_nulls_last("total_time"), _order_rank(variant, VARIANT_ORDER), F.asc_nulls_last("codec"))
    size_pct = _ratio(F.col("file_size_mb"), base["file_size_mb"]) * 100.0
    return summary.select(
        *STORAGE_KEYS,
        *[half_even(m, 3).alias(m) for m in ("write_time", "read_time", "total_time", "file_size_mb")],
        half_even(_ratio(base["write_time"], F.col("write_time")), 2).alias("write_speedup"),
        half_even(_ratio(base["read_time"], F.col("read_time")), 2).alias("read_speedup"),
        half_even(size_pct, 1).alias("size_pct"),
        (F.col("total_time").isNotNull() & (F.row_number().over(by_time) == 1)).alias("is_best"),
    )


def best_storage_variant(summary: DataFrame) -> DataFrame:
    """Per session, scale and metric, the variant with the lowest value.

    Ties go to the earlier variant in csv, none, snappy, gzip, zstd, lz4,
    brotli order.
    """
    label = F.when(F.col("format") == "csv", F.lit("csv")).otherwise(
        F.concat(F.col("format"), F.lit("/"), F.coalesce(F.col("codec"), F.lit("null"))))
    variant = F.when(F.col("format") == "csv", F.lit("csv")).otherwise(F.col("codec"))
    long = summary.select(
        "session_id", "scale", label.alias("label"),
        _order_rank(variant, VARIANT_ORDER).alias("__rank"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                            for m in STORAGE_METRICS])).alias("m"),
    ).select("session_id", "scale", "label", "__rank", "m.metric", "m.value")
    best = long.where(F.col("value").isNotNull()).groupBy("session_id", "scale", "metric").agg(
        F.min_by(F.struct("value", "label"), F.struct("value", "__rank")).alias("b"))
    return best.select("session_id", "scale", "metric", F.col("b.label").alias("best"),
                       F.col("b.value").alias("value"))


def operation_run_summary(runs: DataFrame) -> DataFrame:
    """Mean and population spread of operation timings per session, operation and engine."""
    once = runs.dropDuplicates()
    return once.groupBy("session_id", "operation", "engine").agg(
        scaled_mean(_nanos(F.col("seconds")), NANOS).alias("mean_seconds"),
        scaled_std(_nanos(F.col("seconds")), NANOS).alias("std_seconds"),
        F.count_if(F.col("seconds").isNotNull()).alias("ok_attempts"),
        F.count_if(F.col("seconds").isNull()).alias("failed_attempts"),
    )


def operation_speedups(summary: DataFrame, baseline: str = "single_thread") -> DataFrame:
    """Speed-up of each engine over the baseline engine, and its mean over operations."""
    base = summary.where(F.col("engine") == baseline).select(
        "session_id", "operation", F.col("mean_seconds").alias("__base"))
    others = summary.where(F.col("engine") != baseline).join(base, ["session_id", "operation"])
    with_speedup = others.select(
        "session_id", "operation", "engine",
        _ratio(F.col("__base"), F.col("mean_seconds")).alias("speedup"))
    # The mean is added up in operation order, so it does not depend on the
    # order rows arrive in; a session and engine hold one row per operation.
    per_engine = Window.partitionBy("session_id", "engine")
    present = F.filter(F.array_sort(F.collect_list(F.struct("operation", "speedup")).over(per_engine)),
                       lambda x: x["speedup"].isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x["speedup"])
    mean = F.when(F.size(present) > 0, total / F.size(present).cast("double"))
    return with_speedup.withColumn("mean_speedup", mean)


def best_engine(summary: DataFrame) -> DataFrame:
    """Per session and operation, the engine with the lowest mean time."""
    ranked = summary.where(F.col("mean_seconds").isNotNull()).withColumn(
        "__rank", _order_rank(F.col("engine"), ENGINE_ORDER))
    best = ranked.groupBy("session_id", "operation").agg(
        F.min_by(F.struct("engine", "mean_seconds"), F.struct("mean_seconds", "__rank", "engine")).alias("b"))
    return best.select("session_id", "operation", F.col("b.engine").alias("best_engine"),
                       F.col("b.mean_seconds").alias("mean_seconds"))
