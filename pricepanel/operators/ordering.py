"""Global order without a single-partition sort of the panel.

A global ``row_number()`` puts every row in one task. Here a position is the
number of rows of all earlier tickers plus the row's rank inside its own
ticker. The running total over the tickers is split in the same way: tickers are
cut into ranges at names drawn from the table, whatever the names look like, each
range is summed up in one partition, and only the totals per range are put in one
sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.sources.workspace import checkpoint_root

RANGES = 200


def running_totals(df: DataFrame, key: str, value: str | None, before: str, total: str | None = None,
                   ranges: int = RANGES) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over all rows with a smaller ``key``.

    ``key`` is unique text, null first; without ``value`` rows are counted. ``total``
    names a column for the sum over all rows. ``df`` is one small row per key; it is
    stored once, as it is read for the cuts, the totals and the result.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    amount = F.lit(1) if value is None else F.col(value)
    cuts = [r[0] for r in df.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key)).select(key).limit(ranges - 1).collect()]
    passed = F.filter(F.lit(cuts).cast("array<string>"), lambda cut: cut <= F.col(key))
    parts = df.withColumn("__range", F.size(passed))
    sums = parts.groupBy("__range").agg(F.sum(amount).alias("__sum"))
    in_order = Window.orderBy("__range")
    starts = sums.select(
        "__range",
        F.coalesce(F.sum("__sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__start"),
        F.sum("__sum").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__all"),
    )
    inside = Window.partitionBy("__range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.withColumn("__inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(starts, "__range")
    added = {before: F.col("__start") + F.col("__inside")} | ({total: F.col("__all")} if total else {})
    return summed.withColumns(added).drop("__range", "__start", "__inside", "__all")


def global_positions(df: DataFrame, key: str = "name", time: str = "date",
                     out: str = "position", ordered: bool = False) -> DataFrame:
    """Adds ``out``: 1-based position in ``(key, time)`` order across the whole table.

    The offsets table has one row per key; joining it back is left to adaptive
    execution, which broadcasts it when its measured size is small and falls
    back to a shuffle join otherwise. With ``ordered`` the rows are range
    partitioned by key before the rank window: that placement also satisfies
    the window, and after a local sort the result is in global ``out`` order
    with no further shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    offsets = running_totals(counts, key, "__n", "__offset").drop("__n")
    in_key = Window.partitionBy(key).orderBy(time)
    placed = df.join(offsets, key)
    if ordered:
        placed = placed.repartitionByRange(key)
    ranked = (
        placed.withColumn(out, (F.col("__offset") + F.row_number().over(in_key)).cast("long"))
        .drop("__offset")
    )
    return ranked.sortWithinPartitions(out) if ordered else ranked
