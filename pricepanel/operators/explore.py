"""Profiles, lists and lookups over the panel.

Each profile is a single aggregation pass; lists of tickers are built from
the distinct names, which grow with the number of tickers, not with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import mean_of_micros, micros, price_rest
from pricepanel.operators.ordering import global_positions, running_totals


def ticker_stats(panel: DataFrame, column: str = "close") -> DataFrame:
    """Mean, sample standard deviation, min and max per ticker (partial aggregation).

    The mean comes from exact integer sums, so it does not depend on the order in
    which partial sums are merged.
    """
    return panel.groupBy("name").agg(
        mean_of_micros(F.sum(micros(column)), F.sum(price_rest(column)), F.count(column)).alias(f"{column}_mean"),
        F.stddev_samp(column).alias(f"{column}_std"),
        F.min(column).alias(f"{column}_min"),
        F.max(column).alias(f"{column}_max"),
    )


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Rows, rows without exact repeats, columns, distinct tickers, date span.

    Repeats collapse in a grouped count (with a map-side partial step), and
    the profile is then one more aggregate over the distinct rows.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return distinct.agg(
        F.sum("__copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.count_distinct("name").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def dataset_profile_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The profile in one pass, with a HyperLogLog++ estimate of the ticker count.

    With a relative standard deviation of 1%, a 5% error is five deviations.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.approx_count_distinct("name", rsd).cast("long").alias("tickers_approx"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def null_audit(features: DataFrame, complete: list[str]) -> DataFrame:
    """Missing values per column, and rows kept and removed by the complete-case filter."""
    cols = features.columns
    keep = F.lit(True)
    for c in complete:
        keep = keep & F.col(c).isNotNull()
    counts = features.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        F.count(F.lit(1)).alias("__before"),
        F.count_if(keep).alias("__after"),
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in cols]))
    return counts.select(pairs.alias("p"), "__before", "__after").select(
        "p.column", "p.missing",
        F.col("__before").alias("rows_before"),
        F.col("__after").alias("rows_after"),
        (F.col("__before") - F.col("__after")).alias("rows_removed"),
    )


def ticker_list(panel: DataFrame, default: str = "AAPL") -> DataFrame:
    """Distinct names in code-point order with a 1-based position and the default pick.

    The default is ``default`` where it is listed, else the first name.
    """
    listed = _numbered(panel.select("name").distinct())
    if panel.where(F.col("name") == F.lit(default)).isEmpty():
        return listed.withColumn("is_default", F.col("position") == 1)
    return listed.withColumn("is_default", F.col("name").eqNullSafe(F.lit(default)))


def _numbered(names: DataFrame) -> DataFrame:
    """Distinct names with their 1-based position in code-point order."""
    return running_totals(names, "name", None, "__before").select(
        "name", (F.col("__before") + 1).cast("long").alias("position"))


def ticker_search(panel: DataFrame, search: str) -> DataFrame:
    """Names containing the upper-cased search text, numbered in code-point order.

    Only the search is upper-cased (full Unicode rules, nothing trimmed); an
    empty text matches every name.
    """
    needle = search.upper()
    names = panel.select("name").distinct().where(F.col("name").contains(needle))
    return _numbered(names)


def sorted_panel(panel: DataFrame) -> DataFrame:
    """Every row in (name, date) order with its 1-based position.

    Positions come from per-ticker offsets; the rows are range partitioned by
    ticker once, which both feeds the per-ticker rank and leaves the output
    in global order, so no step runs the whole panel through one task.
    """
    with_pos = global_positions(panel, "name", "date", "position", ordered=True)
    return with_pos.select("position", "date", "open", "high", "low", "close", "volume", "name")


def preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in (name, date) order: a top-k, not a full sort."""
    first = panel.orderBy("name", "date").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("name", "date")).cast("long").alias("position"),
        "date", "open", "high", "low", "close", "volume", "name",
    )


def date_range(df: DataFrame, start, end, time: str = "date") -> DataFrame:
    """Inclusive range; a missing end means all dates, start after end means none."""
    if start is None or end is None:
        return df
    return df.where(F.col(time).between(F.lit(start), F.lit(end)))
