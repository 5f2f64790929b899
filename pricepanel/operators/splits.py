"""Model input and train/test splits.

The positional split reproduces the original 80/20 cut: rows in
ticker-then-date order, the first ``k`` train. That holds out the
alphabetically last tickers, not the last dates. The chronological split is
the date-based cut the forecaster really needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import all_present
from pricepanel.operators.ordering import running_totals

MODEL_FEATURES = ["open", "high", "low", "close", "volume", "sma_20", "sma_50", "rsi_14"]
LABEL = "next_close"


def model_input(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with all eight features and the label present, features in fixed order.

    The label was taken before this drop, so it may come from a row that is
    itself incomplete. ``keep`` carries extra columns (such as ``next_date``).
    """
    rows = features.where(all_present(MODEL_FEATURES + [LABEL]))
    cols = [F.col(c).cast("double").alias(c) if c == "volume" else F.col(c) for c in MODEL_FEATURES]
    return rows.select("name", "date", *cols, LABEL, *keep)


def _k_expr(total, test_size: float):
    """``floor(total * (1 - test_size))`` in binary doubles, inside the plan."""
    if not 0.0 <= test_size <= 1.0:
        raise ValueError(f"test_size must lie in [0, 1], got {test_size}")
    return F.floor(total.cast("double") * F.lit(1.0 - test_size)).cast("long")


def positional_split(rows: DataFrame, test_size: float = 0.2,
                     key: str = "name", time: str = "date") -> DataFrame:
    """Adds ``split``: the first ``k`` rows in (key, time) order train, the rest test.

    Positions come from per-ticker counts; the cut is computed beside them, so the
    split stays lazy and needs no driver round trip.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    offsets = running_totals(counts, key, "__n", "__offset", "__total").select(
        key, "__offset", _k_expr(F.col("__total"), test_size).alias("__k"))
    in_key = Window.partitionBy(key).orderBy(time)
    pos = F.col("__offset") + F.row_number().over(in_key)
    return (
        rows.join(offsets, key)
        .withColumn("split", F.when(pos <= F.col("__k"), F.lit("train")).otherwise(F.lit("test")))
        .drop("__offset", "__k")
    )


def chronological_cutoff(rows: DataFrame, test_size: float = 0.2, time: str = "date"):
    """The first date whose running row count exceeds ``k``; None when k = n.

    Runs over the per-date counts only, which are bounded by the calendar.
    """
    per_date = rows.groupBy(time).agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = per_date.select(
        time,
        F.sum("__n").over(upto).alias("__cum"),
        _k_expr(F.sum("__n").over(everything), test_size).alias("__k"),
    )
    row = running.where(F.col("__cum") > F.col("__k")).agg(F.min(time).alias("c")).first()
    return row["c"] if row else None


def chronological_split(rows: DataFrame, test_size: float = 0.2, time: str = "date",
                        next_time: str = "next_date") -> DataFrame:
    """Adds ``split``: dates from the cut-off on test, earlier dates train.

    A training row whose label comes from the test period (``next_time`` on or
    after the cut-off) is dropped, so no test price leaks into training.
    """
    cutoff = chronological_cutoff(rows, test_size, time)
    if cutoff is None:
        return rows.withColumn("split", F.lit("train"))
    c = F.lit(cutoff)
    labelled = rows.withColumn(
        "split",
        F.when(F.col(time) >= c, F.lit("test"))
        .when(F.col(next_time).isNull() | (F.col(next_time) < c), F.lit("train")),
    )
    return labelled.where(F.col("split").isNotNull())
