"""Per-ticker indicators as native window expressions.

Every indicator orders one ticker's rows by date and counts rows, not days.
All of them share ``Window.partitionBy(name).orderBy(date)``, so a whole
feature set costs one shuffle on ``name`` and one sort, however many columns
are added. A ticker's history is bounded by the number of trading days, so a
window partition never grows with the number of tickers.

Trailing sums over ``n`` rows are not re-added for every row: each is the
running total up to the row minus the running total ``n`` rows earlier. With
prices in whole millionths the totals are exact integers, so the difference
equals the frame sum exactly and every row costs the same whatever ``n`` is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import (
    in_micros,
    mean_of_micros,
    micros,
    pct_change,
    price_rest,
    rsi_from_sums,
    rsi_zone,
)

KEY = "name"
TIME = "date"

FEATURE_COLUMNS = [
    "date", "open", "high", "low", "close", "volume", "name",
    "sma_20", "sma_50", "rsi_14", "daily_return", "next_close",
]


def series_window(key: str | Sequence[str] = KEY, time: str = TIME) -> Window:
    return Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(time)


def trailing(n: int, key: str = KEY, time: str = TIME) -> Window:
    """The row and up to ``n - 1`` earlier rows of the same series."""
    if n < 1:
        raise ValueError(f"window must hold at least one row, got {n}")
    return series_window(key, time).rowsBetween(-(n - 1), 0)


def require_unique_keys(df: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Fail the job when a (key, time) pair still occurs twice.

    The check rides on the series window the indicators use anyway, so it adds
    no shuffle: equal keys are neighbours once a series is sorted by time.
    """
    w = series_window(key, time)
    repeated = F.lag(time).over(w) == F.col(time)
    guard = F.when(
        repeated,
        F.raise_error(F.concat(F.lit("repeated key in panel: "), F.col(key).cast("string"),
                               F.lit(" "), F.col(time).cast("string"))),
    ).otherwise(F.lit(True))
    return df.withColumn("__key_ok", guard.cast("boolean")).where("__key_ok").drop("__key_ok")


def _running(key: str | Sequence[str], time: str) -> Window:
    return series_window(key, time).rowsBetween(Window.unboundedPreceding, 0)


def _last_rows(total: str, n: int, key: str | Sequence[str], time: str) -> Column:
    """Sum over the row and the ``n - 1`` rows before it, from a running total."""
    return F.col(total) - F.coalesce(F.lag(total, n).over(series_window(key, time)), F.lit(0))


def add_sma(df: DataFrame, column: str = "close", n: int = 20, min_periods: int = 1, out: str = "sma",
            key: str = KEY, time: str = TIME) -> DataFrame:
    """Trailing mean of the non-NULL values among the row and ``n - 1`` earlier rows.

    A NULL takes a slot but is not averaged; fewer than ``min_periods``
    values (and never fewer than one) gives NULL.
    """
    if n < 1:
        raise ValueError(f"window must hold at least one row, got {n}")
    total, rest, count = f"__{out}_sum", f"__{out}_rest", f"__{out}_count"
    run = _running(key, time)
    with_totals = df.withColumns({
        total: F.sum(F.coalesce(micros(column), F.lit(0))).over(run),
        rest: F.sum(F.coalesce(price_rest(column), F.lit(0))).over(run),
        count: F.count(column).over(run),
    })
    in_frame = _last_rows(count, n, key, time)
    mean = F.when(in_frame >= max(min_periods, 1), mean_of_micros(
        _last_rows(total, n, key, time), _last_rows(rest, n, key, time), in_frame))
    return with_totals.withColumn(out, mean).drop(total, rest, count)


def add_strict_mean(df: DataFrame, column: str = "close", n: int = 20, out: str = "rolling_mean",
                    key: str = KEY, time: str = TIME) -> DataFrame:
    """Mean over exactly ``n`` rows, NULL until all ``n`` hold a value."""
    return add_sma(df, column, n, n, out, key, time)


def change_column(column: str = "close", key: str = KEY, time: str = TIME) -> Column:
    """Value minus the previous row's value; NULL on the first row."""
    return F.col(column) - F.lag(column).over(series_window(key, time))


def add_gain_loss(df: DataFrame, column: str = "close",
                  key: str = KEY, time: str = TIME) -> DataFrame:
    """Adds ``change``, ``gain`` and ``loss``; a NULL change counts as 0 for both."""
    return df.withColumn("change", change_column(column, key, time)).withColumns(
        {
            "gain": F.when(F.col("change") > 0, F.col("change")).otherwise(F.lit(0.0)),
            "loss": F.when(F.col("change") < 0, -F.col("change")).otherwise(F.lit(0.0)),
        }
    )


def add_rsi(df: DataFrame, column: str = "close", period: int = 14, out: str = "rsi",
            key: str = KEY, time: str = TIME) -> DataFrame:
    """RSI with plain means of gains and losses over ``period`` rows.

    Every row counts, and a missing change is a gain and a loss of 0, so both
    means share one divisor and ``G / L`` is the ratio of the two frame sums.
    Changes are whole units of both price parts, so those sums are exact.
    """
    if period < 1:
        raise ValueError(f"period must be at least one row, got {period}")
    w = series_window(key, time)
    parts = [part(column) - F.lag(part(column)).over(w) for part in (micros, price_rest)]
    with_totals = df.withColumns(_gain_and_loss_totals(*parts, f"__{out}", _running(key, time)))
    return with_totals.withColumn(out, _rsi_of_last(period, f"__{out}", key, time)).drop(
        *[f"__{out}_{c}" for c in MOVES])


MOVES = ("gain", "gain_rest", "loss", "loss_rest")


def _gain_and_loss_totals(step: Column, rest: Column, prefix: str, run: Window) -> dict[str, Column]:
    """Running totals of rises and falls, each in whole millionths and the remainder."""
    move = in_micros(step, rest)
    return {
        f"{prefix}_gain": F.sum(F.when(move > 0, step).otherwise(F.lit(0))).over(run),
        f"{prefix}_gain_rest": F.sum(F.when(move > 0, rest).otherwise(F.lit(0))).over(run),
        f"{prefix}_loss": F.sum(F.when(move < 0, -step).otherwise(F.lit(0))).over(run),
        f"{prefix}_loss_rest": F.sum(F.when(move < 0, -rest).otherwise(F.lit(0))).over(run),
    }


def _rsi_of_last(period: int, prefix: str, key: str | Sequence[str], time: str) -> Column:
    gain, gain_rest, loss, loss_rest = (_last_rows(f"{prefix}_{c}", period, key, time) for c in MOVES)
    return rsi_from_sums(in_micros(gain, gain_rest), in_micros(loss, loss_rest))


def daily_return_column(column: str = "close", fill_gaps: bool = False,
                        key: str = KEY, time: str = TIME) -> Column:
    """Close-to-close percentage change.

    With ``fill_gaps`` a NULL value is first replaced by the latest earlier
    value of the series, so a gap is bridged instead of breaking two returns.
    """
    w = series_window(key, time)
    if not fill_gaps:
        return pct_change(F.col(column), F.lag(column).over(w))
    filled = F.last(column, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    prev_filled = F.last(column, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return pct_change(filled, prev_filled)


def intraday_return_column() -> Column:
    """Open-to-close percentage return of a bar; NULL for a zero or missing open."""
    return pct_change(F.col("close"), F.col("open"))


def add_features(panel: DataFrame, key: str = KEY, time: str = TIME,
                 with_next_date: bool = False, placed_by: Sequence[str] = ()) -> DataFrame:
    """The feature table: the panel plus SMA 20, SMA 50, RSI 14, return and label.

    ``next_close`` is taken before any row is dropped for missing values, so a
    label may come from a row that is itself incomplete. ``with_next_date``
    also keeps the label's date, which the date-based split needs.

    Everything runs in three window passes over one sorted shuffle: neighbours
    and running totals first (one running total of prices serves both moving
    averages), then the running gain and loss totals with the frame sums of
    the averages, then the RSI frame sums.

    ``placed_by`` names columns that follow from ``key``, such as a group of tickers.
    They don't change a result, but rows already partitioned by them are not shuffled
    again. They are kept in the output.
    """
    series = [*placed_by, key]
    w = series_window(series, time)
    run = _running(series, time)
    price, rest = micros("close"), price_rest("close")
    neighbours = panel.withColumns({
        "__repeated": F.lag(time).over(w) == F.col(time),
        "__prev_close": F.lag("close").over(w),
        "__prev_micros": F.lag(price).over(w),
        "__prev_rest": F.lag(rest).over(w),
        "next_close": F.lead("close").over(w),
        "next_date": F.lead(time).over(w),
        "__sum": F.sum(F.coalesce(price, F.lit(0))).over(run),
        "__rest": F.sum(F.coalesce(rest, F.lit(0))).over(run),
        "__count": F.count("close").over(run),
    })
    guard = F.when(
        F.col("__repeated"),
        F.raise_error(F.concat(F.lit("repeated key in panel: "), F.col(key).cast("string"),
                               F.lit(" "), F.col(time).cast("string"))),
    ).otherwise(F.lit(True)).cast("boolean")
    checked = neighbours.where(guard)

    def mean_of_last(n: int) -> Column:
        in_frame = _last_rows("__count", n, series, time)
        return mean_of_micros(_last_rows("__sum", n, series, time), _last_rows("__rest", n, series, time), in_frame)

    sums = checked.withColumns({
        **_gain_and_loss_totals(price - F.col("__prev_micros"), rest - F.col("__prev_rest"), "_", run),
        "sma_20": mean_of_last(20),
        "sma_50": mean_of_last(50),
        "daily_return": pct_change(F.col("close"), F.col("__prev_close")),
    })
    with_rsi = sums.withColumn("rsi_14", _rsi_of_last(14, "_", series, time))
    out = FEATURE_COLUMNS + (["next_date"] if with_next_date else []) + list(placed_by)
    return with_rsi.select(*out)


def add_rsi_zone(features: DataFrame, low: float = 30.0, high: float = 70.0) -> DataFrame:
    return features.withColumn("zone", rsi_zone(F.col("rsi_14"), low, high))


def sma_crossovers(features: DataFrame, fast: str = "sma_20", slow: str = "sma_50",
                   key: str = KEY, time: str = TIME) -> DataFrame:
    """Rows where the fast average crosses the slow one.

    ``s`` is the sign of ``fast - slow`` (0 when equal or missing). A row
    fires when ``s`` is non-zero and the latest earlier non-zero sign of the
    same series is the opposite one.
    """
    w = series_window(key, time)
    s = F.coalesce(F.signum(F.col(fast) - F.col(slow)), F.lit(0.0))
    prev_nonzero = F.last(F.when(F.col("__s") != 0, F.col("__s")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        features.withColumn("__s", s)
        .withColumn("__prev", prev_nonzero)
        .where((F.col("__s") != 0) & (F.col("__prev") == -F.col("__s")))
        .select(
            key, time, fast, slow,
            F.when(F.col("__s") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        )
    )
