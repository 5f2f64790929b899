"""Stock splits that the price history was never restated for.

On the day of a split the price falls to a half, a third or a quarter overnight, and
averages, returns and labels take that for a loss. Dividing the earlier prices by the
number of new shares per old one removes the jump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.sources.panel import PRICE_COLUMNS

# Shares per old share, and the range of overnight price ratios that counts as that split.
SPLIT_RATIOS = {2: (1.8, 2.2), 3: (2.7, 3.3), 4: (3.6, 4.4)}


def _traded(price: str) -> Column:
    return F.when(F.col(price) > 0, F.col(price))


def adjust_for_splits(panel: DataFrame, key: str = "name", time: str = "date") -> DataFrame:
    """``panel`` with prices and volumes restated for all later splits, and that ``factor``.

    A split shows between a row's first price (its open, else its close) and the last
    price (close, else open) of the nearest earlier row that has one. Prices that are
    missing or not above 0 don't count. A ticker's newest row never changes, and an
    adjusted panel has no splits left. One shuffle and one sort serve both windows.
    """
    series = Window.partitionBy(key).orderBy(time)
    before = F.last(F.coalesce(_traded("close"), _traded("open")), ignorenulls=True).over(
        series.rowsBetween(Window.unboundedPreceding, -1))
    ratio = before / F.coalesce(_traded("open"), _traded("close"))
    later = series.rowsBetween(1, Window.unboundedFollowing)
    # The product of the later splits, from how often each of them occurs.
    times = {n: F.coalesce(F.sum(F.when((F.col("__ratio") > low) & (F.col("__ratio") < high), 1)).over(later), F.lit(0))
             for n, (low, high) in SPLIT_RATIOS.items()}
    factor = F.lit(1.0)
    for n, count in times.items():
        factor = factor * F.pow(F.lit(float(n)), count)
    adjusted = panel.withColumn("__ratio", ratio).withColumn("factor", factor.cast("long")).drop("__ratio")
    return adjusted.withColumns({c: F.col(c) / F.col("factor") for c in PRICE_COLUMNS} | {
        "volume": F.col("volume") * F.col("factor")})
