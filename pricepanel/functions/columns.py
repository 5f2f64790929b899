"""Column expressions shared by the operators.

Everything here is a plain ``Column -> Column`` function built from
``pyspark.sql.functions``, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is split into whole millionths and what is left of it in units of 1e-18.
# Both add up exactly in 64-bit integers, so sums and means do not depend on the
# order in which rows are added, and a window sum can be taken as the difference of
# two running totals. Most prices have at most six decimals and leave nothing.
PRICE_SCALE = 1_000_000
REST_SCALE = 10 ** 18
REST_PER_MICRO = float(REST_SCALE // PRICE_SCALE)


def col_(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL, so it is skipped by aggregates and fails comparisons."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either side is NULL or the divisor is 0."""
    return F.when(den != 0, num / den)


def pct_change(new: Column, old: Column) -> Column:
    """``(new / old - 1) * 100``; NULL for a missing side or a zero base."""
    return (safe_divide(new, old) - 1.0) * 100.0


def micros(c: str | Column) -> Column:
    """A price's whole millionths, rounded; ``price_rest`` has the remainder."""
    return F.rint(col_(c) * F.lit(float(PRICE_SCALE))).cast("long")


def price_rest(c: str | Column) -> Column:
    """What a price holds beyond its whole millionths, in units of 1e-18; may be negative."""
    return F.rint((col_(c) - micros(c) / F.lit(float(PRICE_SCALE))) * F.lit(float(REST_SCALE))).cast("long")


def in_micros(total: Column, rest: Column) -> Column:
    """A sum in millionths as a double, from the sums of both parts."""
    return total.cast("double") + rest / F.lit(REST_PER_MICRO)


def mean_of_micros(total: Column, rest: Column, count: Column) -> Column:
    """Mean price from the sums of both parts and a count; NULL when count is 0."""
    return F.when(count > 0, (in_micros(total, rest) / float(PRICE_SCALE)) / count.cast("double"))


def half_even(c: str | Column, places: int) -> Column:
    """A value rounded to ``places`` decimals; exact ties go to the even digit.

    Ties are judged on the number as it is written, not on its binary value: 2.0005
    gives 2.000 and 2.0015 gives 2.002, although neither is exact in binary.
    """
    return F.bround(col_(c), places)


def scaled(c: str | Column, scale: float) -> Column:
    """A value as a whole number of ``1 / scale`` units."""
    return F.rint(col_(c) * F.lit(float(scale))).cast("long")


def scaled_mean(units: Column, scale: float) -> Column:
    """Aggregate: mean of whole units, converted back once; NULL without values.

    The sum is an exact integer, so the mean does not depend on the order in
    which partial sums are merged.
    """
    n = F.count(units)
    return F.when(n > 0, (F.sum(units).cast("double") / float(scale)) / n.cast("double"))


def scaled_std(units: Column, scale: float, ddof: int = 0) -> Column:
    """Aggregate: standard deviation of whole units (``ddof`` 0 population, 1 sample).

    ``n * sum(x^2) - sum(x)^2`` is formed exactly in 38-digit integers and
    converted to a double once, so the result is exact up to that conversion
    and the square root, and independent of merge order.
    """
    big = "decimal(38,0)"
    n = F.count(units)
    s1 = F.sum(units).cast(big)
    s2 = F.sum(units.cast(big) * units.cast(big))
    spread = n.cast(big) * s2 - s1 * s1
    denom = (n * (n - F.lit(ddof))).cast("double")
    return F.when(n > ddof, F.sqrt((integer_to_double(spread) / denom) / float(scale) / float(scale)))


SPLIT = 2 ** 40


def integer_to_double(big: Column) -> Column:
    """A non-negative integer of up to about 2^93 as a double, by a fixed rule.

    High and low parts are both exact doubles, and one addition rounds them,
    so every engine that follows the same rule gets the same bits.
    """
    high = F.floor(big / F.lit(SPLIT)).cast("long")
    low = (big - high.cast("decimal(38,0)") * F.lit(SPLIT)).cast("long")
    return high.cast("double") * float(SPLIT) + low.cast("double")


def rsi_from_sums(gain_sum: Column, loss_sum: Column) -> Column:
    """RSI from the gain and loss totals of one frame.

    Both means share the frame's row count, so ``G / L`` equals the ratio of
    the totals. The two zero-loss cases are spelled out because Spark raises
    on a division by zero: 100 when only gains occurred, 50 when nothing moved.
    """
    g = gain_sum.cast("double")
    l_ = loss_sum.cast("double")
    return (
        F.when(l_ > 0, 100.0 - 100.0 / (1.0 + g / l_))
        .when(g > 0, F.lit(100.0))
        .otherwise(F.lit(50.0))
    )


def rsi_zone(rsi: Column, low: float = 30.0, high: float = 70.0) -> Column:
    """'overbought' above ``high``, 'oversold' below ``low``, else 'neutral'."""
    return (
        F.when(rsi > high, F.lit("overbought"))
        .when(rsi < low, F.lit("oversold"))
        .when(rsi.isNotNull(), F.lit("neutral"))
    )


def all_present(cols: list[str]) -> Column:
    """True when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def upper_full(c: Column) -> Column:
    """Upper-case with full Unicode rules ('ß' becomes 'SS'); nothing trimmed."""
    return F.upper(c)
