"""Validating and settling the raw bar feed.

A feed row is one publication about the bar of (name, date): snapshots during
the session, a final after the close, corrections later. The bar in force is
the latest valid publication of its key, by ``published_at`` then ``pub_id``,
whatever order the messages arrived in. Choosing it is a grouped ``max_by``,
which is order-free and merges map-side, so a ticker that publishes hundreds
of snapshots a day is reduced before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.functions.columns import null_if_nan
from pricepanel.sources.panel import PANEL_COLUMNS, PRICE_COLUMNS

FEED_SCHEMA = T.StructType([
    T.StructField("pub_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

STATUSES = ["snapshot", "final", "correction"]
BAR_FIELDS = ["pub_id", "published_at", "status", "open", "high", "low", "close", "volume"]


def normalise(feed: DataFrame) -> DataFrame:
    """NaN prices become NULL, as in the panel."""
    return feed.withColumns({c: null_if_nan(c) for c in PRICE_COLUMNS})


def reject_reason(prefix: str = "") -> Column:
    """Why a publication is invalid, or NULL when it is valid.

    Weekend dates first, then a price that is not above 0, then a high below
    the low when both are present.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    weekend = F.dayofweek(c("date")).isin(1, 7)
    bad_price = ~(F.coalesce(c("open") > 0, F.lit(False)) & F.coalesce(c("close") > 0, F.lit(False)))
    inverted = c("high").isNotNull() & c("low").isNotNull() & (c("high") < c("low"))
    return (
        F.when(weekend, F.lit("weekend_date"))
        .when(bad_price, F.lit("non_positive_price"))
        .when(inverted, F.lit("high_below_low"))
    )


def publications(feed: DataFrame) -> DataFrame:
    """Each publication once (re-deliveries share a ``pub_id``), with its reject reason."""
    once = normalise(feed).dropDuplicates(["pub_id"])
    return once.withColumn("reason", reject_reason())


def quarantine(feed: DataFrame) -> DataFrame:
    """The rejected publications with their reasons."""
    return publications(feed).where(F.col("reason").isNotNull()).select(
        "pub_id", "name", "date", "status", "reason")


def winning_order() -> Column:
    """The order that picks the bar in force: published_at, then pub_id, as one number.

    A number lets Spark keep the best values in a hash aggregate; a struct would sort
    the whole feed first.
    """
    time = F.coalesce(F.unix_micros("published_at"), F.lit(0)).cast("decimal(18,0)")
    return time * F.lit(str(2 ** 63)).cast("decimal(19,0)") + F.coalesce("pub_id", F.lit(0))


def bars_in_force(valid: DataFrame, fields: list[str] = BAR_FIELDS) -> DataFrame:
    """One row per (name, date): the ``fields`` of the greatest valid publication.

    The status travels as a number, like all other fields, so that the best values are
    kept in a hash aggregate; text would make Spark sort the feed. A status that is not
    in ``STATUSES`` becomes NULL.
    """
    known = F.array(*[F.lit(s) for s in STATUSES])
    number = {"status": F.array_position(known, F.col("status")).cast("int")} if "status" in fields else {}
    ordered = valid.withColumns({"__order": winning_order(), **number})
    best = ordered.groupBy("name", "date").agg(*[F.max_by(f, "__order").alias(f) for f in fields])
    return best.withColumn("status", F.get(known, F.col("status") - 1)) if number else best


def valid_publications(feed: DataFrame) -> DataFrame:
    """Valid rows only. Re-deliveries are left in: the winner's choice ignores copies."""
    return normalise(feed).where(reject_reason().isNull())


VALUES = ["open", "high", "low", "close", "volume"]


def settle(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed's bars in force into the panel."""
    return merge_bars(panel, bars_in_force(valid_publications(feed), VALUES))


def merge_bars(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """The panel with the winning bars in place.

    Keys with a winner take its values as published (NULLs kept) and
    ``source = 'feed'``; other keys keep their row, and the ``source`` they have or
    else 'history'. Merging the same bars twice gives the same table.
    """
    new = winners.select("name", "date", *[F.col(c).alias(f"__f_{c}") for c in VALUES], F.lit(True).alias("__from_feed"))
    from_feed = F.coalesce(F.col("__from_feed"), F.lit(False))
    old_source = F.col("source") if "source" in panel.columns else F.lit("history")
    return panel.join(new, ["name", "date"], "full_outer").select(
        *[F.when(from_feed, F.col(f"__f_{c}")).otherwise(F.col(c)).alias(c) if c in VALUES else F.col(c)
          for c in PANEL_COLUMNS],
        F.when(from_feed, F.lit("feed")).otherwise(old_source).alias("source"),
    )


def differences(history: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per (name, date) on which stored bars and the feed's ``bars`` in force differ.

    ``issue`` is ``missing_in_feed``, ``missing_in_history`` or ``changed``; the last
    names the differing columns. NULL equals only NULL.
    """
    theirs = bars.select("name", "date", F.struct("status", *VALUES).alias("feed"))
    ours = history.select("name", "date", F.struct(*VALUES).alias("history"))
    both = ours.join(theirs, ["name", "date"], "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"history.{c}").eqNullSafe(F.col(f"feed.{c}")), F.lit(c)) for c in VALUES]))
    issue = (F.when(F.col("feed").isNull(), "missing_in_feed").when(F.col("history").isNull(), "missing_in_history")
             .when(F.size(changed) > 0, "changed"))
    return both.withColumn("issue", issue).where("issue is not null").select(
        "name", "date", "issue", F.when(F.col("issue") == "changed", F.array_join(changed, ",")).alias("changed_columns"),
        F.col("feed.status").alias("feed_status"), F.col("feed.close").alias("feed_close"),
        F.col("feed.volume").alias("feed_volume"), F.col("history.close").alias("history_close"),
        F.col("history.volume").alias("history_volume"))
