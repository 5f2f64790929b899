"""What was known at a given moment.

``latest_known`` answers for many questions at once which event of their key was the
latest by some order among those that had arrived when the question was asked. Events
and questions are merged in time order, so neither is compared with all of the other.
A key may hold most of the rows: its time line is cut into slots that are worked on
apart, and only the best event of each slot is carried on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(asked: DataFrame, events: DataFrame, keys: list[str], best: str, slot: str = "hour") -> DataFrame:
    """``asked`` with ``best``: the greatest value of the key's events up to the moment ``at``.

    Both tables have ``keys`` and the time ``at``; ``events`` also has ``best``, a struct
    whose fields are compared in order. An event that arrives exactly at ``at`` is known.
    Questions whose key has no event yet get NULL.
    """
    line = [*keys, "__slot"]
    known = events.select(*keys, "at", best, F.lit(None).cast(asked.schema).alias("__asked"))
    wanted = asked.select(*keys, "at", F.lit(None).cast(events.schema[best].dataType).alias(best),
                          F.struct(*asked.columns).alias("__asked"))
    merged = known.unionByName(wanted).withColumn("__slot", F.date_trunc(slot, "at"))
    slots = merged.groupBy(*line).agg(F.max(best).alias("__best"))
    earlier = Window.partitionBy(*keys).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*line, F.max("__best").over(earlier).alias("__carried"))
    so_far = Window.partitionBy(*line).orderBy("at", F.col("__asked").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("__here", F.max(best).over(so_far)).where(F.col("__asked").isNotNull()).join(carried, line)
    return found.select("__asked.*", F.greatest("__here", "__carried").alias(best))
