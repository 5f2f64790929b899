"""Least squares refitted month by month on all that was known before.

The sums behind the normal equations (every product of two features, or of a feature
and the label) can be added up. They are taken once per calendar month, in one grouped
aggregate over the panel. The fit for a month needs only the sums of the months before
it, so each further fit costs one small addition, however long the history is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.evaluation import regression_metrics
from pricepanel.operators.splits import LABEL, MODEL_FEATURES


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def _scales(rows: DataFrame, columns: Sequence[str]) -> list[tuple[float, float]]:
    """A centre and a scale per column, which keep the sums of products well conditioned."""
    found = rows.agg(*[f(c) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    return [(found[2 * i] or 0.0, found[2 * i + 1] or 1.0) for i in range(len(columns))]


def _monthly_sums(rows: DataFrame, columns: Sequence[str], scales: list[tuple[float, float]],
                  known: str) -> list[tuple[date, int, np.ndarray]]:
    """Per month in which labels became ``known``: row count and the matrix of summed products."""
    values = [(F.col(c) - F.lit(centre)) / F.lit(scale) for c, (centre, scale) in zip(columns, scales)]
    scaled = rows.where(F.col(known).isNotNull()).select(
        _month(known).alias("month"), *[x.alias(f"x{i}") for i, x in enumerate([F.lit(1.0), *values])])
    upper = np.triu_indices(len(columns) + 1)
    sums = scaled.groupBy("month").agg(F.count(F.lit(1)), *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in zip(*upper)])
    found = []
    for month, n, *products in sums.orderBy("month").collect():  # one row per month of the calendar
        matrix = np.zeros((len(columns) + 1,) * 2)
        matrix[upper] = products
        found.append((month, n, matrix + np.triu(matrix, 1).T))
    return found


def _fits(sums: list[tuple[date, int, np.ndarray]], scales: list[tuple[float, float]],
          months: list[date]) -> Iterator[tuple[date, int, list[float] | None]]:
    """For each month the number of rows known before it and the intercept and coefficients they give."""
    centre, scale = (np.array(x) for x in zip(*scales))
    size, total, waiting = 0, 0.0, list(sums)
    for month in months:
        while waiting and waiting[0][0] < month:
            _, n, matrix = waiting.pop(0)
            size, total = size + n, total + matrix
        if not size:
            yield month, 0, None
            continue
        solved, *_ = np.linalg.lstsq(total[:-1, :-1], total[:-1, -1], rcond=1e-15)
        slopes = solved[1:] * scale[-1] / scale[:-1]
        yield month, size, [float(centre[-1] + solved[0] * scale[-1] - slopes @ centre[:-1]), *map(float, slopes)]


def walk_forward(rows: DataFrame, first_test: int = 12, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL,
                 time: str = "date", known: str = "next_date", naive: str = "close") -> DataFrame:
    """``month, rmse, mae, r2, persistence_rmse, train_size, test_size`` per tested month.

    ``rows`` (stored) hold features and label; ``known`` is the day on which the label
    became known. A month is tested on its own rows with a fit on all rows known before
    it began, starting ``first_test`` months after that of the earliest row. ``naive`` is
    the column that the persistence forecast repeats. A month without earlier labels has
    no fit and NULL errors; months without rows do not appear.
    """
    per_month = rows.groupBy(_month(time).alias("month")).agg(F.count(F.lit(1))).orderBy("month").collect()
    if not per_month:
        start = date.max
    else:
        ahead = per_month[0][0].month - 1 + first_test
        start = date(per_month[0][0].year + ahead // 12, ahead % 12 + 1, 1)
    months = [m for m, _ in per_month if m >= start]
    columns = [*features, label]
    # Scales come from the first labels, so that later rows leave earlier fits as they are.
    scales = _scales(rows.where(F.col(known) < F.lit(start)), columns)
    fits = [(m, n, w) for m, n, w in _fits(_monthly_sums(rows, columns, scales, known), scales, months)]
    fitted = rows.sparkSession.createDataFrame(fits, "month date, train_size long, weights array<double>")

    terms = [F.col("weights")[i + 1] * F.col(c) for i, c in enumerate(features)]
    tested = rows.where(F.col(time) >= F.lit(start)).withColumn("month", _month(time)).join(F.broadcast(fitted), "month")
    both = F.array(F.struct(F.lit(True).alias("fitted"), sum(terms, F.col("weights")[0]).alias("prediction")),
                   F.struct(F.lit(False).alias("fitted"), F.col(naive).alias("prediction")))
    scored = tested.select("month", "train_size", label, F.inline(both))
    errors = regression_metrics(scored, ["month", "train_size", "fitted"], label)
    of_fit = lambda c: F.max(F.when(F.col("fitted"), F.col(c)))
    return errors.groupBy("month", "train_size").agg(
        of_fit("rmse").alias("rmse"), F.when(of_fit("rmse").isNotNull(), of_fit("mae")).alias("mae"),
        F.when(of_fit("rmse").isNotNull(), of_fit("r2")).alias("r2"),
        F.max(F.when(~F.col("fitted"), F.col("rmse"))).alias("persistence_rmse"), of_fit("n").alias("test_size"),
    ).select("month", "rmse", "mae", "r2", "persistence_rmse", "train_size", "test_size")
