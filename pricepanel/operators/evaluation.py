"""Scoring, errors and their summaries.

Metrics are pooled over all rows of a group (not averaged per ticker) and
computed in one grouped aggregate, so only one row per group leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import pct_change

MODEL_FEATURES = ["open", "high", "low", "close", "volume", "sma_20", "sma_50", "rsi_14"]

# Intercept and coefficients of the fixed linear model used by the dashboard
# examples, in feature order: open, high, low, close, volume, sma_20, sma_50, rsi_14.
FIXED_INTERCEPT = 0.1
FIXED_COEFFICIENTS = [-0.05, 0.05, 0.05, 0.93, 1e-9, 0.015, 0.005, 0.002]


def linear_prediction(intercept: float = FIXED_INTERCEPT,
                      coefficients: Sequence[float] = FIXED_COEFFICIENTS,
                      features: Sequence[str] = MODEL_FEATURES) -> Column:
    """``b0 + sum(c_i * x_i)`` as a plain column expression, added left to right."""
    if len(coefficients) != len(features):
        raise ValueError("one coefficient per feature is needed")
    expr = F.lit(float(intercept))
    for c, f in zip(coefficients, features):
        expr = expr + F.lit(float(c)) * F.col(f).cast("double")
    return expr


def regression_metrics(scored: DataFrame, group: Sequence[str], actual: str = "next_close",
                       predicted: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE and R-squared per group, plus the row count ``n``.

    R-squared is ``1 - SSE / SST`` about the group's mean; a constant label
    gives 1 for a perfect fit and 0 otherwise. SST comes from the population
    variance, which Spark merges across partitions in a numerically stable way.
    """
    e = F.col(actual) - F.col(predicted)
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("__sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("__sst"),
    )
    r2 = (
        F.when(F.col("__sst") > 0, 1.0 - F.col("__sse") / F.col("__sst"))
        .when(F.col("__sse") == 0, F.lit(1.0))
        .when(F.col("n") > 0, F.lit(0.0))
    )
    return agg.select(*group, "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"), "n")


def direction_metrics(scored: DataFrame, actual: str, predicted: str, base: float) -> dict:
    """How well chances (``predicted``) tell rows with ``actual`` 1 from rows with 0.

    ``log_loss``, ``accuracy`` at 0.5, ``auc`` (ties count half) and ``up_share``, the
    share of rows with 1, beside the ``baseline_log_loss`` of always forecasting
    ``base``. Without rows of both kinds only the share is given.
    """
    up, p = F.col(actual) == 1, F.col(predicted)
    loss = lambda chance: F.avg(F.when(up, -F.ln(chance)).otherwise(-F.ln(1 - chance)))
    row = scored.agg(loss(p).alias("log_loss"), F.avg(((p > 0.5) == up).cast("int")).alias("accuracy"),
                     loss(F.lit(base)).alias("baseline_log_loss"), F.avg(up.cast("int")).alias("up_share")).first().asDict()
    if row["up_share"] in (None, 0.0, 1.0) or base in (0.0, 1.0):
        return {"log_loss": None, "accuracy": None, "auc": None, "baseline_log_loss": None, "up_share": row["up_share"]}
    # Without bins the curve has a point for every distinct chance, so its area is exact.
    area = BinaryClassificationEvaluator(rawPredictionCol=predicted, labelCol=actual, numBins=0)
    return row | {"auc": area.evaluate(scored.select(F.col(actual).cast("double").alias(actual), predicted))}


def residuals(rows: DataFrame, actual: str = "next_close", predicted: str = "prediction") -> DataFrame:
    return rows.withColumn("residual", F.col(actual) - F.col(predicted))


def histogram(values: DataFrame, group: Sequence[str], value: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram per group from the group's smallest to largest value.

    Bins are closed below and open above except the last, which also holds the
    maximum; when all values are equal they sit in bin 1. There should be few
    groups, such as one per model, as their bounds are joined back.
    """
    g = list(group)
    bounds = values.groupBy(*g).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    return _binned(values.join(F.broadcast(bounds), g), g, value, bins)


def histograms_by_model(rows: DataFrame, group: Sequence[str], errors: dict[str, Column], bins: int = 50) -> DataFrame:
    """``histogram`` per group and model for very many groups; ``errors`` has a column per model.

    The bounds come from a window over each group, before a row is repeated for every
    model. Rows that are already placed by a column of ``group`` stay where they are.
    """
    g = list(group)
    whole = Window.partitionBy(*g)
    rows = rows.select(*g, *[error.alias(f"__{m}") for m, error in errors.items()])
    rows = rows.withColumns({f"__{m}_{end}": of(f"__{m}").over(whole)
                             for m in errors for end, of in (("lo", F.min), ("hi", F.max))})
    each = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"__{m}").alias("__value"), F.col(f"__{m}_lo").alias("__lo"),
                              F.col(f"__{m}_hi").alias("__hi")) for m in errors])
    return _binned(rows.select(*g, F.inline(each)), [*g, "model"], "__value", bins)


def _binned(placed: DataFrame, g: list[str], value: str, bins: int) -> DataFrame:
    """Rows per group and bin, given each row's group bounds ``__lo`` and ``__hi``."""
    w = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col(value) - F.col("__lo")) / w).cast("int") + 1
    binned = placed.select(
        *g, "__lo", w.alias("__w"),
        F.when(w > 0, F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1)).alias("bin"),
    )
    counted = binned.groupBy(*g, "bin", "__lo", "__w").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *g, "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
        "count",
    )


def prediction_bounds(scored: DataFrame, group: Sequence[str], actual: str = "next_close",
                      predicted: str = "prediction") -> DataFrame:
    """Joint range of actual and predicted values per group."""
    return scored.groupBy(*group).agg(
        F.least(F.min(actual), F.min(predicted)).alias("lower"),
        F.greatest(F.max(actual), F.max(predicted)).alias("upper"),
    )


def seeded_sample(rows: DataFrame, group: Sequence[str], key: Sequence[str], n: int,
                  seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per group, without replacement.

    The rows with the smallest MD5 hashes of the seed and the row key are taken, so
    the sample does not depend on partitioning or input order. ``rows`` should be
    stored, as they are read twice: first they are counted by the length of their
    hash as a number, which gives a limit below which there are at least ``n`` rows
    and hardly more than twice as many. Only those are ranked.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in key]))
    rows = rows.withColumn("__hash", h).withColumn("__bits", F.length(F.conv(F.substring("__hash", 1, 15), 16, 2)))
    shorter = Window.partitionBy(*group).orderBy("__bits").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, "__bits").agg(F.count(F.lit(1)).alias("__n"))
    needed = sizes.withColumn("__shorter", F.coalesce(F.sum("__n").over(shorter), F.lit(0))).where(F.col("__shorter") < n)
    limits = needed.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__bits").alias("__limit")).groupBy(
        *[f"__{g}" for g in group]).agg(F.max("__limit").alias("__limit"))
    same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in group]
    # One small row per group, sent to every task: a join by group would move all rows of a group into one task.
    few = rows.join(F.broadcast(limits), same).where(F.col("__bits") <= F.col("__limit"))
    w = Window.partitionBy(*group).orderBy("__hash", *key)
    ranked = few.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    return ranked.drop("__rank", "__hash", "__bits", "__limit", *[f"__{g}" for g in group])


def predicted_change(prediction: Column, close: Column) -> Column:
    """``(prediction / close - 1) * 100``; NULL when close is 0."""
    return pct_change(prediction, close)
