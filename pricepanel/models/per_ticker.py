"""One small linear forecaster per ticker, all fitted in one job.

A ticker's series is bounded by the calendar, so it fits a task with room to spare, and
there are as many independent fits as tickers. The weights are one row per ticker in a
Parquet table; scoring joins them back and stays in the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.splits import LABEL, MODEL_FEATURES

WEIGHTS = "name string, intercept double, weights array<double>"


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and weights; columns are centred and scaled first to keep all digits."""
    centre, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1.0
    weights = np.linalg.lstsq((x - centre) / scale, y - y.mean(), rcond=None)[0] / scale
    return float(y.mean() - weights @ centre), weights


def fit_per_ticker(train: DataFrame, min_rows: int = 50) -> DataFrame:
    """``name, intercept, weights`` for every ticker with at least ``min_rows`` training rows."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < min_rows:
            return pd.DataFrame(columns=["name", "intercept", "weights"])
        rows = rows.sort_values("date")  # so that a rerun adds up in the same order
        intercept, weights = least_squares(rows[MODEL_FEATURES].to_numpy(float), rows[LABEL].to_numpy(float))
        return pd.DataFrame({"name": rows["name"].iloc[:1], "intercept": [intercept], "weights": [weights]})

    return train.select("name", "date", *MODEL_FEATURES, LABEL).groupBy("name").applyInPandas(fit, WEIGHTS)


def predict_per_ticker(rows: DataFrame, models: DataFrame, out: str = "prediction") -> DataFrame:
    """``rows`` with each ticker's own forecast, NULL where it has no model."""
    terms = [F.col("weights")[i] * F.col(c) for i, c in enumerate(MODEL_FEATURES)]
    return (rows.join(models, "name", "left").withColumn(out, sum(terms, F.col("intercept")))
            .drop("intercept", "weights"))
