"""Forecast jobs that need no fitted model: the persistence baseline, a linear
model given by its coefficients, and the error views built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.columns import all_present
from pricepanel.operators import evaluation as ev
from pricepanel.operators import indicators as ind
from pricepanel.operators import splits as sp
from pricepanel.plans.indicator_jobs import FEATURES_SQL, MODEL_FEATURES_PRESENT_SQL, latest_scorable
from pricepanel.sources.panel import load_panel
from pricepanel.sources.workspace import checkpoint_root

METRIC_COLUMNS = ["mse", "rmse", "mae", "r2"]


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input with the label's date kept for the date-based split."""
    feats = ind.add_features(load_panel(spark, tables_dir), with_next_date=True)
    return sp.model_input(feats, keep=("next_date",))


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_rows(spark, tables_dir).drop("next_date")


def stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled model input checkpointed to the shared checkpoint folder.

    A split reads its input twice (per-ticker or per-date counts, then the
    rows), so the feature windows are computed once and read back instead of
    being recomputed; the checkpoint keeps the ``name`` partitioning, so the
    split's own window needs no new shuffle.
    """
    checkpoint_root(spark)
    return labelled_rows(spark, tables_dir).checkpoint(eager=True)


def positional_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    return sp.positional_split(stored_rows(spark, tables_dir), test_size).select("name", "date", "split")


def chronological_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    rows = stored_rows(spark, tables_dir)
    return sp.chronological_split(rows, test_size).select("name", "date", "split")


def _persistence(rows: DataFrame) -> DataFrame:
    return rows.withColumn("prediction", F.col("close"))


def _metric_row(scored_split: DataFrame, label_col: str, label: str,
                with_train: bool = True) -> DataFrame:
    """One metrics row for the test side, with both side sizes."""
    test = scored_split.where(F.col("split") == "test")
    metrics = ev.regression_metrics(test.withColumn("__g", F.lit(label)), ["__g"])
    sizes = scored_split.agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
    ).withColumn("__g", F.lit(label))
    # Both sides are single-row aggregates; a left join keeps NULL metrics
    # when there are no test rows.
    joined = sizes.join(metrics, "__g", "left").withColumnRenamed("__g", label_col)
    cols = [label_col, *METRIC_COLUMNS] + (["train_size"] if with_train else []) + ["test_size"]
    return joined.select(*cols)


def persistence_metrics(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """The 'tomorrow equals today' baseline on the positional holdout."""
    rows = _persistence(sp.positional_split(stored_rows(spark, tables_dir), test_size))
    return _metric_row(rows, "model", "persistence")


def persistence_by_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """The persistence baseline under the positional and the date-based split."""
    rows = stored_rows(spark, tables_dir)
    positional = _metric_row(_persistence(sp.positional_split(rows, test_size)),
                             "split_method", "positional")
    chronological = _metric_row(_persistence(sp.chronological_split(rows, test_size)),
                                "split_method", "chronological")
    return positional.unionByName(chronological)


def _scorable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows whose eight features are present; the label may be missing."""
    return ind.add_features(load_panel(spark, tables_dir)).where(all_present(ev.MODEL_FEATURES))


def score_fixed_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch scoring with the fixed linear model, one prediction per scorable row."""
    return _scorable(spark, tables_dir).select("name", "date", ev.linear_prediction().alias("prediction"))


def fixed_linear_metrics(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    rows = sp.positional_split(stored_rows(spark, tables_dir), test_size)
    scored = rows.withColumn("prediction", ev.linear_prediction())
    return _metric_row(scored, "model", "linear_fixed", with_train=False)


def predicted_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _scorable(spark, tables_dir).withColumn("prediction", ev.linear_prediction())
    return scored.select("name", "date", "close", "prediction",
                         ev.predicted_change(F.col("prediction"), F.col("close")).alias("predicted_change"))


def _two_models(rows: DataFrame) -> DataFrame:
    """Each model_input row once per model: persistence and the fixed linear model."""
    return rows.select(
        "name", "date", "next_close",
        F.explode(F.array(
            F.struct(F.lit("persistence").alias("model"), F.col("close").alias("prediction")),
            F.struct(F.lit("linear_fixed").alias("model"), ev.linear_prediction().alias("prediction")),
        )).alias("m"),
    ).select("name", "date", "m.model", "next_close", "m.prediction")


def forecast_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _two_models(model_input(spark, tables_dir))
    return ev.residuals(scored).select("name", "date", "model", "next_close", "prediction", "residual")


def residual_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    res = ev.residuals(_two_models(stored_rows(spark, tables_dir)))  # read for the bounds and for the bins
    return ev.histogram(res, ["model"], "residual", bins)


def prediction_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.prediction_bounds(_two_models(model_input(spark, tables_dir)), ["model"])


def prediction_sample(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    scored = _two_models(stored_rows(spark, tables_dir))
    picked = ev.seeded_sample(scored, ["model"], ["name", "date"], n, seed)
    return picked.select("model", "name", "date", F.col("next_close").alias("actual"),
                         F.col("prediction").alias("predicted"))


def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline for every ticker: last scorable day and its forecast."""
    return forecast_headline(ind.add_features(load_panel(spark, tables_dir)))


def forecast_headline(feats: DataFrame) -> DataFrame:
    """Per ticker of a feature table, the last scorable day's key figures and forecast."""
    latest = latest_scorable(feats, ["date", "daily_return", *ev.MODEL_FEATURES])
    scored = latest.withColumn("prediction", ev.linear_prediction())
    return scored.select("name", "date", "close", "daily_return", "rsi_14", "prediction",
                         ev.predicted_change(F.col("prediction"), F.col("close")).alias("predicted_change"))


# --- The same results in SQL over views named like the tables. -------------

LINEAR_PREDICTION_SQL = (
    "CAST('0.1' AS DOUBLE) + CAST('-0.05' AS DOUBLE) * open + CAST('0.05' AS DOUBLE) * high"
    " + CAST('0.05' AS DOUBLE) * low + CAST('0.93' AS DOUBLE) * close"
    " + CAST('1e-9' AS DOUBLE) * CAST(volume AS DOUBLE) + CAST('0.015' AS DOUBLE) * sma_20"
    " + CAST('0.005' AS DOUBLE) * sma_50 + CAST('0.002' AS DOUBLE) * rsi_14"
)

MODEL_INPUT_CTE = FEATURES_SQL + f""",
mi AS (
  SELECT name, date, open, high, low, close, CAST(volume AS DOUBLE) AS volume,
         sma_20, sma_50, rsi_14, next_close, next_date
  FROM features WHERE {MODEL_FEATURES_PRESENT_SQL} AND next_close IS NOT NULL
),
pos_split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY name, date)
                      <= floor(CAST(count(*) OVER () AS DOUBLE) * (CAST(1 AS DOUBLE) - CAST('0.2' AS DOUBLE)))
                 THEN 'train' ELSE 'test' END AS split
  FROM mi
),
per_date AS (SELECT date, count(*) AS n FROM mi GROUP BY date),
cut AS (
  SELECT min(date) AS c FROM (
    SELECT date, sum(n) OVER (ORDER BY date) AS cum,
           floor(CAST(sum(n) OVER () AS DOUBLE) * (CAST(1 AS DOUBLE) - CAST('0.2' AS DOUBLE))) AS k
    FROM per_date) WHERE cum > k
),
chron_split AS (
  SELECT mi.*, CASE WHEN cut.c IS NULL THEN 'train'
                    WHEN mi.date >= cut.c THEN 'test'
                    WHEN mi.next_date < cut.c THEN 'train' END AS split
  FROM mi, cut
)"""

MODEL_INPUT_SQL = MODEL_INPUT_CTE + """
SELECT name, date, open, high, low, close, volume, sma_20, sma_50, rsi_14, next_close FROM mi"""

POSITIONAL_SPLIT_SQL = MODEL_INPUT_CTE + "\nSELECT name, date, split FROM pos_split"

CHRONOLOGICAL_SPLIT_SQL = MODEL_INPUT_CTE + "\nSELECT name, date, split FROM chron_split WHERE split IS NOT NULL"


def _metrics_sql(source: str, label_col: str, label: str, pred: str, with_train: bool = True) -> str:
    train = "count(*) FILTER (WHERE split = 'train') AS train_size, " if with_train else ""
    return f"""
SELECT '{label}' AS {label_col},
  avg((next_close - {pred}) * (next_close - {pred})) FILTER (WHERE split = 'test') AS mse,
  sqrt(avg((next_close - {pred}) * (next_close - {pred})) FILTER (WHERE split = 'test')) AS rmse,
  avg(abs(next_close - {pred})) FILTER (WHERE split = 'test') AS mae,
  CASE WHEN var_pop(next_close) FILTER (WHERE split = 'test') > 0
       THEN 1.0 - sum((next_close - {pred}) * (next_close - {pred})) FILTER (WHERE split = 'test')
                  / (var_pop(next_close) FILTER (WHERE split = 'test') * count(*) FILTER (WHERE split = 'test'))
       WHEN sum((next_close - {pred}) * (next_close - {pred})) FILTER (WHERE split = 'test') = 0 THEN 1.0
       WHEN count(*) FILTER (WHERE split = 'test') > 0 THEN 0.0 END AS r2,
  {train}count(*) FILTER (WHERE split = 'test') AS test_size
FROM {source} WHERE split IS NOT NULL"""


PERSISTENCE_METRICS_SQL = MODEL_INPUT_CTE + _metrics_sql("pos_split", "model", "persistence", "close")

PERSISTENCE_BY_SPLIT_SQL = (
    MODEL_INPUT_CTE
    + _metrics_sql("pos_split", "split_method", "positional", "close")
    + "\nUNION ALL"
    + _metrics_sql("chron_split", "split_method", "chronological", "close")
)

FIXED_LINEAR_METRICS_SQL = MODEL_INPUT_CTE + _metrics_sql(
    "pos_split", "model", "linear_fixed", f"({LINEAR_PREDICTION_SQL})", with_train=False)

SCORE_FIXED_LINEAR_SQL = FEATURES_SQL + f"""
SELECT name, date, {LINEAR_PREDICTION_SQL} AS prediction FROM features WHERE {MODEL_FEATURES_PRESENT_SQL}"""

PREDICTED_CHANGE_SQL = FEATURES_SQL + f""",
s AS (SELECT name, date, close, {LINEAR_PREDICTION_SQL} AS prediction FROM features
      WHERE {MODEL_FEATURES_PRESENT_SQL})
SELECT name, date, close, prediction,
  CASE WHEN close <> 0 THEN (prediction / close - 1.0) * 100.0 END AS predicted_change FROM s"""

TWO_MODELS_CTE = MODEL_INPUT_CTE + f""",
scored AS (
  SELECT name, date, 'persistence' AS model, next_close, close AS prediction FROM mi
  UNION ALL
  SELECT name, date, 'linear_fixed' AS model, next_close, {LINEAR_PREDICTION_SQL} AS prediction FROM mi
)"""

FORECAST_RESIDUALS_SQL = TWO_MODELS_CTE + """
SELECT name, date, model, next_close, prediction, next_close - prediction AS residual FROM scored"""

RESIDUAL_HISTOGRAM_SQL = TWO_MODELS_CTE + """,
r AS (SELECT model, next_close - prediction AS residual FROM scored),
b AS (SELECT model, min(residual) AS lo, (max(residual) - min(residual)) / 50.0 AS w FROM r GROUP BY model),
binned AS (
  SELECT r.model, b.lo, b.w,
    CASE WHEN b.w > 0 THEN least(CAST(floor((r.residual - b.lo) / b.w) AS INTEGER) + 1, 50) ELSE 1 END AS bin
  FROM r JOIN b USING (model)
)
SELECT model, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS count
FROM binned GROUP BY model, bin, lo, w"""

PREDICTION_BOUNDS_SQL = TWO_MODELS_CTE + """
SELECT model, least(min(next_close), min(prediction)) AS lower,
       greatest(max(next_close), max(prediction)) AS upper
FROM scored GROUP BY model"""

PREDICTION_SAMPLE_SQL = TWO_MODELS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model
    ORDER BY md5(concat_ws(':', '42', name, CAST(date AS VARCHAR))), name, date) AS rk
  FROM scored
)
SELECT model, name, date, next_close AS actual, prediction AS predicted FROM ranked WHERE rk <= 5000"""

LATEST_FORECAST_SQL = FEATURES_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY date DESC) AS rk
  FROM features WHERE {MODEL_FEATURES_PRESENT_SQL}
),
s AS (SELECT name, date, close, daily_return, rsi_14, {LINEAR_PREDICTION_SQL} AS prediction
      FROM ranked WHERE rk = 1)
SELECT name, date, close, daily_return, rsi_14, prediction,
  CASE WHEN close <> 0 THEN (prediction / close - 1.0) * 100.0 END AS predicted_change FROM s"""
