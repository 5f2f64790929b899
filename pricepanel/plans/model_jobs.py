"""Training, saving, loading and scoring jobs for the next-close forecasters.

The ``train_*`` jobs always fit, and save a model with its manifest (features,
metrics, kept round) under the shared checkpoint folder. Saves are kept by the
files of the price table, so a changed table never meets an old model. Jobs
that explain or apply models load the newest matching save and fit one only if
there is none; ``evaluate_saved_models`` and ``model_manifest`` only load.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.models import forecasters as fc
from pricepanel.models.per_ticker import WEIGHTS, fit_per_ticker, predict_per_ticker
from pricepanel.models.walk_forward import walk_forward
from pricepanel.operators import evaluation as ev
from pricepanel.functions.columns import all_present, pct_change
from pricepanel.operators import explore as ex
from pricepanel.operators import indicators as ind
from pricepanel.operators import splits as sp
from pricepanel.plans.forecast_jobs import labelled_rows, stored_rows
from pricepanel.sources.files import file_fingerprint
from pricepanel.sources.panel import load_panel, table_path
from pricepanel.sources.workspace import checkpoint_root, new_run_dir

TEST_SIZE = 0.2
VALIDATION_BUCKETS = 10

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("train_size", T.LongType()),
    T.StructField("test_size", T.LongType()),
])


def _model_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where models of this name go that were fitted on the table's present files."""
    files = file_fingerprint(spark, table_path(tables_dir, "daily_bars"))
    key = hashlib.sha1(f"{tables_dir} {files}".encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "pricepanel", "models", key, name)


def model_folder(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """The newest complete save of model ``name`` fitted on the present table, or None.

    Each training attempt saves into a fresh sub-folder and writes its
    manifest last, so a save interrupted by a lost executor is never picked.
    """
    try:
        row = (
            spark.read.schema(fc.MANIFEST_SCHEMA)
            .option("pathGlobFilter", "*.json")
            .json(os.path.join(_model_root(spark, tables_dir, name), "*", "manifest"))
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("at"))
            .orderBy(F.desc("at"), "path").first()
        )
    except AnalysisException:
        return None
    if row is None:
        return None
    # .../<attempt>/manifest/<part file>: the attempt folder is two levels up.
    return row["path"].rsplit("/", 2)[0]


def _new_model_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    return os.path.join(_model_root(spark, tables_dir, name), uuid.uuid4().hex)


def split_rows(spark: SparkSession, tables_dir: str, method: str = "positional", only: Column | None = None) -> DataFrame:
    """Model input with its split, checkpointed once so fitting and scoring reuse it.

    The checkpoint writes the rows to the shared checkpoint folder, which also
    cuts the window lineage that lost executors would otherwise replay. Rows that
    do not meet ``only`` are left out before the split.
    """
    rows = stored_rows(spark, tables_dir)
    if only is not None:
        rows = rows.where(only)
    if method == "positional":
        split = sp.positional_split(rows, TEST_SIZE)
    elif method == "chronological":
        split = sp.chronological_split(rows, TEST_SIZE)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return split.checkpoint(eager=True)


def holdout_metrics(forecaster: fc.Forecaster, rows: DataFrame, label: str = sp.LABEL) -> dict:
    """Metrics of a forecaster on the test side of split rows, with both side sizes."""
    sizes = rows.agg(F.count_if(F.col("split") == "train").alias("train"),
                     F.count_if(F.col("split") == "test").alias("test")).first()
    scored = forecaster.predict(rows.where(F.col("split") == "test")).withColumn("__g", F.lit(1))
    m = ev.regression_metrics(scored, ["__g"], label).first()
    return {
        "rmse": m["rmse"] if m else None, "mae": m["mae"] if m else None, "r2": m["r2"] if m else None,
        "train_size": int(sizes["train"]), "test_size": int(sizes["test"]),
    }


def _metrics_frame(spark: SparkSession, name: str, metrics: dict) -> DataFrame:
    row = (name, metrics["rmse"], metrics["mae"], metrics["r2"], metrics["train_size"], metrics["test_size"])
    return spark.createDataFrame([row], METRICS_SCHEMA)


def _stored_or_none(spark: SparkSession, tables_dir: str, name: str) -> fc.Forecaster | None:
    folder = model_folder(spark, tables_dir, name)
    f = fc.load(spark, folder, name) if folder else None
    return f if f is not None and f.metrics is not None else None


def _fit_and_save(spark: SparkSession, tables_dir: str, name: str, method: str, fit) -> fc.Forecaster:
    rows = split_rows(spark, tables_dir, method)
    f = fit(rows.where(F.col("split") == "train"))
    f.name = name
    f.metrics = holdout_metrics(f, rows)
    f.save(spark, _new_model_folder(spark, tables_dir, name))
    return f


def fit_linear_model(spark: SparkSession, tables_dir: str, method: str = "positional") -> fc.Forecaster:
    name = "linear" if method == "positional" else f"linear_{method}"
    return _fit_and_save(spark, tables_dir, name, method, fc.fit_linear)


def fit_forest_model(spark: SparkSession, tables_dir: str, method: str = "positional") -> fc.Forecaster:
    name = "forest" if method == "positional" else f"forest_{method}"
    return _fit_and_save(spark, tables_dir, name, method, fc.fit_forest)


CURVE_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("train_rmse", T.DoubleType()),
    T.StructField("valid_rmse", T.DoubleType()),
])


def fit_boosted_model(spark: SparkSession, tables_dir: str) -> fc.Forecaster:
    """Boosted trees with early stopping; validation rows are a fixed tenth of
    the training side (by a hash of the key), so test rows never steer it."""
    folder = _new_model_folder(spark, tables_dir, "boosted")
    rows = split_rows(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    in_valid = F.pmod(F.xxhash64("name", "date"), F.lit(VALIDATION_BUCKETS)) == 0
    result = fc.fit_boosted(train.where(~in_valid), train.where(in_valid))
    f = result.forecaster
    f.metrics = holdout_metrics(f, rows)
    spark.createDataFrame(result.curve, CURVE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(folder, "curve"))
    f.save(spark, folder)
    return f


def linear_model(spark: SparkSession, tables_dir: str) -> fc.Forecaster:
    return _stored_or_none(spark, tables_dir, "linear") or fit_linear_model(spark, tables_dir)


def forest_model(spark: SparkSession, tables_dir: str) -> fc.Forecaster:
    return _stored_or_none(spark, tables_dir, "forest") or fit_forest_model(spark, tables_dir)


def boosted_model(spark: SparkSession, tables_dir: str) -> fc.Forecaster:
    return _stored_or_none(spark, tables_dir, "boosted") or fit_boosted_model(spark, tables_dir)


# --- Registered jobs. -------------------------------------------------------

def train_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fit_linear_model(spark, tables_dir)
    return _metrics_frame(spark, "linear", f.metrics)


def train_linear_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fit_linear_model(spark, tables_dir, "chronological")
    return _metrics_frame(spark, "linear_chronological", f.metrics)


NEXT_RETURN = "next_return"


def return_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input split by date, with the coming day's percentage return as label."""
    rows = split_rows(spark, tables_dir, "chronological", only=F.col("close") != 0)
    return rows.withColumn(NEXT_RETURN, pct_change(F.col(sp.LABEL), F.col("close")))


def return_metrics(f: fc.Forecaster, rows: DataFrame) -> dict:
    """Holdout metrics of a return forecaster beside the error of forecasting no change."""
    square = F.when(F.col("split") == "test", F.col(NEXT_RETURN) * F.col(NEXT_RETURN))
    return holdout_metrics(f, rows, NEXT_RETURN) | {"baseline_rmse": rows.agg(F.sqrt(F.avg(square))).first()[0]}


def train_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the coming day's return instead of its price, scored on later dates.

    Prices hardly move in a day, so a price forecast looks good whatever it says. A
    return forecast has to beat "no change", whose error is ``baseline_rmse``.
    """
    rows = return_rows(spark, tables_dir)
    f = fc.fit_linear(rows.where(F.col("split") == "train"), "linear_return", NEXT_RETURN)
    f.metrics = return_metrics(f, rows)
    f.save(spark, _new_model_folder(spark, tables_dir, f.name))
    return spark.createDataFrame([{"model": f.name, **f.metrics}],
                                 "model string, rmse double, mae double, r2 double, baseline_rmse double, "
                                 "train_size long, test_size long")


def direction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input split by date, with label ``up``: 1 if the next close is higher, else 0."""
    rows = split_rows(spark, tables_dir, "chronological")
    return rows.withColumn("up", (F.col(sp.LABEL) > F.col("close")).cast("int"))


def direction_holdout(f: fc.Forecaster | None, rows: DataFrame) -> dict:
    """Holdout metrics of a direction forecaster beside a constant forecast, with both side sizes."""
    sizes = {r["split"]: r for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("up").alias("up")).collect()}
    train, test = sizes.get("train"), sizes.get("test")
    scored = rows.where("split = 'test'")
    scored = f.predict(scored) if f else scored.withColumn("prediction", F.lit(0.5))
    metrics = ev.direction_metrics(scored, "up", "prediction", float(train["up"]) if train else 0.0)
    return metrics | {"train_size": train["n"] if train else 0, "test_size": test["n"] if test else 0}


def train_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Will the next close be higher? Scored on later dates against a constant forecast."""
    rows = direction_rows(spark, tables_dir)
    train = rows.where("split = 'train'")
    f = None
    if train.select("up").distinct().count() == 2:  # else there is nothing to tell apart
        f = fc.fit_direction(train, "up")
    metrics = direction_holdout(f, rows)
    if f:
        f.metrics = metrics
        f.save(spark, _new_model_folder(spark, tables_dir, f.name))
    return spark.createDataFrame([{"model": "direction", **metrics}],
                                 "model string, log_loss double, accuracy double, auc double, baseline_log_loss double, "
                                 "up_share double, train_size long, test_size long")


def train_ticker_models(spark: SparkSession, tables_dir: str, min_rows: int = 50) -> DataFrame:
    """Per ticker, its own linear model against the one shared by all and "tomorrow equals today".

    Every ticker with at least ``min_rows`` training rows gets a model; all of them are
    stored as one table.
    """
    rows = split_rows(spark, tables_dir, "chronological")
    train = rows.where("split = 'train'")
    folder = os.path.join(_new_model_folder(spark, tables_dir, "per_ticker"), "weights")
    fit_per_ticker(train, min_rows).write.parquet(folder)
    own = predict_per_ticker(rows, spark.read.schema(WEIGHTS).parquet(folder), "own")
    if not train.isEmpty():
        own = fc.fit_linear(train).predict(own, "pooled")
    else:
        own = own.withColumn("pooled", F.lit(None).cast("double"))
    test = F.col("split") == "test"
    rmse = lambda forecast: F.sqrt(F.avg(F.when(test, F.pow(F.col(sp.LABEL) - F.col(forecast), 2))))
    scored = own.groupBy("name").agg(
        rmse("own").alias("own_rmse"), rmse("pooled").alias("pooled_rmse"), rmse("close").alias("persistence_rmse"),
        F.count_if(~test).alias("train_size"), F.count_if(test).alias("test_size")).where("test_size > 0")
    # Of equal errors the first in this order wins.
    lowest = F.least("persistence_rmse", "pooled_rmse", "own_rmse")
    best = F.coalesce(*[F.when(F.col(f"{f}_rmse") == lowest, F.lit(f)) for f in ("persistence", "pooled", "own")])
    return scored.select("name", "own_rmse", "pooled_rmse", "persistence_rmse", best.alias("best"), "train_size", "test_size")


HORIZONS = (1, 5, 20)
PAST_RETURNS = 10
FEATURE_SETS = {
    "prices": sp.MODEL_FEATURES[:5],
    "indicators": sp.MODEL_FEATURES,
    "sequence": [*sp.MODEL_FEATURES, *[f"return_{i}" for i in range(PAST_RETURNS)]],
}


def horizon_rows(features: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Feature rows with the last ten daily returns, and per horizon the return and day ahead.

    Labels are taken before any row is dropped. Rows need a close and all features.
    """
    series = Window.partitionBy("name").orderBy("date")
    past = {f"return_{i}": F.lag("daily_return", i).over(series) for i in range(PAST_RETURNS)}
    ahead = {f"ahead_{h}": pct_change(F.lead("close", h).over(series), F.col("close")) for h in horizons}
    days = {f"day_{h}": F.lead("date", h).over(series) for h in horizons}
    rows = features.withColumns(past | ahead | days).withColumn("volume", F.col("volume").cast("double"))
    return rows.where(all_present(FEATURE_SETS["sequence"]) & (F.col("close") != 0))


def horizon_feature_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do indicators or past returns help to forecast returns, one day ahead and further?

    Each feature set is fitted on the same rows of a horizon and scored on later dates,
    beside the error of forecasting no change.
    """
    checkpoint_root(spark)
    rows = horizon_rows(ind.add_features(load_panel(spark, tables_dir))).checkpoint()
    found = []
    for h in HORIZONS:
        label = f"ahead_{h}"
        split = sp.chronological_split(rows.where(F.col(label).isNotNull()), TEST_SIZE, next_time=f"day_{h}").checkpoint()
        train, test = split.where("split = 'train'"), split.where("split = 'test'")
        baseline = test.agg(F.sqrt(F.avg(F.col(label) * F.col(label)))).first()[0]
        sizes = train.count(), test.count()
        for name, features in FEATURE_SETS.items():
            rmse = None
            if all(sizes):
                scored = fc.fit_linear(train, name, label, features).predict(test)
                rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2)))).first()[0]
            found.append((h, name, rmse, baseline, *sizes))
    return spark.createDataFrame(found, "horizon int, feature_set string, rmse double, baseline_rmse double, "
                                        "train_size long, test_size long")


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the linear forecaster, refitted each month, ever beats "tomorrow equals today"."""
    return walk_forward(stored_rows(spark, tables_dir))


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fit_forest_model(spark, tables_dir)
    return _metrics_frame(spark, "forest", f.metrics)


def chronological_forest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest trained on the earlier dates and scored on the later ones."""
    f = fit_forest_model(spark, tables_dir, "chronological")
    return _metrics_frame(spark, "forest_chronological", f.metrics)


def train_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fit_boosted_model(spark, tables_dir)
    return _metrics_frame(spark, "boosted", f.metrics).withColumn(
        "best_round", F.lit(f.best_round).cast("int"))


def boosting_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = boosted_model(spark, tables_dir)
    curve = spark.read.schema(CURVE_SCHEMA).parquet(
        os.path.join(model_folder(spark, tables_dir, "boosted"), "curve"))
    return curve.withColumn("is_best", F.col("round") == F.lit(f.best_round))


def _ranked(rows: list[tuple[str, float]], by_magnitude: bool) -> list[tuple[str, float]]:
    """Largest first (by magnitude or by value), ties in the fixed feature order."""
    order = {f: i for i, f in enumerate(sp.MODEL_FEATURES)}
    return sorted(rows, key=lambda r: (-abs(r[1]) if by_magnitude else -r[1], order.get(r[0], len(order))))


def linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    coefs = fc.linear_coefficients(linear_model(spark, tables_dir))
    ranked = _ranked(coefs, by_magnitude=True)
    data = [(f, c, abs(c), i + 1) for i, (f, c) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, coefficient double, abs_coefficient double, rank int")


def linear_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    coefs = linear_coefficients(spark, tables_dir)
    total = Window.partitionBy()
    return coefs.select(
        "feature",
        F.when(F.sum("abs_coefficient").over(total) > 0,
               F.col("abs_coefficient") / F.sum("abs_coefficient").over(total)).alias("share"),
    )


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    imps = fc.tree_importances(forest_model(spark, tables_dir))
    ranked = _ranked(imps, by_magnitude=False)
    data = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, importance double, rank int")


def boosted_importance(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Top features of the kept boosted ensemble by total gain and by split count."""
    f = boosted_model(spark, tables_dir)
    stats = fc.boosted_split_stats(spark, model_folder(spark, tables_dir, "boosted"))
    names = spark.createDataFrame(list(enumerate(f.features)), "feature_index int, feature string")
    per_feature = stats.join(F.broadcast(names), "feature_index")
    long = per_feature.select(
        "feature_index", "feature",
        F.explode(F.array(
            F.struct(F.lit("gain").alias("importance_type"), F.col("gain").alias("importance")),
            F.struct(F.lit("split").alias("importance_type"), F.col("split").alias("importance")),
        )).alias("i"),
    ).select("i.importance_type", "feature", "i.importance", "feature_index")
    w = Window.partitionBy("importance_type").orderBy(F.desc("importance"), "feature_index")
    return (
        long.where(F.col("importance") > 0)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("importance_type", "feature", "importance", "rank")
    )


def _all_models(spark: SparkSession, tables_dir: str) -> list[fc.Forecaster]:
    return [linear_model(spark, tables_dir), boosted_model(spark, tables_dir), forest_model(spark, tables_dir)]


SAVED_MODELS = ("linear", "boosted", "forest")


def saved_models(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The folders of the models that have a save for the present table."""
    folders = {name: model_folder(spark, tables_dir, name) for name in SAVED_MODELS}
    return {name: folder for name, folder in folders.items() if folder}


def model_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved model's ordered feature list, or the default list when none is stored."""
    rows = []
    for name, folder in saved_models(spark, tables_dir).items():
        stored = fc.read_manifest(spark, folder)["features"]
        feats = stored or list(sp.MODEL_FEATURES)
        rows += [(name, i + 1, feat, stored is None) for i, feat in enumerate(feats)]
    return spark.createDataFrame(rows, "model string, position int, feature string, from_default boolean")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each model, write it to storage, load it back, and score model input with both."""
    rows = labelled_rows(spark, tables_dir).drop("next_date").checkpoint()
    out = None
    for fit in (fit_linear_model, fit_boosted_model, fit_forest_model):
        f = fit(spark, tables_dir)
        folder = new_run_dir(spark, f"roundtrip_{f.name}")
        f.save(spark, folder)
        loaded = fc.load(spark, folder, f.name)
        both = loaded.predict(f.predict(rows, "prediction_fitted"), "prediction_loaded")
        part = both.select("name", "date", F.lit(f.name).alias("model"), "prediction_fitted",
                           "prediction_loaded")
        out = part if out is None else out.unionByName(part)
    return out


def score_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's prediction for every labelled row, training rows included."""
    models = _all_models(spark, tables_dir)
    scored = forecast_series(labelled_rows(spark, tables_dir), models)
    each = F.array(*[F.struct(F.lit(f.name).alias("model"), F.col(f"{f.name}_prediction").alias("prediction"))
                     for f in models])
    return scored.select("name", "date", "next_close", F.inline(each)).select(
        "name", "date", "model", "next_close", "prediction")


def evaluate_saved(spark: SparkSession, folders: dict[str, str], split: Callable[[], DataFrame]) -> DataFrame:
    """Stored metrics of each saved model, or a rescore of the positional holdout.

    ``split`` gives the split model input and is only called to rescore. A model with
    no complete save gives no row; a manifest without a feature list means the default
    eight features.
    """
    out = []
    for name, folder in folders.items():
        f = fc.load(spark, folder, name)
        if f is None:
            continue
        if f.metrics is not None:
            out.append((name, f.metrics, True))
        else:
            out.append((name, holdout_metrics(f, split()), False))
    data = [(n, m["rmse"], m["mae"], m["r2"], m["train_size"], m["test_size"], s) for n, m, s in out]
    schema = T.StructType(METRICS_SCHEMA.fields + [T.StructField("from_store", T.BooleanType())])
    return spark.createDataFrame(data, schema)


def evaluate_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the models saved for the present table; a missing model gives no row."""
    return evaluate_saved(spark, saved_models(spark, tables_dir), lambda: split_rows(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and boosted side by side; the higher R-squared wins, ties go to linear."""
    a = linear_model(spark, tables_dir).metrics
    b = boosted_model(spark, tables_dir).metrics
    r2a = a["r2"] if a["r2"] is not None else float("-inf")
    r2b = b["r2"] if b["r2"] is not None else float("-inf")
    linear_wins = r2a >= r2b
    margin = (r2a - r2b) * 100 if linear_wins else (r2b - r2a) * 100
    if a["r2"] is None or b["r2"] is None:
        margin = None
    data = [
        ("linear", a["rmse"], a["mae"], a["r2"], linear_wins, margin if linear_wins else None),
        ("boosted", b["rmse"], b["mae"], b["r2"], not linear_wins, None if linear_wins else margin),
    ]
    return spark.createDataFrame(
        data, "model string, rmse double, mae double, r2 double, is_winner boolean, margin double")


def forecast_series(features: DataFrame, forecasters: list[fc.Forecaster]) -> DataFrame:
    """Scorable feature rows with one ``<model>_prediction`` column per forecaster.

    Rows need their eight features, not a label, so each ticker's last day is
    scored too. The forecasters are applied one after another as plain
    transforms: a map over the rows, no shuffle.
    """
    out = features.where(all_present(sp.MODEL_FEATURES))
    for f in forecasters:
        out = f.predict(out, f"{f.name}_prediction")
    return out


def ticker_forecast(spark: SparkSession, tables_dir: str, ticker: str = "IDXQ",
                    start=None, end=None) -> DataFrame:
    """One ticker's series with indicators, label and every saved model's forecast.

    Indicators come from the ticker's full history; the ticker filter reaches
    the scan, and the optional date range is applied after the windows.
    """
    models = _all_models(spark, tables_dir)
    feats = ind.add_features(load_panel(spark, tables_dir)).where(F.col("name") == F.lit(ticker))
    series = ex.date_range(forecast_series(feats, models), start, end)
    return series.select("name", "date", "close", "sma_20", "sma_50", "rsi_14", "daily_return", "next_close",
                         *[f"{f.name}_prediction" for f in models])
