"""The registered training, scoring and explaining jobs, with small models on a few tickers."""

from __future__ import annotations

import functools
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricepanel.models import forecasters as fc
from pricepanel.operators import splits as sp
from pricepanel.plans import model_jobs as mj
from pricepanel.plans.forecast_jobs import labelled_rows

MODELS = ("linear", "boosted", "forest")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    """Tables with the index fund and a few other tickers, and small model settings."""
    folder = tempfile.mkdtemp(prefix="few-tickers-")
    bars = spark.read.parquet(os.path.join(sf001, "daily_bars.parquet"))
    names = [r[0] for r in bars.groupBy("name").count().where("count > 300").orderBy("name").limit(5).collect()] + ["IDXQ"]
    bars.where(F.col("name").isin(names)).write.parquet(os.path.join(folder, "daily_bars.parquet"))
    patch = pytest.MonkeyPatch()
    patch.setattr(fc, "fit_boosted", functools.partial(fc.fit_boosted, s=fc.BoostingSettings(max_rounds=6, max_bins=32)))
    patch.setattr(fc, "fit_forest", functools.partial(fc.fit_forest, s=fc.ForestSettings(num_trees=4, max_depth=5, max_bins=32)))
    yield folder
    patch.undo()


def saved(spark, tables, name):
    return fc.load(spark, mj.model_folder(spark, tables, name), name)


@pytest.mark.parametrize("job, name, split", [
    (mj.train_linear_chronological, "linear_chronological", "chronological"),
    (mj.chronological_forest_metrics, "forest_chronological", "chronological"),
    (mj.train_random_forest, "forest", "positional"),
    (mj.train_boosted_model, "boosted", "positional"),
])
def test_a_saved_model_reproduces_its_metrics(spark, tables, job, name, split):
    row = job(spark, tables).first().asDict()
    rows = mj.split_rows(spark, tables, split)
    again = mj.holdout_metrics(saved(spark, tables, name), rows)
    assert row["model"] == name and again["train_size"] > again["test_size"] > 0
    assert all(math.isclose(row[k], v, rel_tol=1e-9) for k, v in again.items())


def test_boosting_curve_and_importance_describe_the_kept_trees(spark, tables):
    curve = mj.boosting_curve(spark, tables).orderBy("round").collect()
    best = [r for r in curve if r["is_best"]]
    model = saved(spark, tables, "boosted")
    assert [r["round"] for r in curve] == list(range(1, len(curve) + 1)) and len(best) == 1
    assert best[0]["round"] == model.best_round == min(curve, key=lambda r: r["valid_rmse"])["round"]

    rows = mj.boosted_importance(spark, tables).collect()
    for kind in ("gain", "split"):
        ranked = sorted((r for r in rows if r["importance_type"] == kind), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and 0 < len(ranked) <= 8
        assert [r["importance"] for r in ranked] == sorted((r["importance"] for r in ranked), reverse=True)
        assert {r["feature"] for r in ranked} <= set(sp.MODEL_FEATURES)
    inner_nodes = sum((tree.numNodes - 1) // 2 for tree in model.model.stages[-1].trees)
    assert sum(r["importance"] for r in rows if r["importance_type"] == "split") == inner_nodes


def test_forest_importance_is_ranked(spark, tables):
    rows = mj.forest_importance(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 9)) and math.isclose(sum(r["importance"] for r in rows), 1.0)
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)


def test_loaded_models_predict_what_fitted_ones_do(spark, tables):
    rows = mj.model_roundtrip(spark, tables)
    n = labelled_rows(spark, tables).count()
    assert {r["model"]: r["count"] for r in rows.groupBy("model").count().collect()} == dict.fromkeys(MODELS, n)
    assert rows.where("not prediction_fitted <=> prediction_loaded or prediction_fitted is null").count() == 0
