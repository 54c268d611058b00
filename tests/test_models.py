"""Model fitting, saving, reloading and scoring on small planted data."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from clvkit.operators import models as M
from clvkit.operators.boosting import r2_by_fold
from clvkit.operators.selection import recursive_elimination
from clvkit.plans.modelling import score_extracts
from clvkit.sources.model_store import load_model, predict, save_model


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        x1, x2, x3 = rng.uniform(0, 10), rng.uniform(0, 5), rng.uniform(-1, 1)
        rows.append((str(i), x1, x2, x3, 3 * x1 - 2 * x2 + 5))
    return spark.createDataFrame(rows, "CustomerID string, x1 double, x2 double, x3 double, label double")


def test_linear_model_recovers_coefficients(planted):
    model = M.fit(M.LINEAR, planted, ["x1", "x2", "x3"])
    pdf = planted.toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2, pdf.x3])
    beta, *_ = np.linalg.lstsq(X, pdf.label.to_numpy(), rcond=None)
    preds = model.transform(planted).orderBy(F.col("CustomerID").cast("int")).select("prediction").toPandas().prediction
    assert np.allclose(preds.to_numpy(), X @ beta, atol=1e-6)


def test_saved_model_predicts_identically(spark, planted):
    model = M.fit(M.BOOSTED, planted, ["x1", "x2", "x3"], boost=M.BoostParams(trees=5, max_depth=3))
    path = tempfile.mkdtemp(prefix="clvkit-model-") + "/value_model"
    save_model(model, path)
    loaded, features = load_model(path)
    assert features == ["x1", "x2", "x3"]
    before = predict(model, features, planted, "CustomerID").collect()
    after = predict(loaded, features, planted, "CustomerID").collect()
    assert sorted(before) == sorted(after)
    with pytest.raises(ValueError):
        predict(loaded, features, planted.drop("x2"), "CustomerID")
    mse = M.regression_metrics(model.transform(planted)).first()
    assert mse.R2 > 0


def test_tree_models_beat_the_mean(planted):
    for kind in (M.FOREST, M.BOOSTED):
        model = M.fit(kind, planted, ["x1", "x2", "x3"], M.ForestParams(trees=10),
                             M.BoostParams(trees=10, max_depth=3))
        assert M.regression_metrics(model.transform(planted)).first().R2 > 0.5
        imp = M.importances(model, ["x1", "x2", "x3"])
        assert sum(v for _, v in imp) == pytest.approx(1.0)


def test_scoring_without_ids_numbers_rows(spark, planted):
    model = M.fit(M.BOOSTED, planted, ["x1", "x2", "x3"], boost=M.BoostParams(trees=3, max_depth=2))
    extracts = planted.drop("CustomerID", "label")
    scored, unscored = score_extracts(model, ["x1", "x2", "x3"], extracts)
    ids = sorted(r.CustomerID for r in scored.collect())
    assert ids == list(range(300)) and unscored.count() == 0


def test_first_trees_are_those_of_a_shorter_model(planted):
    fits = [M.fit(M.BOOSTED, planted, ["x1", "x2", "x3"], boost=M.BoostParams(trees=n, max_depth=2)) for n in (3, 5)]
    short = M.regression_metrics(fits[0].transform(planted)).first().R2
    assert M.r2_by_trees(fits[1], planted)[2] == pytest.approx(short)
    assert M.r2_by_trees(fits[0], planted.withColumn("label", F.lit(1.0))) == [None] * 3


def test_folds_grown_together_score_like_single_fits(planted, monkeypatch):
    monkeypatch.setattr("clvkit.operators.boosting.CHECKPOINT_EVERY", 2)
    features = ["x1", "x2", "x3"]
    rows = planted.withColumn("Fold", F.col("CustomerID").cast("int") % 3 + 1).repartition(4, "CustomerID")
    found = r2_by_fold(rows, features, 3, {0.1: 5, 0.3: 3}, max_depth=3)
    assert sorted(found) == [(rate, fold) for rate in (0.1, 0.3) for fold in (1, 2, 3)]
    for (rate, fold), r2 in found.items():
        boost = M.BoostParams(trees=len(r2), max_depth=3, learning_rate=rate)
        alone = M.fit(M.BOOSTED, rows.where(F.col("Fold") != fold), features, boost=boost)
        assert r2 == pytest.approx(M.r2_by_trees(alone, rows.where(F.col("Fold") == fold)))


def test_all_folds_share_their_passes(spark, planted):
    def jobs(folds):
        name = f"boosting of {folds} folds"
        spark.sparkContext.setJobGroup(name, name)
        r2_by_fold(planted.withColumn("Fold", F.col("CustomerID").cast("int") % folds + 1), ["x1", "x2"], folds, {0.1: 2}, max_depth=2)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(2) == jobs(5) > 0


def test_kept_tree_places_leave_the_forest_as_it_is(planted):
    rows = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(planted)
    forest = M.regression_forest(M.ForestParams(trees=5, max_depth=6))
    assert forest.getCacheNodeIds()
    walked = forest.copy({forest.cacheNodeIds: False})
    assert forest.fit(rows).toDebugString.split("\n")[1:] == walked.fit(rows).toDebugString.split("\n")[1:]


def test_elimination_drops_noise_first_in_any_row_order(spark, planted):
    rankings = []
    for rows in (planted, planted.orderBy(F.rand(5)).repartition(7)):
        found = recursive_elimination(spark, rows, ["x3", "x1", "x2"], "label", 1, num_trees=10, max_depth=5)
        rankings.append({r["Feature"]: r["Ranking"] for r in found.collect()})
    assert rankings == [{"x1": 1, "x2": 2, "x3": 3}] * 2


def test_large_training_rows_are_dealt_evenly_to_the_cores():
    assert [M.training_parts(n, 12) for n in (0, 99_999, 250_000)] == [1, 1, 3]
    for rows in (850_000, 1_700_000, 5_100_000, 40_000_000):
        parts = M.training_parts(rows, 12)
        assert parts % 12 == 0 and rows / parts <= 1_000_000
