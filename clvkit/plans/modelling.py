"""Modelling jobs: split, fit and compare value models, save, validate and score.

The modelling table is the labelled customer table built from invoice lines,
with the five fixed modelling features and ``CLV`` as the label.  Fitted models
and comparison tables are stored as stage outputs (see ``artifacts``) so that
reports over the same fits do not refit them.
"""

from __future__ import annotations

import statistics

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.operators import models as M
from clvkit.operators import selection
from clvkit.operators.boosting import r2_by_fold
from clvkit.operators.features import candidate_features
from clvkit.operators.outliers import flag_outliers
from clvkit.operators.quantiles import exact_quantiles
from clvkit.operators.rowindex import with_row_index
from clvkit.operators.sampling import assign_folds, holdout_split as split_rows
from clvkit.plans import artifacts, common
from clvkit.sources.model_store import load_model, score_rows
from clvkit.sources.schemas import FS5, FS7, FS10
from clvkit.sources.sinks import write_and_read, write_table
from clvkit.sources.tables import require_columns
from clvkit.workspace import stage

FEATURES = list(FS5)
COMPARE_FOREST = M.ForestParams(trees=100)
COMPARE_BOOST = M.BoostParams(trees=100, max_depth=6, learning_rate=0.1)
VALUE_MODEL = M.BoostParams(trees=200, max_depth=6, learning_rate=0.1)
FOLDS = 5


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers, stored so that the invoice lines are read once for all modelling jobs."""
    return artifacts.table(spark, data_dir, "labelled_customers", lambda: common.labelled(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """``CustomerID``, the five features, ``label`` (CLV) and ``Split``."""

    def build() -> DataFrame:
        lab = labelled_customers(spark, data_dir)
        split = split_rows(spark, lab, "CustomerID")
        rows = lab.select(
            "CustomerID", *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col("CLV").alias("label")
        ).join(split, "CustomerID")
        return M.by_key(stage(rows, spark, "model-rows"), "CustomerID")

    return artifacts.table(spark, data_dir, "model_frame", build)


def _part(frame: DataFrame, split: str) -> DataFrame:
    return frame.where(F.col("Split") == split)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test membership of every modelling customer."""
    return model_frame(spark, data_dir).select("CustomerID", "Split")


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of CLV on the standardized five features."""
    scaled = selection.standardize(model_frame(spark, data_dir), FEATURES, keep=["label"])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled)
    lr = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(vectors)
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "Term string, Coefficient double")


def _test_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select("CustomerID", F.col("label").alias("Actual"), F.col("prediction").alias("Predicted"))


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree forest fitted on the training part; test-part predictions."""
    frame = model_frame(spark, data_dir)
    model = artifacts.model(
        spark, artifacts.artifact_path(spark, data_dir, "models/forest-100"),
        lambda: M.fit(M.FOREST, _part(frame, "train"), FEATURES, COMPARE_FOREST),
    )
    return _test_predictions(model, _part(frame, "test"))


def value_model_path(spark: SparkSession, data_dir: str) -> str:
    return artifacts.artifact_path(spark, data_dir, "models/value_model")


def _value_model(spark: SparkSession, data_dir: str, refit: bool = False):
    frame = model_frame(spark, data_dir)
    return artifacts.model(
        spark, value_model_path(spark, data_dir),
        lambda: M.fit(M.BOOSTED, _part(frame, "train"), FEATURES, boost=VALUE_MODEL),
        refit,
    )


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree boosted model fitted on the training part; test-part predictions."""
    model = _value_model(spark, data_dir)
    return _test_predictions(model, _part(model_frame(spark, data_dir), "test"))


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted value model, replacing any saved one; train and test fit."""
    frame = model_frame(spark, data_dir)
    model = _value_model(spark, data_dir, refit=True)
    scored = model.transform(frame)
    m = M.regression_metrics(scored, keys=["Split"]).collect()
    by = {r["Split"]: r for r in m}
    train, test = by.get("train"), by.get("test")
    row = (
        int(train["Rows"]) if train else 0,
        int(test["Rows"]) if test else 0,
        train["R2"] if train else None,
        test["R2"] if test else None,
        test["RMSE"] if test else None,
    )
    return spark.createDataFrame([row], "TrainRows bigint, TestRows bigint, TrainR2 double, TestR2 double, TestRMSE double")


def validate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved value model and measure it on every labelled customer."""
    _value_model(spark, data_dir)
    model, features = load_model(value_model_path(spark, data_dir))
    lab = labelled_customers(spark, data_dir)
    require_columns(lab, features, "labelled customers")
    return M.regression_metrics(model.transform(lab), label="CLV").select("Rows", "RMSE", "MAE", "R2")


def saved_model(spark: SparkSession, data_dir: str, path: str | None = None) -> tuple[PipelineModel, list[str]]:
    """The model saved at ``path`` and its features; an error when there is none.

    Without a path it is the value model of ``data_dir``, trained first if that
    was not done yet.
    """
    if path is None:
        _value_model(spark, data_dir)
        path = value_model_path(spark, data_dir)
    return load_model(path)


def batch_score_snapshots(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          out: str | None = None) -> DataFrame:
    """Score every customer's latest extract with a saved value model.

    ``model_path`` names the model (see ``saved_model``) and ``out`` the folder
    for the predictions.  Extract columns are mapped to the model's feature
    names; rows with a missing, NaN or infinite feature are written to
    ``<out>_unscored`` instead.
    """
    model, features = saved_model(spark, data_dir, model_path)
    scores, unscored = score_extracts(model, features, common.latest_snapshots(spark, data_dir))
    out = out or common.out_path(spark, data_dir, "snapshot_predictions")
    write_table(unscored, f"{out}_unscored")
    return write_and_read(spark, scores, out)


def score_extracts(model: PipelineModel, features: list[str], extracts: DataFrame,
                   key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """``(predictions, unscored rows)`` for customer extracts.

    Without a customer id column the rows are numbered 0..n-1 first.
    """
    if key not in extracts.columns:
        extracts = with_row_index(extracts.sparkSession, extracts, key)
    scored, unscored = score_rows(model, features, extracts)
    return scored.select(F.col(key).alias("CustomerID"), "Predicted_CLV"), unscored


# ---- model comparison -------------------------------------------------------


def _fit_kind(kind: str, train: DataFrame):
    return M.fit(kind, train, FEATURES, COMPARE_FOREST, COMPARE_BOOST)


def _folds(spark: SparkSession, train: DataFrame) -> DataFrame:
    folds = train.join(assign_folds(spark, train, "CustomerID", FOLDS), "CustomerID")
    return stage(M.by_key(folds, "CustomerID"), spark, "cv-folds")


def _boosted_r2(folds: DataFrame, rates: dict[float, int], boost: M.BoostParams) -> dict[tuple[float, int], list[float | None]]:
    """R2 on each left-out fold by number of trees, for each learning rate and its most trees."""
    return r2_by_fold(folds, FEATURES, FOLDS, rates, boost.max_depth, boost.seed)


def _cv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        frame = model_frame(spark, data_dir)
        train = _part(frame, "train")
        folds = _folds(spark, train)

        def task(kind: str, fold: int):
            def run():
                model = _fit_kind(kind, folds.where(F.col("Fold") != fold))
                r = M.regression_metrics(model.transform(folds.where(F.col("Fold") == fold))).first()
                return (kind, fold, int(r["Rows"]), r["R2"])
            return run

        def boosted():
            return _boosted_r2(folds, {COMPARE_BOOST.learning_rate: COMPARE_BOOST.trees}, COMPARE_BOOST)

        tasks = [task(k, f) for k in (M.LINEAR, M.FOREST) for f in range(1, FOLDS + 1)]
        r2, *rows = M.run_parallel([boosted, *tasks], workers=6)
        sizes = {fold: size for _, fold, size, _ in rows}
        rows += [(M.BOOSTED, fold, sizes[fold], by_trees[-1]) for (_, fold), by_trees in r2.items()]
        return spark.createDataFrame(rows, "Model string, Fold int, FoldRows bigint, R2 double")

    return artifacts.table(spark, data_dir, "cross_validation", build)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold R2 of each model on the training part."""
    return _cv_table(spark, data_dir).orderBy("Model", "Fold")


def _compare_model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    return artifacts.artifact_path(spark, data_dir, "models/compare-" + kind.lower().replace(" ", "_"))


def _compared_models(spark: SparkSession, data_dir: str) -> dict[str, PipelineModel]:
    """The three compared models by kind, fitted on the training part unless saved."""
    train = _part(model_frame(spark, data_dir), "train")

    def task(kind: str):
        path = _compare_model_path(spark, data_dir, kind)
        return lambda: artifacts.model(spark, path, lambda: _fit_kind(kind, train))

    return dict(zip(M.MODEL_ORDER, M.run_parallel([task(k) for k in M.MODEL_ORDER], workers=3)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE, MAE, R2 and cross-validated R2 of the three models."""

    def build() -> DataFrame:
        test = _part(model_frame(spark, data_dir), "test")
        fitted, folds = M.run_parallel([
            lambda: _compared_models(spark, data_dir), lambda: _cv_table(spark, data_dir).collect(),
        ])
        cv = {}
        for r in folds:
            cv.setdefault(r["Model"], []).append(r["R2"])
        rows = []
        for kind in M.MODEL_ORDER:
            r = M.regression_metrics(fitted[kind].transform(test)).first()
            scores = [x for x in cv.get(kind, []) if x is not None]
            rows.append((
                kind, r["RMSE"], r["MAE"], r["R2"],
                statistics.fmean(scores) if scores else None,
                statistics.pstdev(scores) if scores else None,
            ))
        return spark.createDataFrame(rows, "Model string, RMSE double, MAE double, R2 double, CVMean double, CVStd double")

    table = artifacts.table(spark, data_dir, "model_comparison", build)
    return write_and_read(spark, table, common.out_path(spark, data_dir, "model_performance_comparison"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compared model with the greatest holdout R2 (first listed on ties)."""
    cmp = compare_models(spark, data_dir)
    order = F.array_position(F.array(*[F.lit(m) for m in M.MODEL_ORDER]), F.col("Model"))
    return cmp.orderBy(F.col("R2").desc_nulls_last(), order).limit(1).select("Model", "R2")


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the compared forest and boosted model, ranked per model."""
    fitted = _compared_models(spark, data_dir)
    rows = []
    for kind in (M.FOREST, M.BOOSTED):
        imp = M.importances(fitted[kind], FEATURES)
        ranked = sorted(range(len(imp)), key=lambda i: (-imp[i][1], i))
        for rank, i in enumerate(ranked, start=1):
            rows.append((kind, imp[i][0], imp[i][1], rank))
    return spark.createDataFrame(rows, "Model string, Feature string, Importance double, Rank int")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part predictions of every compared model beside the actual value."""
    test = _part(model_frame(spark, data_dir), "test")
    fitted = _compared_models(spark, data_dir)
    parts = [
        fitted[kind].transform(test).select(F.lit(kind).alias("Model"), "CustomerID",
                                     F.col("label").alias("Actual"), F.col("prediction").alias("Predicted"))
        for kind in M.MODEL_ORDER
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rng = test.agg(F.min("label").alias("RangeMin"), F.max("label").alias("RangeMax"))
    return allp.crossJoin(F.broadcast(rng))


# ---- tuning and prediction intervals -------------------------------------------

#: Trees and learning rate of each candidate, in order of preference on ties.
CANDIDATES = ((100, 0.3), (100, 0.1), (200, 0.1))
INTERVAL_SHARE = 0.9


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    return artifacts.artifact_path(spark, data_dir, "models/tuned")


def tune_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the boosted model's candidate settings, refit the best and save it.

    A boosted model's first trees are those of a shorter one, so candidates with
    the same learning rate share their fits.  The models of all folds and rates
    grow in the same passes over the rows.
    """
    frame = model_frame(spark, data_dir)
    most = {rate: max(trees for trees, r in CANDIDATES if r == rate) for _, rate in CANDIDATES}

    def build() -> DataFrame:
        folds = _folds(spark, _part(frame, "train"))

        r2 = _boosted_r2(folds, most, M.BoostParams(max_depth=6))
        rows = []
        for setting, (trees, rate) in enumerate(CANDIDATES, 1):
            own = [x for fold in range(1, FOLDS + 1) if (x := r2[rate, fold][trees - 1]) is not None]
            rows.append((setting, trees, rate, statistics.fmean(own) if own else None, statistics.pstdev(own) if own else None))
        best = max(rows, key=lambda r: (float("-inf") if r[3] is None else r[3], -r[0]))
        return spark.createDataFrame(
            [(*r, r is best) for r in rows], "Setting int, Trees int, LearningRate double, CVMean double, CVStd double, Chosen boolean"
        )

    table = artifacts.table(spark, data_dir, "tuning", build)
    trees, rate = CANDIDATES[table.where("Chosen").first()["Setting"] - 1]
    boost = M.BoostParams(trees=trees, max_depth=6, learning_rate=rate)
    artifacts.model(
        spark, tuned_model_path(spark, data_dir), lambda: M.fit(M.BOOSTED, _part(frame, "train"), FEATURES, boost=boost)
    )
    return table


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's predicted value with a 90% prediction interval.

    A second model leaves out one fold of the training part.  Its errors there,
    relative to the size of the prediction, are those of unseen customers; their
    90% quantile sets the width of all intervals.  Test customers play no part.
    """
    frame = model_frame(spark, data_dir)
    folds = _folds(spark, _part(frame, "train"))
    rest_path = artifacts.artifact_path(spark, data_dir, "models/interval-errors")
    rest, value = M.run_parallel([
        lambda: artifacts.model(
            spark, rest_path, lambda: M.fit(M.BOOSTED, folds.where("Fold != 1"), FEATURES, boost=VALUE_MODEL)
        ),
        lambda: _value_model(spark, data_dir),
    ])
    unseen = stage(rest.transform(folds.where("Fold = 1")).select("label", "prediction"), spark, "interval-errors")
    typical = exact_quantiles(folds.select(F.abs("label").alias("size")), [], "size", [0.5], ["_typical"])
    scale = F.abs("prediction") + F.col("_typical") + F.lit(1.0)
    errors = unseen.crossJoin(F.broadcast(typical)).select((F.abs(F.col("label") - F.col("prediction")) / scale).alias("error"))
    width = exact_quantiles(errors, [], "error", [INTERVAL_SHARE], ["_width"]).crossJoin(typical)
    margin = F.col("_width") * scale
    return value.transform(frame).crossJoin(F.broadcast(width)).select(
        "CustomerID", "Split", F.col("label").alias("Actual"), F.col("prediction").alias("Predicted"),
        (F.col("prediction") - margin).alias("Lower"), (F.col("prediction") + margin).alias("Upper"),
    )


# ---- feature selection stage ---------------------------------------------------


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage job: label customers, score the seven candidates, pick five two ways.

    Writes the labelled customer table, the F-score table and the elimination
    rank table; returns one row per candidate with both selections.
    """
    root = common.out_path(spark, data_dir, "feature_selection")
    lab = write_and_read(spark, common.labelled(spark, data_dir), f"{root}/labelled_customers")
    scores = selection.rank_scores(selection.f_scores(lab, FS7, "CLV"), 5)
    scores = write_and_read(
        spark, scores.select("Feature", "Score", "Position", F.col("Selected").alias("KBest")),
        f"{root}/feature_importance_scores",
    )
    rfe = artifacts.table(
        spark, data_dir, "rfe_fs7",
        lambda: selection.recursive_elimination(spark, lab, FS7, "CLV", 5),
    )
    rfe = write_and_read(spark, rfe.select("Feature", "Ranking", F.col("Selected").alias("RFE")), f"{root}/rfe_rankings")
    return scores.join(rfe, "Feature").orderBy("Position").select("Feature", "Score", "KBest", "Ranking", "RFE")


def prepare_model_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Drop candidate features that only repeat others, pick the ``k`` strongest, write the modelling table."""
    rows = stage(candidate_features(common.labelled(spark, data_dir)), spark, "candidates")
    known = selection.explained_by_earlier(rows, FS10)
    scores = selection.f_scores(rows, FS10, "CLV")
    ranked = selection.rank_scores(scores.join(known.where("not Redundant"), "Feature", "left_semi"), k)
    report = stage(
        known.join(scores.select("Feature", "Score"), "Feature").join(ranked.select("Feature", "Selected"), "Feature", "left")
        .select("Position", "Feature", "Explained", "Redundant", "Score", F.coalesce("Selected", F.lit(False)).alias("Selected")),
        spark, "feature-report",
    )
    chosen = [r["Feature"] for r in report.where("Selected").orderBy("Position").collect()]
    write_table(rows.select("CustomerID", *chosen, "CLV"), common.out_path(spark, data_dir, "model_features"))
    return report.orderBy("Position").drop("Position")


def set_aside_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual every customer is; write the outliers for review and the others for training."""
    rows = stage(flag_outliers(spark, common.labelled(spark, data_dir), "CustomerID", FS7), spark, "outliers")
    write_table(rows.where("Outlier"), common.out_path(spark, data_dir, "outliers/review"))
    write_table(rows.where("not Outlier").drop("Score", "Outlier"), common.out_path(spark, data_dir, "outliers/training"))
    return rows.select("CustomerID", "Score", "Outlier")
