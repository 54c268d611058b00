"""Regression models of customer value with ``pyspark.ml``.

Three model kinds are compared: least squares on standardized features, a
regression forest and squared-error gradient-boosted trees.  Fits are MLlib
jobs over a staged modelling frame; independent fits (models, folds) run in a
small thread pool so their Spark jobs overlap, as ``CrossValidator`` does with
``parallelism``.  Only coefficients, importances and metrics reach the driver.

Boosting note: MLlib fits each tree to twice the residual (the gradient of the
squared error), so a learning rate ``r`` is passed as ``stepSize = r / 2`` to
shrink each step by ``r`` of the residual.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"
MODEL_ORDER = (LINEAR, FOREST, BOOSTED)


@dataclass(frozen=True)
class ForestParams:
    trees: int = 100
    max_depth: int = 10
    seed: int = 42
    max_bins: int = 256


@dataclass(frozen=True)
class BoostParams:
    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 256


def regression_forest(params: ForestParams = ForestParams()) -> RandomForestRegressor:
    """An unfitted forest that tries every feature at every split.

    Each row's place in every tree is kept between passes: walking down a
    hundred deep trees again costs more than storing it.
    """
    return RandomForestRegressor(
        numTrees=params.trees, maxDepth=params.max_depth, featureSubsetStrategy="all",
        seed=params.seed, maxBins=params.max_bins, cacheNodeIds=True,
    )


def estimator(kind: str, features: Sequence[str], forest: ForestParams = ForestParams(),
              boost: BoostParams = BoostParams()) -> Pipeline:
    """An unfitted pipeline: assemble ``features`` and fit the model on ``label``.

    The linear model scales the features itself, so a saved one scores raw features.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    if kind == LINEAR:
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        model = LinearRegression(featuresCol="scaled", solver="normal", regParam=0.0, standardization=False)
        return Pipeline(stages=[assembler, scaler, model])
    elif kind == FOREST:
        model = regression_forest(forest)
    elif kind == BOOSTED:
        model = GBTRegressor(
            maxIter=boost.trees, maxDepth=boost.max_depth, stepSize=boost.learning_rate / 2.0,
            seed=boost.seed, lossType="squared", maxBins=boost.max_bins,
        )
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=[assembler, model])


def fit(kind: str, train: DataFrame, features: Sequence[str], forest: ForestParams = ForestParams(),
        boost: BoostParams = BoostParams()) -> PipelineModel:
    """The model of ``kind`` fitted on ``train``; it scores rows with the same raw features."""
    return estimator(kind, features, forest, boost).fit(train)


def training_parts(rows: int, cores: int, small: int = 100_000, large: int = 1_000_000) -> int:
    """Into how many parts to deal ``rows`` for training.

    Few rows stay in few parts, which keeps the many small training jobs short.
    Otherwise every core gets the same number of parts: each pass over the rows
    waits for the slowest core, so one part too many can double its time.
    """
    parts = 1 + rows // small
    if parts == 1 or 2 * parts <= cores:
        return parts
    return cores * (1 + rows // (cores * large))


def by_key(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt out by key and sorted within parts sized for training.

    Trees are bagged and binned in row order, so a fixed order makes a refit
    give the same model.
    """
    parts = training_parts(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, key).sortWithinPartitions(key)


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction", keys: Sequence[str] = ()) -> DataFrame:
    """Rows, RMSE, MAE and R2 = 1 - MSE / population variance of the label."""
    e = F.col(prediction) - F.col(label)
    agg = pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("MAE"),
        F.var_pop(F.col(label)).alias("_vy"),
    )
    return agg.select(
        *keys,
        F.col("Rows").cast("bigint"),
        F.sqrt("_mse").alias("RMSE"),
        "MAE",
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_vy") != 0, F.col("_vy")))).alias("R2"),
    )


def r2_by_trees(model: PipelineModel, rows: DataFrame) -> list[float | None]:
    """R2 on ``rows`` of a boosted model cut off after its first tree, its second, and so on."""
    spread = rows.agg(F.var_pop("label")).first()[0]
    errors = model.stages[-1].evaluateEachIteration(model.stages[0].transform(rows), "squared") if spread else []
    return [1 - e / spread for e in errors] or [None] * model.stages[-1].getNumTrees


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int = 4) -> list:
    """Run independent fitting tasks concurrently; results in task order."""
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importances of a tree model, normalised to sum to 1."""
    raw = model.stages[-1].featureImportances.toArray()
    total = float(sum(raw))
    return [(f, (float(v) / total) if total > 0 else 0.0) for f, v in zip(features, raw)]
