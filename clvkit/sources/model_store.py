"""Saving and loading fitted value models with their ordered feature list.

A saved model is a ``PipelineModel`` whose first stage assembles the feature
vector; that stage records the feature names in training order, so the list
travels with the model and cannot drift from it.  Models are kept in versions,
as tables are: the newest one that was saved completely counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.functions import is_finite
from clvkit.sources.schemas import FEATURE_TO_SNAPSHOT
from clvkit.sources.sinks import newest_version, next_version
from clvkit.sources.tables import require_columns
from clvkit.workspace import hadoop_path


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` at ``path``, where it takes the place of an earlier model."""
    spark = SparkSession.active()
    folder = next_version(spark, path)
    model.save(folder)
    system, done = hadoop_path(spark, folder + "/_SUCCESS")
    system.create(done).close()
    return path


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def model_exists(spark: SparkSession, path: str) -> bool:
    return newest_version(spark, path) is not None


def load_model(path: str) -> tuple[PipelineModel, list[str]]:
    """Load the model saved at ``path`` and its ordered feature list; fail when there is none."""
    folder = newest_version(SparkSession.active(), path)
    if folder is None:
        raise FileNotFoundError(f"no value model is saved at {path}")
    model = PipelineModel.load(folder)
    return model, model_features(model)


def predict(model: PipelineModel, features: list[str], df: DataFrame, key: str, out: str = "Predicted_CLV") -> DataFrame:
    """Score ``df`` with the model: ``key`` and the unclipped prediction.

    Fails with ``ValueError`` if ``df`` lacks a model feature.  A narrow
    transform: no shuffle, one pass over the input partitions.
    """
    require_columns(df, features, "scoring input")
    return model.transform(df).select(key, model.stages[-1].getPredictionCol()).withColumnRenamed(
        model.stages[-1].getPredictionCol(), out
    )


def score_rows(model: PipelineModel, features: list[str], rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that the model can score, with ``Predicted_CLV``, and the others.

    A feature is the column of its name or that of its name in customer
    extracts.  Rows with a missing, NaN or infinite feature can't be scored.
    """
    source = {f: f if f in rows.columns else FEATURE_TO_SNAPSHOT.get(f, f) for f in features}
    require_columns(rows, source.values(), "scoring input")
    # The columns travel in a struct: "Recency" would otherwise clash with "recency", as names ignore case.
    packed = rows.select(F.struct("*").alias("_row"), *[F.col(c).cast("double").alias(f) for f, c in source.items()])
    usable = F.lit(True)
    for f in features:
        usable = usable & is_finite(F.col(f))
    scored = model.transform(packed.where(usable)).select("_row.*", F.col("prediction").alias("Predicted_CLV"))
    return scored, packed.where(~usable).select("_row.*")
