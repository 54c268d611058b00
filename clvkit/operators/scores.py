"""Scoring-run tables: one score per customer per run, and current scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.functions import nan_to_null
from clvkit.operators.latest import latest_per_key, nulls_lowest


def score_order() -> list:
    """Within one run: latest write, then greatest prediction (NULL, NaN lowest)."""
    return [F.col("scored_at"), *nulls_lowest(F.col("predicted_clv"))]


def current_order() -> list:
    """Across runs: the newest run (greatest id), then the order within it."""
    return [F.col("run_id"), *score_order()]


def run_scores(scores: DataFrame) -> DataFrame:
    """One row per (run, customer): the latest score written in that run.

    On equal ``scored_at`` the greater prediction wins (NULL and NaN lowest);
    identical repeats collapse.  NaN predictions become NULL.
    """
    best = latest_per_key(scores, ["run_id", "customer_id"], score_order())
    return best.select(
        "run_id",
        F.col("customer_id").alias("CustomerID"),
        nan_to_null(F.col("predicted_clv")).alias("Predicted_CLV"),
        "scored_at",
        "model_name",
    )


def current_scores(scores: DataFrame) -> DataFrame:
    """One row per customer: their score from the newest run.

    Run ids are time stamps, so the greatest run id is the newest run; within
    it the rule of ``run_scores`` applies.  The merge is associative, so any
    batching of the input gives the same table.
    """
    best = latest_per_key(scores, ["customer_id"], current_order())
    return best.select(
        F.col("customer_id").alias("CustomerID"),
        "run_id",
        nan_to_null(F.col("predicted_clv")).alias("Predicted_CLV"),
        "scored_at",
    )


def newest_run(df: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Rows of the greatest run id only."""
    top = df.agg(F.max(run_col).alias("_top"))
    return df.join(F.broadcast(top), F.col(run_col) == F.col("_top")).drop("_top")
