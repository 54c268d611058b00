"""Unusual rows by an isolation forest.

Each tree splits a small sample at random values until every sampled row stands
alone; unusual rows are separated after few splits.  Trees are grown on the
driver from one bounded sample, and all rows are scored by column expressions
over the forest, held as one small array.

Nothing depends on row order or partitioning: the sample holds the rows with
the smallest hashes of their key, and random draws are seeded.  A split is
stored as the sampled value below it, so the unit of a feature doesn't matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.operators.rowindex import with_row_index
from clvkit.workspace import stage

TREES = 100
#: Rows in each tree's sample; all samples together are at most TREES * SAMPLE rows.
SAMPLE = 256
DEPTH = 8
SEED = 42


def _unfinished(rows: int) -> float:
    """Mean number of further splits that would separate ``rows`` rows."""
    return 0.0 if rows < 2 else 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


def _grow(sample: np.ndarray, draw: np.random.Generator) -> list[tuple[int, float, float]]:
    """Nodes ``(feature, cut, path)`` in heap order; feature -1 marks a leaf with its path length."""
    nodes = [(-1, 0.0, 0.0)] * (2 ** (DEPTH + 1) - 1)
    waiting = [(0, 0, sample)]
    while waiting:
        at, depth, rows = waiting.pop()
        varied = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0)) if len(rows) > 1 else []
        if depth == DEPTH or not len(varied):
            nodes[at] = (-1, 0.0, depth + _unfinished(len(rows)))
            continue
        feature = int(draw.choice(varied))
        values = rows[:, feature]
        low, high = values.min(), values.max()
        # The share of the range, not the value, decides, so scaling a feature changes nothing.
        below = values[(values - low) / (high - low) <= draw.random()]
        cut = float(below.max() if below.max() < high else values[values < high].max())
        nodes[at] = (feature, cut, 0.0)
        waiting += [(2 * at + 1, depth + 1, rows[values <= cut]), (2 * at + 2, depth + 1, rows[values > cut])]
    return nodes


def isolation_forest(df: DataFrame, key: str, features: Sequence[str], seed: int = SEED) -> DataFrame:
    """One row with ``_trees``, an array of trees grown on a sample of at most 25,600 rows of ``df``."""
    order = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    pool = df.select(order.alias("_h"), F.col(key).cast("string").alias("_k"), *[_value(c).alias(c) for c in features])
    rows = pool.orderBy("_h", "_k").limit(TREES * SAMPLE).collect()
    values = np.array([r[2:] for r in rows], dtype=float).reshape(-1, len(features))
    draw = np.random.default_rng(seed)
    size = min(SAMPLE, len(values))
    trees = [_grow(values[draw.choice(len(values), size, replace=False)], draw) for _ in range(TREES)] if size else []
    schema = "_trees array<array<struct<feature:int,cut:double,path:double>>>, _usual double"
    return df.sparkSession.createDataFrame([(trees, max(_unfinished(size), 1.0))], schema)


def _value(feature: str) -> Column:
    """A missing value lies above every other one, an infinite one at the end of the range of numbers."""
    x = F.col(feature).cast("double")
    top = F.lit(float(np.finfo(float).max) / 4)
    return F.when(x.isNull() | F.isnan(x), top).otherwise(F.greatest(F.least(x, top), -top))


def isolation_scores(df: DataFrame, key: str, features: Sequence[str], seed: int = SEED) -> DataFrame:
    """``df`` with ``Score``, from 0 to 1: the sooner splits separate a row, the higher."""
    values = F.array(*[_value(c) for c in features])
    rows = df.withColumn("_x", values).crossJoin(F.broadcast(isolation_forest(df, key, features, seed)))

    def path(tree: Column) -> Column:
        node = F.lit(0)
        step = lambda at, _: F.when(F.get(tree, at)["feature"] < 0, at).otherwise(
            2 * at + F.when(F.get(F.col("_x"), F.get(tree, at)["feature"]) <= F.get(tree, at)["cut"], 1).otherwise(2)
        )
        return F.get(tree, F.reduce(F.array(*[F.lit(k) for k in range(DEPTH)]), node, step))["path"]

    total = F.reduce("_trees", F.lit(0.0), lambda so_far, tree: so_far + path(tree))
    return rows.withColumn("Score", F.pow(F.lit(2.0), -total / (TREES * F.col("_usual")))).drop("_x", "_trees", "_usual")


def flag_outliers(spark: SparkSession, df: DataFrame, key: str, features: Sequence[str], share: float = 0.05,
                  seed: int = SEED) -> DataFrame:
    """``df`` with ``Score`` and ``Outlier``: at most ``share`` of the rows, each scoring above all others.

    Where scores tie at the limit, none of the tied rows is an outlier.
    """
    scored = stage(isolation_scores(df, key, features, seed), spark, "isolation-scores")
    allowed = int(scored.count() * share)
    placed = with_row_index(spark, scored.select(F.negative("Score").alias("_s"), key), "_place", ["_s", key])
    limit = placed.where(F.col("_place") == allowed).agg(F.max(-F.col("_s")).alias("_limit"))
    return scored.crossJoin(F.broadcast(limit)).withColumn(
        "Outlier", F.coalesce(F.col("Score") > F.col("_limit"), F.lit(False))
    ).drop("_limit")
