"""Seeded, partition-independent holdout splits and cross-validation folds.

Membership comes from a 64-bit hash of the seed and the row key, never from
row order or partitioning, so a split is the same on every run and cluster.
Exact sizes come from ranking rows by that hash with a distributed sort and
dense row numbers (``with_row_index``), not from a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.operators.rowindex import with_row_index


def _hash(seed: int, key: str) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key).cast("string"))


def holdout_split(
    spark: SparkSession, df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """``key, Split``: exactly ``ceil(test_share * n)`` rows are ``test``."""
    keyed = df.select(key).withColumn("_h", _hash(seed, key))
    indexed = with_row_index(spark, keyed, "_idx", order_by=["_h", key])
    size = indexed.agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.ceil(F.lit(float(test_share)) * F.col("_n"))
    return indexed.crossJoin(F.broadcast(size)).select(
        key, F.when(F.col("_idx") < n_test, F.lit("test")).otherwise(F.lit("train")).alias("Split")
    )


def assign_folds(spark: SparkSession, df: DataFrame, key: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """``key, Fold`` (1..folds): seeded, with fold sizes differing by at most one."""
    keyed = df.select(key).withColumn("_h", _hash(seed + 7919, key))
    indexed = with_row_index(spark, keyed, "_idx", order_by=["_h", key])
    return indexed.select(key, (F.col("_idx") % folds + 1).cast("int").alias("Fold"))
