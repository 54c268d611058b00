"""Shared steps of the jobs: reading inputs and staging reused intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvkit.operators.cleaning import annotate_lines, cleaned_from_annotated, require_rows
from clvkit.operators.features import add_rfm, customer_rollup, label_customers
from clvkit.operators.latest import latest_per_key, nulls_lowest
from clvkit.operators.scores import run_scores
from clvkit.sources import tables
from clvkit.workspace import stage, state_dir

from pyspark.sql import functions as F


def out_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{state_dir(spark, data_dir)}/{name}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the session's parallelism when it has fewer partitions.

    A table stored as one large Parquet row group is read by a single task, and
    the text parsing of cleaning would then use one core.  Inputs that already
    arrive in at least as many partitions (many files, as on a cluster) are left
    alone, so no extra shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(tables.read_invoice_lines(spark, tables.table_path(data_dir, "invoice_lines")))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines, computed lazily from the landed lines."""
    return cleaned_from_annotated(annotate_lines(raw_lines(spark, data_dir)))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features from the cleaned lines, staged for reuse.

    The line rollup is staged before the reference time is taken from it, so
    the lines are scanned and shuffled once.
    """
    return customers_from_clean(spark, clean(spark, data_dir))


def customers_from_clean(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Customer features from given cleaned lines; fails when there are none."""
    rollup = stage(customer_rollup(lines), spark, "rollup")
    require_rows(rollup)
    return stage(add_rfm(rollup), spark, "customers")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with ``RecencyAdjusted`` and ``CLV``, staged."""
    return stage(label_customers(customers(spark, data_dir)), spark, "labelled")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_snapshots(spark, tables.table_path(data_dir, "customer_snapshots"))


def snapshot_order() -> list:
    """Latest quarter, then latest extract, then greatest order value (NULL, NaN lowest)."""
    return [F.col("as_of"), F.col("extracted_at"), *nulls_lowest(F.col("avg_order_value"))]


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest extract, staged."""
    return stage(latest_per_key(snapshots(spark, data_dir), ["customer_id"], snapshot_order()), spark, "latest")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_scores(spark, tables.table_path(data_dir, "value_scores"))


def scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per run and customer, staged."""
    return stage(run_scores(scores(spark, data_dir)), spark, "run-scores")


def playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_playbook(spark, tables.table_path(data_dir, "segment_playbook"))
