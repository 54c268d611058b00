"""Streaming jobs over the stored tables, run until all available input is in.

Each job streams one table of ``data_dir``, keeps its checkpoint and output in
the dataset's workspace folder, and returns the current result.  Running a job
again resumes from its checkpoint: rows already processed are not read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clvkit.operators.scores import current_order
from clvkit.plans import common
from clvkit.plans.modelling import saved_model, value_model_path
from clvkit.sources.sinks import newest_version
from clvkit.sources.tables import table_path
from clvkit.streaming import jobs
from clvkit.streaming.sources import table_stream


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = common.out_path(spark, data_dir, f"streams/{name}")
    return f"{root}/data", f"{root}/checkpoint"


def ingest_lines_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean invoice lines as they land; cleaned and quarantined lines are kept apart."""
    out, ckpt = _paths(spark, data_dir, "ingest_lines")
    jobs.start_line_ingest(spark, table_path(data_dir, "invoice_lines"), out, ckpt)
    return jobs.ingested_clean_lines(spark, out)


def stream_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning audit kept current while lines stream in."""
    out, ckpt = _paths(spark, data_dir, "cleaning_audit")
    jobs.start_cleaning_audit(spark, table_path(data_dir, "invoice_lines"), out, ckpt)
    return jobs.current_audit(spark, out)


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features maintained from streaming lines."""
    out, ckpt = _paths(spark, data_dir, "merged/customer_features")
    jobs.start_customer_features(spark, table_path(data_dir, "invoice_lines"), out, ckpt)
    return jobs.stream_features(spark, out)


def stream_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers silent for longer than usual for them, from the table kept by ``stream_customer_features``."""
    out, ckpt = _paths(spark, data_dir, "merged/customer_features")
    jobs.start_customer_features(spark, table_path(data_dir, "invoice_lines"), out, ckpt)
    return jobs.lapsed_customers(spark, out)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per hour of sale from streaming lines; lines that land too late are set aside."""
    source = table_path(data_dir, "invoice_lines")
    jobs.start_late_lines(spark, source, *_paths(spark, data_dir, "late_lines"))
    out, ckpt = _paths(spark, data_dir, "merged/hourly_revenue")
    jobs.start_hourly_revenue(spark, source, out, ckpt)
    return jobs.hourly_revenue(spark, out)


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per customer while scoring output streams in."""
    out, ckpt = _paths(spark, data_dir, "merged/current_scores")
    jobs.start_latest(table_stream(spark, table_path(data_dir, "value_scores"), "value_scores"), out, ckpt, current_order())
    return jobs.streamed_scores(spark, out)


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score extracts as they arrive; keep each customer's latest prediction."""
    model, features = saved_model(spark, data_dir)
    # Another model scores all extracts again, so no prediction of an older one stays.
    version = newest_version(spark, value_model_path(spark, data_dir))
    out, ckpt = _paths(spark, data_dir, f"merged/score_snapshots-{hashlib.sha1(version.encode()).hexdigest()[:10]}")
    stream = jobs.scored_extract_stream(spark, table_path(data_dir, "customer_snapshots"), model, features)
    jobs.start_latest(stream, out, ckpt, common.snapshot_order())
    return jobs.streamed_predictions(spark, out)
