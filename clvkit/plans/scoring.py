"""Jobs over the value scores written by scoring runs: tiers and tier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.functions import exact_mean
from clvkit.operators import scores as score_ops
from clvkit.operators import segments
from clvkit.operators.quantiles import approx_quantiles, exact_quantiles
from clvkit.plans import common
from clvkit.plans.current import merge_into_current
from clvkit.sources.sinks import write_and_read, write_table
from clvkit.workspace import stage


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current score per run and customer."""
    return common.scored_runs(spark, data_dir)


def upsert_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scoring output into the current-score table, newest run wins."""
    path = common.out_path(spark, data_dir, "current_scores")
    merged = merge_into_current(spark, path, common.scores(spark, data_dir), score_ops.current_order())
    return score_ops.current_scores(merged)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, minimum and maximum prediction per run."""
    rs = common.scored_runs(spark, data_dir)
    v = F.col("Predicted_CLV")
    base = rs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count(v).alias("Scored"),
        exact_mean(v).alias("Mean"),
        F.min(v).alias("Min"),
        F.max(v).alias("Max"),
    )
    med = exact_quantiles(rs, ["run_id"], "Predicted_CLV", [0.5], ["Median"])
    return base.join(med, "run_id", "left").select(
        "run_id",
        F.col("Customers").cast("bigint"),
        F.col("Scored").cast("bigint"),
        "Mean",
        "Median",
        "Min",
        "Max",
    )


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 30th and 80th percentile of predicted value per run."""
    return segments.segment_thresholds(common.scored_runs(spark, data_dir))


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based tier cut points per run (rank error at most 1/10,000 of n)."""
    rs = common.scored_runs(spark, data_dir)
    return approx_quantiles(rs, ["run_id"], "Predicted_CLV", [0.3, 0.8], ["LowThreshold", "HighThreshold"])


def segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile tiers of every run, staged for the reports built on them."""
    segs = segments.percentile_segments(common.scored_runs(spark, data_dir))
    return stage(segs.select("run_id", "CustomerID", "Predicted_CLV", "CLV_Segment"), spark, "segments")


def percentile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, Medium or Low tier of every scored customer of every run."""
    return segmented(spark, data_dir)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_distribution(segmented(spark, data_dir))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_stats(segmented(spark, data_dir))


def segment_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_value_share(segmented(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profiles(segmented(spark, data_dir))


def segment_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = segments.segment_profiles(segmented(spark, data_dir))
    return segments.segment_strategies(prof, common.playbook(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_summary(segmented(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_box_stats(segmented(spark, data_dir))


def segment_histogram_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_histogram_local(segmented(spark, data_dir))


def segment_histogram_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_histogram_shared(segmented(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.tier_migration(segmented(spark, data_dir))


def tier_revenue_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual cleaned spend of each tier of the newest run."""
    newest = score_ops.newest_run(segmented(spark, data_dir))
    return segments.tier_revenue(newest, common.clean(spark, data_dir))


def export_tier_report(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Write the newest run's tiered customers and a rounded tier summary.

    Both tables go under ``reports/<stamp>``; the stamp defaults to the newest
    run id, itself a ``yyyyMMdd_HHmmss`` time stamp.  Returns the summary as
    read back from storage; the detail path is beside it.
    """
    newest = score_ops.newest_run(segmented(spark, data_dir))
    if stamp is None:
        stamp = newest.agg(F.max("run_id")).first()[0]
    paths = export_report(spark, common.out_path(spark, data_dir, "reports"), newest, stamp)
    return spark.read.parquet(paths[1])


def export_report(spark: SparkSession, root: str, segs: DataFrame, stamp: str,
                  customer: str = "CustomerID", value: str = "Predicted_CLV",
                  tier: str = "CLV_Segment") -> tuple[str, str]:
    """Write detail rows and the rounded tier summary under one stamp."""
    detail_path = write_table(segs.select(customer, value, tier), f"{root}/{stamp}/clv_analysis_results")
    stats = segments.segment_stats(spark.read.parquet(detail_path), [], value, tier)
    return detail_path, write_table(segments.rounded_stats(stats), f"{root}/{stamp}/clv_summary_report")


# ---- value clusters ----------------------------------------------------------

KMEANS_K = 3
KMEANS_STARTS = 10
KMEANS_SEED = 42


def _centres(spark: SparkSession, data_dir: str) -> DataFrame:
    from clvkit.operators.clustering import kmeans_1d
    from clvkit.plans import artifacts

    return artifacts.table(
        spark, data_dir, "kmeans_centres",
        lambda: kmeans_1d(spark, common.scored_runs(spark, data_dir), ["run_id"], "Predicted_CLV",
                          KMEANS_K, KMEANS_STARTS, KMEANS_SEED),
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three value clusters per run (best of ten seeded starts)."""
    from clvkit.operators.clustering import assign_clusters

    rs = common.scored_runs(spark, data_dir).where(F.col("Predicted_CLV").isNotNull())
    out = assign_clusters(rs, _centres(spark, data_dir), ["run_id"], "Predicted_CLV", k=KMEANS_K)
    return out.select("run_id", "CustomerID", "Predicted_CLV", F.col("CLV_Cluster").cast("int"))


def _cluster_summary(clusters: DataFrame, centres: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    v = F.col("Predicted_CLV")
    per = clusters.groupBy("run_id", "CLV_Cluster").agg(
        F.count(F.lit(1)).alias("Count"), exact_mean(v).alias("Avg_CLV"), F.min(v).alias("Min_CLV"),
        F.max(v).alias("Max_CLV"),
    )
    per = per.join(centres.withColumnRenamed("Cluster", "CLV_Cluster"), ["run_id", "CLV_Cluster"], "left")
    # One row per run and cluster: a handful of rows per run.
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("Avg_CLV").desc(), F.col("CLV_Cluster")))
    return per.withColumn("Rank", rank.cast("int"))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean, range and centre of each value cluster, by descending mean."""
    s = _cluster_summary(kmeans_clusters(spark, data_dir), _centres(spark, data_dir))
    return s.select("run_id", "Rank", F.col("Count").cast("bigint"), "Avg_CLV", "Min_CLV", "Max_CLV", "Center")


def cluster_names(summary: DataFrame) -> DataFrame:
    """``run_id, CLV_Cluster, CLV_Segment_KMeans``: names follow descending means."""
    names = F.array(*[F.lit(t) for t in ("High Value", "Medium Value", "Low Value")])
    name = F.when(F.col("Rank") <= 3, F.element_at(names, F.col("Rank"))).otherwise(
        F.concat(F.lit("Segment_"), F.col("Rank").cast("string"))
    )
    return summary.select("run_id", "CLV_Cluster", name.alias("CLV_Segment_KMeans"))


def _kmeans_named(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = stage(kmeans_clusters(spark, data_dir), spark, "kmeans-clusters")
    names = cluster_names(_cluster_summary(clusters, _centres(spark, data_dir)))
    return clusters.join(F.broadcast(names), ["run_id", "CLV_Cluster"], "left")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clustered customer labelled High, Medium or Low Value by cluster mean."""
    return _kmeans_named(spark, data_dir).select("run_id", "CustomerID", "Predicted_CLV", "CLV_Segment_KMeans")


def segment_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage job: percentile and K-means tiers per run, with the tier reports.

    Writes the customer segment table and the tier statistics, profile and
    strategy tables beside it; returns the customer segment table.
    """
    segs = segmented(spark, data_dir)
    km = _kmeans_named(spark, data_dir).select("run_id", "CustomerID", "CLV_Segment_KMeans")
    out = segs.join(km, ["run_id", "CustomerID"], "left").select(
        "run_id", "CustomerID", "Predicted_CLV", "CLV_Segment", "CLV_Segment_KMeans"
    )
    root = common.out_path(spark, data_dir, "segments")
    result = write_and_read(spark, out, f"{root}/customer_segments")
    write_table(segments.segment_stats(segs), f"{root}/segment_stats")
    prof = write_and_read(spark, segments.segment_profiles(segs), f"{root}/segment_profiles")
    write_table(segments.segment_strategies(prof, common.playbook(spark, data_dir)), f"{root}/segment_strategies")
    return result
