"""Jobs over customer feature extracts: current extracts, labels, profiling, selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvkit.functions import is_finite, nan_to_null
from clvkit.operators import selection
from clvkit.operators.features import clv_formula, repair_infinite
from clvkit.operators.quantiles import exact_quantiles
from clvkit.plans import common
from clvkit.plans.current import merge_into_current
from clvkit.sources.schemas import CUSTOMER_SNAPSHOTS, SNAPSHOT_FEATURES
from clvkit.workspace import stage

K_BEST = 5


def upsert_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracts into the current table of each customer's latest extract."""
    path = common.out_path(spark, data_dir, "current_snapshots")
    return merge_into_current(spark, path, common.snapshots(spark, data_dir), common.snapshot_order())


def label_snapshots(latest: DataFrame) -> DataFrame:
    """Latest extracts (NaN read as NULL) with ``RecencyAdjusted`` and ``CLV``."""
    doubles = {f.name for f in CUSTOMER_SNAPSHOTS.fields if isinstance(f.dataType, T.DoubleType)}
    feats = [nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in SNAPSHOT_FEATURES]
    base = latest.select("customer_id", *feats)
    adjusted, clv = clv_formula(
        F.col("avg_order_value"), F.col("number_of_orders"), F.col("tenure"), F.col("recency")
    )
    labelled = base.withColumn("RecencyAdjusted", adjusted).withColumn("CLV", nan_to_null(clv))
    return repair_infinite(labelled, "CLV")


def clv_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(label_snapshots(common.latest_snapshots(spark, data_dir)), spark, "snapshot-labels")


def clv_label_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest extract labelled with the formula value."""
    return clv_labels(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per extract column."""
    snaps = common.snapshots(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in CUSTOMER_SNAPSHOTS.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, T.DoubleType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    counts = snaps.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(f.name).alias("Column"), F.col(f.name).cast("bigint").alias("Missing"))
          for f in CUSTOMER_SNAPSHOTS.fields]
    )
    return counts.select(F.explode(rows).alias("r"), F.col("_rows").cast("bigint").alias("Rows")).select(
        "r.Column", "r.Missing", "Rows"
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest spend or orders are not positive, or recency negative."""
    latest = common.latest_snapshots(spark, data_dir)
    spend = nan_to_null(F.col("total_purchase_amount"))
    recency = nan_to_null(F.col("recency"))
    return latest.agg(
        F.count(F.lit(1)).cast("bigint").alias("Customers"),
        F.count_if(spend <= 0).cast("bigint").alias("NonPositiveSpend"),
        F.count_if(F.col("number_of_orders") <= 0).cast("bigint").alias("NonPositiveOrders"),
        F.count_if(recency < 0).cast("bigint").alias("NegativeRecency"),
    )


def _features_long(latest: DataFrame) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("value")) for c in SNAPSHOT_FEATURES]
    )
    return latest.select(F.explode(entries).alias("e")).select("e.Feature", "e.value").where(is_finite(F.col("value")))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each finite feature."""
    long = _features_long(common.latest_snapshots(spark, data_dir))
    v = F.col("value")
    base = long.groupBy("Feature").agg(
        F.count(v).alias("Count"), F.avg(v).alias("Mean"), F.stddev_samp(v).alias("Std"),
        F.min(v).alias("Min"), F.max(v).alias("Max"),
    )
    q = exact_quantiles(long, ["Feature"], "value", [0.25, 0.5, 0.75], ["P25", "P50", "P75"])
    names = spark.createDataFrame([(c, i) for i, c in enumerate(SNAPSHOT_FEATURES)], "Feature string, _pos int")
    out = names.join(base, "Feature", "left").join(q, "Feature", "left").orderBy("_pos")
    return out.select(
        "Feature", F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
        "Mean", "Std", "Min", "P25", "P50", "P75", "Max",
    )


def complete_feature_rows(labels: DataFrame, features=SNAPSHOT_FEATURES, target: str = "CLV") -> DataFrame:
    """Rows whose features and target are all non-NULL and finite."""
    cond = F.lit(True)
    for c in (*features, target):
        cond = cond & is_finite(F.col(c).cast("double"))
    return labels.where(cond)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the ten features over complete latest extracts."""
    latest = common.latest_snapshots(spark, data_dir)
    cond = F.lit(True)
    for c in SNAPSHOT_FEATURES:
        cond = cond & is_finite(F.col(c).cast("double"))
    rows = latest.where(cond).select("customer_id", *[F.col(c).cast("double").alias(c) for c in SNAPSHOT_FEATURES])
    return selection.standardize(rows, SNAPSHOT_FEATURES, keep=["customer_id"])


def _score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = complete_feature_rows(clv_labels(spark, data_dir))
    return selection.rank_scores(selection.f_scores(rows, SNAPSHOT_FEATURES, "CLV"), K_BEST)


def feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-score of each of the ten features against the formula value."""
    rows = complete_feature_rows(clv_labels(spark, data_dir))
    return selection.f_scores(rows, SNAPSHOT_FEATURES, "CLV").orderBy("Position").select("Feature", "Score")


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by F-score and flag the best five."""
    return _score_table(spark, data_dir).orderBy("Rank").select("Feature", "Score", "Rank", "Selected")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best features by F-score."""
    return _score_table(spark, data_dir).where(F.col("Rank") <= 3).orderBy("Rank").select("Rank", "Feature", "Score")


def _rfe(spark: SparkSession, data_dir: str) -> DataFrame:
    from clvkit.plans import artifacts

    def build() -> DataFrame:
        rows = complete_feature_rows(clv_labels(spark, data_dir))
        return selection.recursive_elimination(spark, rows, SNAPSHOT_FEATURES, "CLV", K_BEST)

    return artifacts.table(spark, data_dir, "rfe_snapshots", build)


def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by recursive elimination with a 100-tree forest."""
    return _rfe(spark, data_dir).orderBy("Ranking", "Position").select("Feature", "Ranking", "Selected")


def compare_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features univariate scoring and recursive elimination agree on."""
    kb = _score_table(spark, data_dir).select("Feature", F.col("Selected").alias("InKBest"), "Position")
    rfe = _rfe(spark, data_dir).select("Feature", F.col("Selected").alias("InRFE"))
    both = kb.join(rfe, "Feature")
    agreement = (
        F.when(F.col("InKBest") & F.col("InRFE"), "both")
        .when(F.col("InKBest"), "kbest_only")
        .when(F.col("InRFE"), "rfe_only")
        .otherwise("neither")
    )
    return both.orderBy("Position").select("Feature", "InKBest", "InRFE", agreement.alias("Agreement"))


def regression_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each run's predictions against the latest extracts' formula value."""
    runs = common.scored_runs(spark, data_dir)
    labels = clv_labels(spark, data_dir).select(F.col("customer_id").alias("CustomerID"), "CLV")
    pairs = runs.join(labels, "CustomerID").where(is_finite(F.col("Predicted_CLV")) & is_finite(F.col("CLV")))
    e = F.col("Predicted_CLV") - F.col("CLV")
    agg = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("MAE"),
        F.var_pop("CLV").alias("_vy"),
    )
    return agg.select(
        "run_id",
        F.col("Pairs").cast("bigint"),
        F.sqrt("_mse").alias("RMSE"),
        "MAE",
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_vy") != 0, F.col("_vy")))).alias("R2"),
    )
