"""Reports on customers over time: subtotals, cohorts, active customers, known values and a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.functions import is_finite, nan_to_null, round_half_even
from clvkit.operators import baskets, returns, segments, visits
from clvkit.operators.asof import join_best_known
from clvkit.operators.cleaning import annotate_lines
from clvkit.operators.features import clv_formula, label_customers
from clvkit.operators.models import regression_metrics
from clvkit.plans import common
from clvkit.sources.sinks import write_and_read, write_table
from clvkit.workspace import stage

CLV_INPUTS = ("avg_order_value", "number_of_orders", "tenure", "recency")


def _month():
    return F.trunc("InvoiceDate", "month").alias("Month")


def preview_customers(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first customers in key order: numbers by size, then all other ids by their characters."""
    key = F.col("CustomerID")
    digits = F.when(key.rlike(r"^[0-9]+\z"), F.regexp_replace(key, "^0+", ""))
    first = common.customers(spark, data_dir).orderBy(digits.isNull(), F.length(digits), digits, key).limit(rows)
    return first.select(
        "CustomerID", *[round_half_even(F.col(c)).alias(c) for c in ("TotalPurchaseAmount", "AvgOrderValue")],
        "NumberOfOrders", "Recency", "Tenure",
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and customers by country, month and value tier, with all subtotals."""
    lines = stage(
        common.clean(spark, data_dir).select("CustomerID", "Invoice", "InvoiceDate", "Country", "TotalAmount"), spark, "sales"
    )
    labels = label_customers(common.customers_from_clean(spark, lines))
    tiers = segments.percentile_segments(stage(labels, spark, "labelled"), [], "CLV", out="Segment").select("CustomerID", "Segment")
    parts = visits.amount_by(lines, "Country", _month(), "CustomerID").join(tiers, "CustomerID")
    return visits.revenue_cube(parts, ["Country", "Month", "Segment"])


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and value per customer of each cohort, by months since the first purchase."""
    monthly = stage(visits.amount_by(common.clean(spark, data_dir), "CustomerID", _month()), spark, "monthly")
    return visits.spend_by_cohort(monthly)


def active_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and returning customers between any two months, from stored daily summaries."""
    daily = write_and_read(spark, visits.daily_customers(common.clean(spark, data_dir)), common.out_path(spark, data_dir, "daily_customers"))
    return visits.customers_by_months(daily)


def trace_scores_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score with the extract known when it was written and the value that implies.

    Writes the error figures of each run, over scores that have an error.
    """
    extracts = common.snapshots(spark, data_dir).withColumnRenamed("customer_id", "CustomerID")
    found = join_best_known(
        common.scored_runs(spark, data_dir), extracts, "CustomerID", "scored_at", "extracted_at", common.snapshot_order(),
        ["as_of", "extracted_at", *CLV_INPUTS],
    )
    _, clv = clv_formula(*[nan_to_null(F.col(c).cast("double")) for c in CLV_INPUTS])
    known = found.withColumn("_clv", clv).withColumn("KnownCLV", F.when(is_finite(F.col("_clv")), F.col("_clv")))
    rows = stage(known.select(
        "run_id", "CustomerID", "scored_at", "Predicted_CLV", "as_of", "extracted_at", "KnownCLV",
        (F.col("Predicted_CLV") - F.col("KnownCLV")).alias("Error"),
    ), spark, "traced-scores")
    errors = regression_metrics(rows.where(is_finite(F.col("Error"))), "KnownCLV", "Predicted_CLV", ["run_id"])
    write_table(errors.withColumnRenamed("Rows", "Pairs"), common.out_path(spark, data_dir, "traced_run_errors"))
    return rows


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend net of the purchases they cancelled later.

    Cleaning only drops cancellation lines, so the sales they undo stay counted.
    """
    return returns.net_customer_value(annotate_lines(common.raw_lines(spark, data_dir)))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least one in a thousand baskets hold together."""
    return baskets.related_products(common.clean(spark, data_dir))
