"""Jobs that start from landed invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.functions import exact_mean, exact_sum
from clvkit.operators import cleaning, features, segments
from clvkit.operators.quantiles import approx_quantiles, exact_quantiles
from clvkit.plans import common
from clvkit.sources import tables
from clvkit.sources.csv_exports import parse_exports
from clvkit.sources.sinks import write_and_read, write_table
from clvkit.workspace import stage

QUARTILE_METRICS = ("TotalPurchaseAmount", "NumberOfOrders", "Recency", "Tenure")


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and parse landed lines, drop invalid ones, write the cleaned table.

    Fails, and writes nothing, when no line survives cleaning.  That check reads
    the stored lines in place and stops at the first good one.
    """
    stored = tables.read_invoice_lines(spark, tables.table_path(data_dir, "invoice_lines"))
    cleaning.require_rows(cleaning.clean_lines(stored), "cleaned invoice lines")
    return write_and_read(spark, common.clean(spark, data_dir), common.out_path(spark, data_dir, "clean_lines"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed by each cleaning rule, lines kept and the retention rate."""
    return cleaning.cleaning_audit(common.raw_lines(spark, data_dir))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every removed line, unchanged, with the first rule it failed."""
    bad = cleaning.quarantine_lines(common.raw_lines(spark, data_dir))
    return write_and_read(spark, bad, common.out_path(spark, data_dir, "quarantine"))


def ingest_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records of raw CSV exports as invoice lines and write the line table.

    Files that lack a business column are set aside with the missing names, and
    the cleaning audit of the landed lines is written beside the table.
    """
    files = tables.read_table(spark, tables.table_path(data_dir, "invoice_csv"), "invoice_csv")
    records = stage(parse_exports(common.spread(files)), spark, "csv-records")
    refused = records.where(F.col("missing_columns").isNotNull())
    write_table(
        refused.select(F.col("source_file").alias("file_name"), F.col("ingested_at").alias("received_at"), "missing_columns"),
        common.out_path(spark, data_dir, "csv_refused_files"),
    )
    kept = records.where(F.col("missing_columns").isNull()).drop("missing_columns")
    landed = write_and_read(spark, kept, common.out_path(spark, data_dir, "csv_lines"))
    write_table(cleaning.cleaning_audit(landed), common.out_path(spark, data_dir, "csv_cleaning_audit"))
    return landed


#: Overview columns that count distinct values, and what they count.
COUNTED = {"Customers": "CustomerID", "Invoices": "Invoice", "Products": "StockCode", "Countries": "Country"}


def _totals(lines: DataFrame, *more) -> DataFrame:
    return lines.agg(
        F.min("InvoiceDate").alias("FirstDate"), F.max("InvoiceDate").alias("LastDate"),
        F.count(F.lit(1)).alias("Lines"), exact_sum(F.col("TotalAmount")).alias("Revenue"), *more,
    )


def _in_overview_order(totals: DataFrame) -> DataFrame:
    counts = [F.col(c).cast("bigint").alias(c) for c in (*COUNTED, "Lines")]
    return totals.select("FirstDate", "LastDate", *counts, "Revenue")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, exact distinct counts, line count and revenue of cleaned lines.

    The cleaned columns are staged, and each distinct count reads only its own;
    counting all in one pass would copy every line once per count.
    """
    lines = stage(common.clean(spark, data_dir).select(*COUNTED.values(), "InvoiceDate", "TotalAmount"), spark, "overview")
    totals = _totals(lines)
    for name, column in COUNTED.items():
        totals = totals.crossJoin(lines.agg(F.count_distinct(column).alias(name)))
    return _in_overview_order(totals)


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview with HyperLogLog++ distinct counts (1% standard error)."""
    counts = [F.approx_count_distinct(column, 0.01).alias(name) for name, column in COUNTED.items()]
    return _in_overview_order(_totals(common.clean(spark, data_dir), *counts))


def build_customer_features(spark: SparkSession, data_dir: str, parquet_path: str | None = None,
                            csv_path: str | None = None) -> DataFrame:
    """Roll cleaned lines up per customer; write the table as Parquet and CSV.

    Both folders may be named; by default they are in the workspace.
    """
    cust = common.customers(spark, data_dir)
    write_table(cust, csv_path or common.out_path(spark, data_dir, "exports/customer_features_csv"), fmt="csv")
    return write_and_read(spark, cust, parquet_path or common.out_path(spark, data_dir, "customer_features"))


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the formula value label and write the labelled customer table."""
    lab = common.labelled(spark, data_dir)
    return write_and_read(spark, lab, common.out_path(spark, data_dir, "labelled_customers"))


def engineer_clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled customers with the ten-feature candidate set."""
    return features.candidate_features(common.labelled(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer count, mean and median spend, and mean features."""
    cust = common.customers(spark, data_dir)
    means = cust.agg(
        F.count(F.lit(1)).alias("Customers"),
        exact_mean(F.col("TotalPurchaseAmount")).alias("MeanSpend"),
        F.avg("AvgOrderValue").alias("MeanOrderValue"),
        F.avg("NumberOfOrders").alias("MeanOrders"),
        F.avg("Recency").alias("MeanRecency"),
        F.avg("Tenure").alias("MeanTenure"),
        F.avg("Frequency").alias("MeanFrequency"),
    )
    med = exact_quantiles(cust, [], "TotalPurchaseAmount", [0.5], ["MedianSpend"])
    return means.crossJoin(F.broadcast(med)).select(
        F.col("Customers").cast("bigint"),
        "MeanSpend",
        "MedianSpend",
        "MeanOrderValue",
        "MeanOrders",
        "MeanRecency",
        "MeanTenure",
        "MeanFrequency",
    )


def _metrics_long(cust: DataFrame) -> DataFrame:
    return cust.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("Metric"), F.col(m).cast("double").alias("value"))
                    for m in QUARTILE_METRICS
                ]
            )
        ).alias("m")
    ).select("m.Metric", "m.value")


def _in_metric_order(df: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in QUARTILE_METRICS]), F.col("Metric"))
    return df.orderBy(order).select("Metric", "Q1", "Median", "Q3")


def metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of spend, orders, recency and tenure."""
    long = _metrics_long(common.customers(spark, data_dir))
    return _in_metric_order(exact_quantiles(long, ["Metric"], "value", [0.25, 0.5, 0.75], ["Q1", "Median", "Q3"]))


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of the same metrics, for very large customer tables."""
    long = _metrics_long(common.customers(spark, data_dir))
    return _in_metric_order(approx_quantiles(long, ["Metric"], "value", [0.25, 0.5, 0.75], ["Q1", "Median", "Q3"]))


def tier_share_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per value tier and each tier's share of value, from raw lines."""
    lab = common.labelled(spark, data_dir)
    segs = segments.percentile_segments(lab, [], "CLV", out="Segment")
    prof = segments.segment_profiles(segs, [], "CLV", "Segment")
    return prof.select(
        "Segment", "Customer_Count", "Percentage_of_Total", "Avg_CLV", "Total_CLV", "CLV_Contribution"
    )
