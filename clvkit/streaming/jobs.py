"""Streaming jobs over landed invoice lines, customer extracts and value scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clvkit.functions import money
from clvkit.operators.cleaning import (
    annotate_lines,
    audit_aggregates,
    cleaned_from_annotated,
    finish_audit,
    quarantined_from_annotated,
)
from clvkit.operators.features import add_rfm, merge_parts, rollup_parts
from clvkit.operators.latest import latest_per_key
from clvkit.operators.scores import current_scores
from clvkit.sources.model_store import score_rows
from clvkit.sources.sinks import finished_versions, next_version, read_newest, write_table
from clvkit.streaming.sources import table_stream
from clvkit.workspace import hadoop_path


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


# ---- landed lines -------------------------------------------------------------


def start_line_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True,
                      max_files_per_trigger: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Clean landed lines as they arrive into one exactly-once file sink.

    Rows are partitioned by ``Outcome``: ``kept`` for cleaned lines, otherwise
    the first cleaning rule the line failed.
    """
    annotated = annotate_lines(table_stream(spark, source, "invoice_lines", max_files_per_trigger))
    rows = annotated.withColumn("Outcome", F.coalesce(F.col("Reason"), F.lit("kept")))
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("Outcome").outputMode("append"))
    return _run(_trigger(writer, once, interval).start(out), once)


def _ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def ingested_clean_lines(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned line table of an ingest sink, with landing columns."""
    kept = _ingested(spark, out).where(F.col("Outcome") == "kept").drop("Outcome")
    return cleaned_from_annotated(kept, keep_landing=True)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined lines of an ingest sink, unchanged, with ``Reason``."""
    bad = _ingested(spark, out).where(F.col("Outcome") != "kept").drop("Outcome")
    return quarantined_from_annotated(bad)


def start_cleaning_audit(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True,
                         max_files_per_trigger: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Running cleaning audit: a global streaming aggregate (one row of state)."""
    counts = annotate_lines(table_stream(spark, source, "invoice_lines", max_files_per_trigger)).agg(*audit_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out, number=batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(_trigger(writer, once, interval).start(), once)


def current_audit(spark: SparkSession, out: str) -> DataFrame:
    """The newest audit."""
    return finish_audit(read_newest(spark, out))


#: Parts of a merged table; a batch rewrites those that hold its customers.
PARTS = 256


def _newest_parts(spark: SparkSession, out: str) -> dict[int, str]:
    """Folder of the newest version of every part of a merged table."""
    newest = {}
    for _, _, folder in finished_versions(spark, out):
        system, root = hadoop_path(spark, folder)
        for status in system.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("_part="):
                newest[int(name.removeprefix("_part="))] = status.getPath().toString()
    return newest


def read_merged(spark: SparkSession, out: str) -> DataFrame:
    """The merged table at ``out``, as its last finished batch left it."""
    return spark.read.parquet(*_newest_parts(spark, out).values())


def _merge_each_batch(stream: DataFrame, out: str, checkpoint: str, key: str, merge: Callable[[DataFrame], DataFrame],
                      once: bool, interval: str | None) -> StreamingQuery:
    """Keep the table at ``out`` as ``merge`` of its rows and every batch of the stream.

    ``merge`` only brings together rows of one ``key``.  A version carries the
    number of the batch it ends with, so a batch that is repeated after a stop is
    not merged twice.
    """
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = finished_versions(spark, out)
        if done and done[-1][0] >= batch_id:
            return
        touched = {r[0] for r in batch.select(part).distinct().collect()}
        stored = [folder for k, folder in _newest_parts(spark, out).items() if k in touched]
        rows = spark.read.parquet(*stored).unionByName(batch) if stored else batch
        merged = merge(rows).withColumn("_part", part)
        # Small parts share a task, large ones are split.
        merged.hint("rebalance", "_part").write.partitionBy("_part").parquet(next_version(spark, out, batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(_trigger(writer, once, interval).start(), once)


def start_customer_features(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True,
                            max_files_per_trigger: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Sums, counts and times per customer and invoice, kept current while lines stream in.

    Tables are read back by ``stream_features``.  The state is a table with a
    row per invoice; no streaming state grows with the input.
    """
    lines = cleaned_from_annotated(annotate_lines(table_stream(spark, source, "invoice_lines", max_files_per_trigger)))
    parts = lines.select(
        "CustomerID", "Invoice", money(F.col("TotalAmount")).alias("_amount"),
        F.when(money(F.col("TotalAmount")).isNull(), F.col("TotalAmount")).alias("_large"), F.lit(1).cast("long").alias("_lines"),
        F.col("InvoiceDate").alias("_first"), F.col("InvoiceDate").alias("_last"),
    )
    return _merge_each_batch(parts, out, checkpoint, "CustomerID", lambda rows: merge_parts(rows, "CustomerID"), once, interval)


def stream_features(spark: SparkSession, out: str) -> DataFrame:
    """Customer features from all lines merged so far."""
    return add_rfm(rollup_parts(read_merged(spark, out), "CustomerID"))


def lapsed_customers(spark: SparkSession, out: str) -> DataFrame:
    """Customers who have been silent for longer than their usual gap, from all lines merged so far.

    Customers with a single order have no usual gap.
    """
    table = add_rfm(rollup_parts(read_merged(spark, out), "CustomerID"), keep=["LastPurchase"])
    silent = table.where((F.col("NumberOfOrders") >= 2) & (F.col("Recency") > F.col("AvgDaysBetweenOrders")))
    return silent.select(
        "CustomerID", "LastPurchase", F.col("Recency").alias("SilentDays"), F.col("AvgDaysBetweenOrders").alias("UsualGap"),
        (F.col("Recency") / F.col("AvgDaysBetweenOrders")).alias("Overdue"), "TotalPurchaseAmount",
    )


#: Lines that land later than this after their invoice time don't count for their hour.
ON_TIME = "interval 7 days"


def _late() -> Column:
    return F.col("ingested_at") > F.col("InvoiceDate") + F.expr(ON_TIME)


def _landed_clean(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return cleaned_from_annotated(annotate_lines(table_stream(spark, source, "invoice_lines", max_files_per_trigger)), keep_landing=True)


def start_hourly_revenue(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True,
                         max_files_per_trigger: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Revenue of on-time lines per hour of sale, kept current while lines stream in; read by ``hourly_revenue``."""
    lines = _landed_clean(spark, source, max_files_per_trigger).where(~_late())
    amount = money(F.col("TotalAmount"))
    parts = lines.select(
        F.date_trunc("hour", "InvoiceDate").cast("timestamp_ntz").alias("Hour"), F.lit(1).cast("long").alias("Lines"),
        amount.alias("_amount"), F.when(amount.isNull(), F.col("TotalAmount")).alias("_large"),
    )
    merge = lambda rows: rows.groupBy("Hour").agg(*[F.sum(c).cast(t).alias(c) for c, t in parts.dtypes if c != "Hour"])
    return _merge_each_batch(parts, out, checkpoint, "Hour", merge, once, interval)


def hourly_revenue(spark: SparkSession, out: str) -> DataFrame:
    """``Hour``, ``Lines`` and ``Revenue`` from all lines merged so far."""
    revenue = F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)) + F.coalesce("_large", F.lit(0.0))
    return read_merged(spark, out).select("Hour", "Lines", revenue.alias("Revenue"))


def start_late_lines(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True,
                     max_files_per_trigger: int | None = None, interval: str | None = None) -> StreamingQuery:
    """Set aside the cleaned lines that landed too late to count for their hour."""
    late = _landed_clean(spark, source, max_files_per_trigger).where(_late())
    writer = late.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(_trigger(writer, once, interval).start(out), once)


# ---- scores and extracts --------------------------------------------------------


def start_latest(stream: DataFrame, out: str, checkpoint: str, order: list[Column], once: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Keep each customer's greatest row under ``order`` while rows stream in."""
    latest = lambda rows: latest_per_key(rows, ["customer_id"], order)
    return _merge_each_batch(stream, out, checkpoint, "customer_id", latest, once, interval)


def streamed_scores(spark: SparkSession, out: str) -> DataFrame:
    """Each customer's current score from a table kept by ``start_latest``."""
    return current_scores(read_merged(spark, out))


def scored_extract_stream(spark: SparkSession, source: str, model, features: list[str],
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer extracts scored on arrival; unscorable rows get a NULL prediction."""
    scored, rejected = score_rows(model, features, table_stream(spark, source, "customer_snapshots", max_files_per_trigger))
    return scored.unionByName(rejected.withColumn("Predicted_CLV", F.lit(None).cast("double")))


def streamed_predictions(spark: SparkSession, out: str) -> DataFrame:
    """Prediction from each customer's latest extract; none if that one can't be scored."""
    return read_merged(spark, out).where(F.col("Predicted_CLV").isNotNull()).select(
        F.col("customer_id").alias("CustomerID"), "Predicted_CLV"
    )
