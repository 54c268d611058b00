"""Customer features from cleaned lines, and the formula value label.

The rollup is two hash aggregations: lines -> (customer, invoice) -> customer.
The first spreads a customer with a very large share of the lines over many
invoice keys; the second sees at most one partial row per invoice and combines
them map-side before the shuffle.  Money is summed as an exact decimal so the
totals do not depend on partitioning.

The reference time ``Ref`` (the latest cleaned invoice time) is a one-row
aggregate over the customer rows, broadcast to every customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.functions import elapsed_days, exact_sum, money
from clvkit.operators.quantiles import exact_quantiles
from clvkit.sources.schemas import FS10

INF = float("inf")


def invoice_parts(clean: DataFrame, *keys: str) -> DataFrame:
    """Partial sums, counts and times of cleaned lines per ``keys`` and invoice."""
    amount = F.col("TotalAmount")
    return clean.groupBy(*keys, "Invoice").agg(
        F.sum(money(amount)).alias("_amount"),
        # Amounts beyond the exact decimal are added up as doubles.
        F.sum(F.when(money(amount).isNull(), amount)).alias("_large"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("InvoiceDate").alias("_first"),
        F.max("InvoiceDate").alias("_last"),
    )


def merge_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """One partial row per ``keys`` and invoice, from any number of them."""
    return parts.groupBy(*keys, "Invoice").agg(
        F.sum("_amount").alias("_amount"), F.sum("_large").alias("_large"), F.sum("_lines").alias("_lines"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
    )


def rollup_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Spend, line count, distinct invoices, first and last time per ``keys``; one part per invoice."""
    return parts.groupBy(*keys).agg(
        F.sum("_amount").alias("_amount"),
        F.sum("_large").alias("_large"),
        F.sum("_lines").alias("TotalTransactions"),
        F.count("Invoice").alias("NumberOfOrders"),
        F.min("_first").alias("FirstPurchase"),
        F.max("_last").alias("LastPurchase"),
    )


def customer_rollup(clean: DataFrame, customer: str = "CustomerID") -> DataFrame:
    """Per customer: spend, line count, distinct invoices, first and last time."""
    return rollup_parts(invoice_parts(clean, customer), customer)


def features_as_of(clean: DataFrame, dates: Sequence[str], customer: str = "CustomerID") -> DataFrame:
    """``AsOf`` and the customer features as they stood at the end of each date.

    Only lines before midnight after the date count, and recency runs up to that
    midnight.  Lines are summed once per invoice and period between two dates;
    only those sums are repeated for each later date.
    """
    ends = F.array(*[
        F.struct(F.lit(d).cast("date").alias("AsOf"), F.date_add(F.lit(d).cast("date"), 1).cast("timestamp_ntz").alias("_ref"))
        for d in sorted(dates)
    ])
    open_ends = F.size(F.filter(ends, lambda end: end["_ref"] > F.col("InvoiceDate")))
    parts = invoice_parts(clean.withColumn("_dates", open_ends).where("_dates > 0"), customer, "_dates")
    later = F.inline(F.slice(ends, -F.col("_dates"), F.col("_dates")))
    keys = (customer, "AsOf", "_ref")
    rollup = rollup_parts(merge_parts(parts.select("*", later), *keys), *keys)
    return add_rfm(rollup, customer, F.col("_ref"), keep=["AsOf"])


def spend_until_next(clean: DataFrame, dates: Sequence[str], customer: str = "CustomerID") -> DataFrame:
    """``AsOf``, customer and ``Actual``: spending after the end of each date until the end of the next one.

    ``dates`` are in order.  The last one has no rows, as its period is still open.
    """
    period = F.lit(None).cast("date")
    for start, end in zip(dates, dates[1:]):
        day = F.to_date("InvoiceDate")
        period = F.when((day > F.lit(start).cast("date")) & (day <= F.lit(end).cast("date")), F.lit(start).cast("date")).otherwise(period)
    lines = clean.select(period.alias("AsOf"), customer, "TotalAmount").where("AsOf is not null")
    return lines.groupBy("AsOf", customer).agg(exact_sum(F.col("TotalAmount")).alias("Actual"))


def add_rfm(rollup: DataFrame, customer: str = "CustomerID", as_of: Column | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """Recency, tenure, frequency and the derived customer features.

    ``as_of`` is the reference time of a rollup that holds no later purchase; by
    default it is the latest purchase time over all customers.  Day counts are
    whole elapsed days, rounded down.  Columns named in ``keep`` come first.
    """
    if as_of is None:
        ref = rollup.agg(F.max("LastPurchase").alias("_ref"))
        base = rollup.crossJoin(F.broadcast(ref))
    else:
        base = rollup.withColumn("_ref", as_of)
    spend = F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)) + F.coalesce(F.col("_large"), F.lit(0.0))
    tenure = elapsed_days(F.col("FirstPurchase"), F.col("LastPurchase")) + F.lit(1)
    return base.select(
        *keep,
        F.col(customer),
        spend.alias("TotalPurchaseAmount"),
        (spend / F.col("TotalTransactions")).alias("AvgOrderValue"),
        F.col("TotalTransactions").cast("bigint").alias("TotalTransactions"),
        F.col("NumberOfOrders").cast("bigint").alias("NumberOfOrders"),
        elapsed_days(F.col("LastPurchase"), F.col("_ref")).cast("bigint").alias("Recency"),
        tenure.cast("bigint").alias("Tenure"),
    ).select(
        "*",
        (F.col("NumberOfOrders") / F.col("Tenure")).alias("Frequency"),
        (F.col("Tenure") / F.greatest(F.col("NumberOfOrders"), F.lit(1))).alias("AvgDaysBetweenOrders"),
        F.col("TotalPurchaseAmount").alias("MonetaryValue"),
    )


def customer_features(clean: DataFrame, customer: str = "CustomerID") -> DataFrame:
    """One row per customer with recency, frequency and monetary features."""
    return add_rfm(customer_rollup(clean, customer), customer)


def clv_formula(aov: Column, orders: Column, tenure: Column, recency: Column) -> tuple[Column, Column]:
    """``(RecencyAdjusted, CLV)``.

    ``RecencyAdjusted`` is 1 where recency is exactly 0 (a fractional 0.4 is
    kept); ``CLV = AvgOrderValue x NumberOfOrders x (Tenure / RecencyAdjusted)``
    with a real division, NULL when any input is NULL.
    """
    adjusted = F.when(recency == 0, F.lit(1.0)).otherwise(recency.cast("double"))
    return adjusted, aov * orders * F.try_divide(tenure.cast("double"), adjusted)


def repair_infinite(df: DataFrame, value: str = "CLV") -> DataFrame:
    """Replace +/- infinite values by the median of all non-NaN values.

    The median includes the infinities themselves.  It is computed only over
    the value column, with the bounded exact-quantile operator, and only when
    an infinite value exists (one short scan decides).
    """
    if df.where(F.abs(F.col(value)) == F.lit(INF)).isEmpty():
        return df
    med = exact_quantiles(df, [], value, [0.5], ["_median"])
    return (
        df.crossJoin(F.broadcast(med))
        .withColumn(value, F.when(F.abs(F.col(value)) == F.lit(INF), F.col("_median")).otherwise(F.col(value)))
        .drop("_median")
    )


def label_customers(customers: DataFrame) -> DataFrame:
    """Add ``RecencyAdjusted`` (bigint) and ``CLV`` to customer features."""
    recency = F.col("Recency")
    adjusted = F.when(recency == 0, F.lit(1)).otherwise(recency).cast("bigint")
    clv = (
        F.col("AvgOrderValue")
        * F.col("NumberOfOrders")
        * (F.col("Tenure").cast("double") / adjusted.cast("double"))
    )
    labelled = customers.withColumn("RecencyAdjusted", adjusted).withColumn("CLV", clv)
    return repair_infinite(labelled, "CLV")


def add_orders_per_year(customers: DataFrame) -> DataFrame:
    """``TotalOrdersPerTenure = NumberOfOrders / (Tenure / 365.25)``."""
    return customers.withColumn(
        "TotalOrdersPerTenure",
        F.try_divide(F.col("NumberOfOrders").cast("double"), F.col("Tenure") / F.lit(365.25)),
    )


def candidate_features(labelled: DataFrame) -> DataFrame:
    """``CustomerID``, the ten candidate features and ``CLV`` of labelled customers."""
    return add_orders_per_year(labelled).select("CustomerID", *FS10, "CLV")
