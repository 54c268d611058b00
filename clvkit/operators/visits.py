"""Who bought when: stored summaries per day, and cohorts by first purchase.

A day's summary is a theta sketch of its customers.  Sketches of any days can be
merged, and two merged ones intersected, so distinct and returning customers of
any period are estimated without reading the lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvkit.functions import money

#: 2 ** 14 entries a sketch: exact up to that many customers, beyond it a standard error of 0.8%.
SKETCH_BITS = 14


def daily_customers(lines: DataFrame) -> DataFrame:
    """``Day`` and ``Buyers``, a sketch of the day's distinct customers."""
    day = F.col("InvoiceDate").cast("date").alias("Day")
    return lines.groupBy(day).agg(F.theta_sketch_agg("CustomerID", F.lit(SKETCH_BITS)).alias("Buyers"))


def _counts(period: Column, before: Column) -> tuple[Column, Column]:
    """Customers of the period and those among them who are in ``before``, a sketch or null."""
    customers = F.theta_sketch_estimate(period)
    returning = F.coalesce(F.theta_sketch_estimate(F.theta_intersection(period, before)), F.lit(0))
    return customers.cast("bigint").alias("Customers"), F.least(customers, returning).cast("bigint").alias("Returning")


def customers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """One row: ``Customers`` from ``first`` to ``last`` (days, inclusive) and how many bought before."""
    day, bits = F.col("Day"), F.lit(SKETCH_BITS)
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    merged = daily.where(day <= end).agg(
        F.theta_union_agg(F.when(day >= start, F.col("Buyers")), bits).alias("_period"),
        F.theta_union_agg(F.when(day < start, F.col("Buyers")), bits).alias("_before"),
    )
    return merged.select(*_counts(F.col("_period"), F.col("_before")))


def customers_by_months(daily: DataFrame) -> DataFrame:
    """``FromMonth, ToMonth, Customers, Returning`` for every pair of months with purchases.

    Windows here run over months, of which there are few.
    """
    bits, running = F.lit(SKETCH_BITS), Window.unboundedPreceding
    months = daily.groupBy(F.trunc("Day", "month").alias("Month")).agg(F.theta_union_agg("Buyers", bits).alias("Buyers"))
    before = F.theta_union_agg("Buyers", bits).over(Window.orderBy("Month").rowsBetween(running, -1))
    starts = months.select(F.col("Month").alias("FromMonth"), before.alias("_before"))
    ends = months.select(F.col("Month").alias("ToMonth"), "Buyers")
    period = F.theta_union_agg("Buyers", bits).over(Window.partitionBy("FromMonth").orderBy("ToMonth").rowsBetween(running, 0))
    pairs = starts.join(F.broadcast(ends), F.col("FromMonth") <= F.col("ToMonth")).withColumn("_period", period)
    # The first month has nothing before it.
    known = F.when(F.col("FromMonth") > F.min("FromMonth").over(Window.partitionBy()), F.col("_before"))
    return pairs.select("FromMonth", "ToMonth", "_period", known.alias("_before")).select(
        "FromMonth", "ToMonth", *_counts(F.col("_period"), F.col("_before"))
    )


def spend_by_cohort(monthly: DataFrame) -> DataFrame:
    """Return and spending of customers by the month of their first purchase.

    ``monthly`` has ``CustomerID``, ``Month`` and ``Amount`` (decimal), one row
    per customer and month.  Months without purchases have rows too.
    """
    first = monthly.groupBy("CustomerID").agg(F.min("Month").alias("Cohort"))
    number = F.months_between("Month", "Cohort").cast("int").alias("MonthNumber")
    active = monthly.join(first, "CustomerID").groupBy("Cohort", number).agg(
        F.count(F.lit(1)).alias("Active"), F.sum("Amount").alias("_revenue")
    )
    sizes = first.groupBy("Cohort").agg(F.count(F.lit(1)).alias("Customers"))
    last = monthly.agg(F.max("Month").alias("_last"))
    months = F.explode(F.sequence(F.lit(0), F.months_between("_last", "Cohort").cast("int"))).alias("MonthNumber")
    grid = sizes.crossJoin(F.broadcast(last)).select("Cohort", "Customers", months)
    rows = grid.join(active, ["Cohort", "MonthNumber"], "left")
    total = F.sum("_revenue").over(Window.partitionBy("Cohort").orderBy("MonthNumber").rowsBetween(Window.unboundedPreceding, 0))
    here = F.coalesce("Active", F.lit(0))
    return rows.select(
        "Cohort", "MonthNumber", "Customers", here.alias("Active"), (here / F.col("Customers") * 100).alias("RetentionPct"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("Revenue"),
        (total.cast("double") / F.col("Customers")).alias("ValuePerCustomer"),
    )


def revenue_cube(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Revenue, lines and distinct customers by ``columns`` and all their subsets.

    ``parts`` has one row per combination of ``columns`` and ``CustomerID``, with
    ``Amount`` (decimal) and ``Lines``.  Customers are kept apart in a first
    aggregation and counted in a second one, so none is a distinct count.
    """
    n = len(columns)
    sets = [[c for k, c in enumerate(columns) if which >> k & 1] for which in range(2**n)]
    grouping = F.grouping_id().alias("_grouping")
    single = parts.groupingSets([[*s, "CustomerID"] for s in sets], *columns, "CustomerID").agg(
        grouping, F.sum("Amount").alias("Amount"), F.sum("Lines").alias("Lines")
    )
    # The grouping number has a bit for each column that is summed over, the first column's bit highest.
    named = F.array_compact(F.array(*[
        F.when(F.col("_grouping").bitwiseAND(F.lit(1 << (n - k))) == 0, F.lit(c)) for k, c in enumerate(columns)
    ]))
    return single.groupBy("_grouping", *columns).agg(
        F.sum("Amount").cast("double").alias("Revenue"), F.sum("Lines").alias("Lines"), F.count(F.lit(1)).alias("Customers")
    ).select(F.array_join(named, ",").alias("GroupedBy"), *columns, "Revenue", "Lines", "Customers")


def amount_by(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """``Amount`` and ``Lines`` of cleaned lines per ``keys``, summed exactly."""
    return lines.groupBy(*keys).agg(F.sum(money(F.col("TotalAmount"))).alias("Amount"), F.count(F.lit(1)).alias("Lines"))
