"""Cancelled purchases taken back from the sales they belong to.

A return takes back units of its product that the customer bought before and has
not returned yet.  With S units sold and R asked back up to any moment, the units
that found no sale so far are the largest value of R - S seen until then (0 if
S was always enough).  Running sums and minima therefore serve all returns at
once.  They are taken within days first and then over the days, so a customer with
very many lines of one product does not have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.functions import exact_sum
from clvkit.operators.cleaning import REASONS
from clvkit.workspace import stage

ITEM = ["CustomerID", "StockCode"]


def sales_and_returns(annotated: DataFrame) -> DataFrame:
    """``CustomerID, StockCode, At, Price, Units`` of kept sales (units > 0) and of valid cancellations (units < 0)."""
    cancelled = (F.col("Reason") == REASONS[0]) & F.col("_cid").isNotNull() & F.col("_ts").isNotNull()
    returned = cancelled & (F.col("_qty") < 0) & (F.col("_price") > 0)
    return annotated.where(F.col("Reason").isNull() | returned).select(
        F.col("_cid").alias("CustomerID"), F.col("stock_code").alias("StockCode"), F.col("_ts").alias("At"),
        F.col("_price").alias("Price"), F.col("_qty").alias("Units"),
    )


def serve_returns(moves: DataFrame) -> DataFrame:
    """``CustomerID, Price, Asked, Matched`` of returns, equal ones together.

    ``Matched`` units were sold at or before the return and not taken back
    earlier.  Returns are served by time, then highest price first.  Those
    without a product match nothing.
    """
    spark, day = moves.sparkSession, F.to_date("At").alias("Day")
    refund = F.when(F.col("Units") < 0, F.col("Price")).alias("Refund")  # null for sales, which go first at equal times
    steps = moves.where("StockCode is not null").groupBy(*ITEM, day, "At", refund).agg(exact_sum(F.col("Units")).alias("Units"))
    in_day = Window.partitionBy(*ITEM, "Day").orderBy("At", F.col("Refund").desc_nulls_first())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("_left", F.sum("Units").over(so_far))
    steps = steps.withColumn("_low", F.min("_left").over(so_far)).withColumn("_low_before", F.lag("_low").over(in_day))
    steps = stage(steps, spark, "return-steps")

    days = steps.groupBy(*ITEM, "Day").agg(exact_sum(F.col("Units")).alias("_change"), F.min("_left").alias("_dip"))
    earlier = Window.partitionBy(*ITEM).orderBy("Day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_start", F.coalesce(F.sum("_change").over(earlier), F.lit(0.0)))
    days = days.withColumn("_lowest", F.least(F.lit(0.0), F.min(F.col("_start") + F.col("_dip")).over(earlier)))

    def short(low: str):
        """Units without a sale, as a negative number, once the day's lowest level is ``low``."""
        return F.least(F.col("_lowest"), F.col("_start") + F.col(low))

    served = steps.where("Refund is not null").join(days.drop("_change", "_dip"), [*ITEM, "Day"]).select(
        "CustomerID", F.col("Refund").alias("Price"), (-F.col("Units")).alias("Asked"),
        (short("_low") - short("_low_before") - F.col("Units")).alias("Matched"),
    )
    nameless = moves.where("StockCode is null and Units < 0").select("CustomerID", "Price", (-F.col("Units")).alias("Asked"), F.lit(0.0).alias("Matched"))
    return served.unionByName(nameless)


def net_customer_value(annotated: DataFrame) -> DataFrame:
    """``CustomerID, GrossSpend, Returned, Unmatched, NetSpend`` of every customer with sales.

    ``annotated`` holds parsed lines with the first cleaning rule they fail.
    ``Unmatched`` is the value of returned units whose sale is not in the data.
    """
    moves = stage(sales_and_returns(annotated), annotated.sparkSession, "sales-and-returns")
    gross = moves.where("Units > 0").groupBy("CustomerID").agg(exact_sum(F.col("Units") * F.col("Price")).alias("_gross"))
    back = serve_returns(moves).groupBy("CustomerID").agg(
        exact_sum(F.col("Matched") * F.col("Price")).alias("_returned"),
        exact_sum((F.col("Asked") - F.col("Matched")) * F.col("Price")).alias("_unmatched"),
    )
    returned, unmatched = (F.coalesce(c, F.lit(0.0)) for c in ("_returned", "_unmatched"))
    return gross.join(back, "CustomerID", "left").select(
        "CustomerID", F.round("_gross", 2).alias("GrossSpend"), F.round(returned, 2).alias("Returned"),
        F.round(unmatched, 2).alias("Unmatched"), F.round(F.col("_gross") - returned, 2).alias("NetSpend"),
    )
