"""Products bought together, counted over invoice baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.workspace import stage


def related_products(lines: DataFrame, min_support: int = 1000) -> DataFrame:
    """``StockCode, RelatedCode, Baskets, Confidence, Lift`` of products that share baskets.

    A basket is the set of products on one invoice.  Pairs are returned, in both
    directions, if one in ``min_support`` baskets or more holds both.  A product
    rarer than that can't be in such a pair and is left out first.  Pairs are
    made from one basket at a time and counted before they are shuffled, so a
    very common product fills no task.
    """
    spark = lines.sparkSession
    sold = lines.where("Invoice is not null").select("Invoice", "StockCode").distinct()
    sold = stage(sold, spark, "baskets")
    total = sold.select("Invoice").distinct().count()
    products = sold.where("StockCode is not null").groupBy("StockCode").agg(F.count(F.lit(1)).alias("_n"))
    # Few products are that frequent: at most min_support times the products of a mean basket.
    frequent = stage(products.where(F.col("_n") * min_support >= total), spark, "frequent-products")
    baskets = sold.join(F.broadcast(frequent.select("StockCode")), "StockCode").groupBy("Invoice").agg(
        F.sort_array(F.collect_list("StockCode")).alias("_codes")
    )
    firsts = baskets.select("_codes", F.posexplode("_codes").alias("_at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("_codes", F.col("_at") + 2, F.size("_codes"))).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("Baskets")).where(F.col("Baskets") * min_support >= total)
    way = lambda one, other: F.struct(F.col(one).alias("StockCode"), F.col(other).alias("RelatedCode"))
    both = F.inline(F.array(way("a", "b"), way("b", "a")))
    own = F.broadcast(frequent.withColumnRenamed("_n", "_own"))
    other = F.broadcast(frequent.select(F.col("StockCode").alias("RelatedCode"), F.col("_n").alias("_other")))
    confidence = F.col("Baskets") / F.col("_own")
    return shared.select("Baskets", both).join(own, "StockCode").join(other, "RelatedCode").select(
        "StockCode", "RelatedCode", "Baskets", confidence.alias("Confidence"), (confidence / (F.col("_other") / total)).alias("Lift")
    )
