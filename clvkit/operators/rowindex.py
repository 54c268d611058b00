"""Consecutive row numbers 0..n-1 without a single-partition window.

``monotonically_increasing_id`` packs the partition number into the upper bits
and the position within the partition into the lower 33 bits.  Counting the
rows of each partition (one small row per partition) and adding the running
offset of earlier partitions gives dense, global row numbers.  The input is
staged first so that the numbering is computed once and stays fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.workspace import stage

_LOW_BITS = (1 << 33) - 1


def with_row_index(
    spark: SparkSession,
    df: DataFrame,
    name: str = "row_index",
    order_by: list | None = None,
) -> DataFrame:
    """Add ``name``: 0..n-1 in input order, or in ``order_by`` order.

    With ``order_by`` the rows are range-partitioned and sorted (a distributed
    sort, not a single task); the order columns should be unique.
    """
    if order_by:
        df = df.orderBy(*order_by)
    tagged = stage(df.withColumn("_mid", F.monotonically_increasing_id()), spark, "row-index")
    part = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per input partition: bounded by the partition count, not the data.
    indexed = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return indexed.withColumn(
        name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    ).drop("_mid", "_part", "_offset")
