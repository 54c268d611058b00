"""Percentile value tiers and the reports built on them.

All reports take a scored table with a group key (by default ``run_id``), a
value column and a tier column, and aggregate per group and tier.  Quantiles
use the bounded exact operator; shares use a per-group total joined back, never
a window over customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.functions import exact_mean, exact_sum, money, round_half_even
from clvkit.operators.quantiles import exact_quantiles
from clvkit.sources.schemas import TIERS
from clvkit.workspace import broadcast_if_small

LOW_Q = 0.3
HIGH_Q = 0.8
BINS = 30


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    if keys:
        return left.join(right, list(keys), how)
    return left.crossJoin(F.broadcast(right))


def segment_thresholds(
    scored: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    low: float = LOW_Q,
    high: float = HIGH_Q,
) -> DataFrame:
    """Exact interpolated ``low`` and ``high`` quantiles per group.

    Every group appears; its thresholds are NULL when it has no value.
    """
    keys = list(keys)
    q = exact_quantiles(scored, keys, value, [low, high], ["LowThreshold", "HighThreshold"])
    if not keys:
        return q
    groups = scored.select(*keys).distinct()
    return groups.join(q, keys, "left")


def tier_of(value: F.Column, low: F.Column, high: F.Column) -> F.Column:
    """High at or above ``high``, Medium at or above ``low``, otherwise Low.

    Ties at a threshold go up; a NULL value is Low.
    """
    return (
        F.when(value >= high, F.lit(TIERS[0]))
        .when(value >= low, F.lit(TIERS[1]))
        .otherwise(F.lit(TIERS[2]))
    )


def percentile_segments(
    scored: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    low: float = LOW_Q,
    high: float = HIGH_Q,
    out: str = "CLV_Segment",
) -> DataFrame:
    """Add the tier column from the group's own percentile cut points."""
    keys = list(keys)
    th = segment_thresholds(scored, keys, value, low, high)
    if keys:
        th = broadcast_if_small(th, scored.sparkSession, "thresholds")
    joined = _join(scored, th, keys, "left")
    return joined.withColumn(
        out, tier_of(F.col(value), F.col("LowThreshold"), F.col("HighThreshold"))
    ).drop("LowThreshold", "HighThreshold")


def _all_tiers(spark: SparkSession, groups: DataFrame, tier_col: str) -> DataFrame:
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], f"{tier_col} string, _tier_order int")
    return groups.crossJoin(F.broadcast(tiers))


def segment_distribution(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Count, share and mean value of each of the three tiers, empty tiers too."""
    keys = list(keys)
    spark = segs.sparkSession
    counts = segs.groupBy(*keys, tier).agg(
        F.count(F.lit(1)).alias("Count"), exact_mean(F.col(value)).alias("Mean")
    )
    totals = segs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    grid = _all_tiers(spark, totals, tier)
    out = grid.join(counts, [*keys, tier], "left")
    return out.select(
        *keys,
        tier,
        F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
        (F.coalesce(F.col("Count"), F.lit(0)) / F.col("_rows") * F.lit(100.0)).alias("Percentage"),
        F.col("Mean"),
    )


def _value_stats(segs: DataFrame, keys: list[str], value: str) -> DataFrame:
    """count, mean, std, min, max, sum of non-NULL values and row count per group."""
    v = F.col(value)
    return segs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(v).alias("_count"),
        exact_mean(v).alias("_mean"),
        F.stddev_samp(v).alias("_std"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        exact_sum(v).alias("_sum"),
    )


def _with_median(segs: DataFrame, stats: DataFrame, keys: list[str], value: str) -> DataFrame:
    med = exact_quantiles(segs, keys, value, [0.5], ["_median"])
    return stats.join(med, keys, "left")


def segment_stats(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Per group and tier present: count, mean, median, sample std, min, max, sum."""
    keys = [*keys, tier]
    st = _with_median(segs, _value_stats(segs, keys, value), keys, value)
    return st.select(
        *keys,
        F.col("_count").cast("bigint").alias("count"),
        F.col("_mean").alias("mean"),
        F.col("_median").alias("median"),
        F.col("_std").alias("std"),
        F.col("_min").alias("min"),
        F.col("_max").alias("max"),
        F.when(F.col("_count") > 0, F.col("_sum")).alias("sum"),
    )


def rounded_stats(stats: DataFrame, digits: int = 2) -> DataFrame:
    """Round every statistic except ``count`` half-even for presentation."""
    cols = []
    for c in stats.columns:
        if c in ("mean", "median", "std", "min", "max", "sum"):
            cols.append(round_half_even(F.col(c), digits).alias(c))
        else:
            cols.append(F.col(c))
    return stats.select(*cols)


def segment_value_share(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Total value per tier and its percentage of the group's total."""
    keys = list(keys)
    per_tier = segs.groupBy(*keys, tier).agg(F.coalesce(exact_sum(F.col(value)), F.lit(0.0)).alias("Total"))
    totals = segs.groupBy(*keys).agg(exact_sum(F.col(value)).alias("_total"))
    out = _join(per_tier, totals, keys)
    return out.select(
        *keys,
        tier,
        "Total",
        (F.try_divide(F.col("Total"), F.when(F.col("_total") != 0, F.col("_total"))) * F.lit(100.0)).alias(
            "SharePct"
        ),
    )


def segment_profiles(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Size, share of customers, value statistics and contribution per tier."""
    keys = list(keys)
    gk = [*keys, tier]
    st = _with_median(segs, _value_stats(segs, gk, value), gk, value)
    totals = segs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_group_rows"), exact_sum(F.col(value)).alias("_group_total")
    )
    out = _join(st, totals, keys)
    total = F.when(F.col("_group_total") != 0, F.col("_group_total"))
    return out.select(
        *keys,
        F.col(tier).alias("Segment"),
        F.col("_rows").cast("bigint").alias("Customer_Count"),
        (F.col("_rows") / F.col("_group_rows") * F.lit(100.0)).alias("Percentage_of_Total"),
        F.col("_mean").alias("Avg_CLV"),
        F.col("_median").alias("Median_CLV"),
        F.col("_min").alias("Min_CLV"),
        F.col("_max").alias("Max_CLV"),
        F.when(F.col("_count") > 0, F.col("_sum")).alias("Total_CLV"),
        (F.try_divide(F.col("_sum"), total) * F.lit(100.0)).alias("CLV_Contribution"),
    )


def segment_strategies(profiles: DataFrame, playbook: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per present tier and playbook action, numbered from 1."""
    keys = list(keys)
    book = playbook.select(
        F.col("segment").alias("Segment"),
        F.col("description").alias("Description"),
        F.posexplode("actions").alias("_pos", "Action"),
    )
    joined = profiles.select(*keys, "Segment", "Customer_Count", "Avg_CLV").join(book, "Segment")
    return joined.select(
        *keys,
        "Segment",
        "Description",
        (F.col("_pos") + 1).cast("int").alias("ActionNo"),
        "Action",
        "Customer_Count",
        "Avg_CLV",
    )


def segment_summary(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
    customer: str = "CustomerID",
) -> DataFrame:
    """Customers with an id, mean and total value per tier, rounded to cents."""
    keys = [*keys, tier]
    v = F.col(value)
    return segs.groupBy(*keys).agg(
        F.count(customer).alias("Customers"),
        round_half_even(exact_mean(v)).alias("MeanCLV"),
        F.when(F.count(v) > 0, round_half_even(exact_sum(v))).alias("TotalCLV"),
    )


def segment_box_stats(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count per group and tier."""
    gk = [*keys, tier]
    vals = segs.where(F.col(value).isNotNull())
    q = exact_quantiles(vals, gk, value, [0.25, 0.5, 0.75], ["Q1", "Median", "Q3"])
    q = broadcast_if_small(q.withColumn("_iqr", F.col("Q3") - F.col("Q1")), segs.sparkSession, "box-quartiles")
    joined = vals.join(q, gk)
    v = F.col(value)
    lo_fence = F.col("Q1") - F.lit(1.5) * F.col("_iqr")
    hi_fence = F.col("Q3") + F.lit(1.5) * F.col("_iqr")
    # A whisker ends at the last value inside its fence, so outliers are the values outside the fences.
    whiskers = joined.groupBy(*gk).agg(
        F.min(F.when(v >= lo_fence, v)).alias("LowWhisker"),
        F.max(F.when(v <= hi_fence, v)).alias("HighWhisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("Outliers"),
    )
    return q.join(whiskers, gk).select(
        *gk, "Q1", "Median", "Q3", "LowWhisker", "HighWhisker", F.col("Outliers").cast("bigint")
    )


def _bin_of(v: F.Column, lo: F.Column, w: F.Column, bins: int) -> F.Column:
    """Bin 1..bins with ``lo + (b-1)w <= v < lo + bw``; the top edge joins bin ``bins``."""
    guess = F.floor((v - lo) / w).cast("int") + F.lit(1)
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    down = F.when((guess > 1) & (v < lo + (guess - 1) * w), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (v >= lo + down * w), down + 1).otherwise(down)
    return up


def _histogram(vals: DataFrame, range_keys: list[str], count_keys: list[str], value: str, bins: int) -> DataFrame:
    v = F.col(value)
    rng = vals.groupBy(*range_keys).agg(F.min(v).alias("_lo0"), F.max(v).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(
        *range_keys,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    rng = broadcast_if_small(rng, vals.sparkSession, "histogram-ranges")
    binned = vals.join(rng, range_keys).withColumn("Bin", _bin_of(v, F.col("_lo"), F.col("_w"), bins))
    counts = binned.groupBy(*count_keys, "Bin").agg(F.count(F.lit(1)).alias("Count"))
    present = vals.select(*count_keys).distinct().join(rng, range_keys)
    grid = present.withColumn("Bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, [*count_keys, "Bin"], "left")
    return out.select(
        *count_keys,
        F.col("Bin").cast("int").alias("Bin"),
        (F.col("_lo") + (F.col("Bin") - 1) * F.col("_w")).alias("BinLow"),
        (F.col("_lo") + F.col("Bin") * F.col("_w")).alias("BinHigh"),
        F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
    )


def segment_histogram_local(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
    bins: int = BINS,
) -> DataFrame:
    """Equal-width bins over each tier's own value range; empty bins included."""
    gk = [*keys, tier]
    vals = segs.where(F.col(value).isNotNull()).select(*gk, value)
    return _histogram(vals, gk, gk, value, bins)


def segment_histogram_shared(
    segs: DataFrame,
    keys: Sequence[str] = ("run_id",),
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
    bins: int = BINS,
) -> DataFrame:
    """Equal-width bins over the whole group's range, counted per tier."""
    keys = list(keys)
    vals = segs.where(F.col(value).isNotNull()).select(*keys, tier, value)
    return _histogram(vals, keys, [*keys, tier], value, bins)


def run_order(segs: DataFrame, run: str = "run_id") -> DataFrame:
    """``run`` and ``PreviousRun`` for every run but the first; one row per run."""
    runs = segs.select(run).distinct()
    return runs.withColumn("PreviousRun", F.lag(run).over(Window.orderBy(run))).where(F.col("PreviousRun").isNotNull())


def value_drift(
    segs: DataFrame,
    run: str = "run_id",
    customer: str = "CustomerID",
    value: str = "Predicted_CLV",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Value and tier of every customer scored in two consecutive runs, and whether the value falls."""
    order = broadcast_if_small(run_order(segs, run), segs.sparkSession, "run-order")
    now = segs.select(run, customer, value, F.col(tier).alias("ToSegment")).join(order, run)
    before = segs.select(
        F.col(run).alias("PreviousRun"), customer, F.col(value).alias("PreviousCLV"), F.col(tier).alias("FromSegment")
    )
    change = F.col(value) - F.col("PreviousCLV")
    return now.join(before, ["PreviousRun", customer]).withColumn("Change", F.when(~F.isnan(change), change)).select(
        run, "PreviousRun", customer, "PreviousCLV", value, "Change", "FromSegment", "ToSegment",
        F.coalesce(F.col("Change") < 0, F.lit(False)).alias("Falling"),
    )


def tier_migration(
    segs: DataFrame,
    run: str = "run_id",
    customer: str = "CustomerID",
    tier: str = "CLV_Segment",
) -> DataFrame:
    """Customers moving between tiers from each run to the next, all 9 pairs."""
    spark = segs.sparkSession
    ordered = run_order(segs, run)
    moved = value_drift(segs, run, customer, tier=tier).groupBy(run, "FromSegment", "ToSegment").agg(
        F.count(F.lit(1)).alias("Count")
    )
    tiers = spark.createDataFrame([(t,) for t in TIERS], "t string")
    grid = (
        ordered.crossJoin(F.broadcast(tiers.withColumnRenamed("t", "FromSegment")))
        .crossJoin(F.broadcast(tiers.withColumnRenamed("t", "ToSegment")))
    )
    out = grid.join(moved, [run, "FromSegment", "ToSegment"], "left")
    return out.select(
        run, "PreviousRun", "FromSegment", "ToSegment",
        F.coalesce(F.col("Count"), F.lit(0)).cast("bigint").alias("Count"),
    )


def tier_revenue(segs: DataFrame, clean: DataFrame, tier: str = "CLV_Segment") -> DataFrame:
    """Actual cleaned spend of each tier's customers.

    Lines are rolled up per customer before the join, so the join sees one row
    per buyer however many lines a customer has.
    """
    per_buyer = clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(money(F.col("TotalAmount"))).alias("_rev"),
        F.sum(F.when(money(F.col("TotalAmount")).isNull(), F.col("TotalAmount"))).alias("_large")
    )
    keyed = segs.select(F.col("CustomerID").cast("string").alias("_cid"), tier)
    joined = keyed.join(per_buyer, keyed["_cid"] == per_buyer["CustomerID"], "left")
    return joined.groupBy(tier).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count("CustomerID").alias("Buyers"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("Lines"),
        (F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("_large"), F.lit(0.0))).alias("Revenue"),
    ).select(tier, F.col("Customers").cast("bigint"), F.col("Buyers").cast("bigint"), "Lines", "Revenue")
