"""Exact and approximate quantiles per group, without unbounded tasks.

Spark's ``percentile`` aggregate is exact but merges every distinct value of a
group into one buffer, so one huge group would land in a single task.
``exact_quantiles`` instead works in two passes:

1. per group: the value count ``n`` and, from a mergeable ``percentile_approx``
   sketch, a narrow bracket of values around each requested quantile;
2. values inside a bracket (or all values of a group with at most
   ``direct_limit`` rows) are collapsed to ``(value, count)`` pairs, ranked with a
   running count, and the order statistics at positions ``floor(p(n-1))`` and
   ``ceil(p(n-1))`` are picked and linearly interpolated.

The sketch guarantees a rank error of at most ``n / accuracy``; each bracket
spans four times that on either side, so it always holds the target order
statistics.  The result still checks this and fails the job rather than return
a wrong value.  Ties are collapsed before ranking, so a value repeated by a
third of all rows costs one row.

The interpolation is ``lo + (p(n-1) - floor(p(n-1))) * (hi - lo)``: the usual
"linear" quantile, with the median of an even count being the mean of the two
middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECT_LIMIT = 1_000_000
ACCURACY = 10_000


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    if keys:
        return left.join(right, list(keys), how)
    return left.crossJoin(F.broadcast(right))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    direct_limit: int = DIRECT_LIMIT,
    accuracy: int = ACCURACY,
    count_name: str | None = None,
) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per ``keys`` group.

    NULL and NaN values are ignored.  Returns one row per group that has at
    least one value, with a column per probability (``names``) and, if
    ``count_name`` is given, the number of values.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col("_v")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        v.isNotNull() & ~F.isnan(v)
    )

    spread = 4.0 / accuracy
    approx_probs: list[float] = []
    for p in probs:
        approx_probs += [max(0.0, p - spread), min(1.0, p + spread)]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", approx_probs, accuracy).alias("_b"),
    )
    big = F.col("_n") > F.lit(direct_limit)
    bounds = []
    for i in range(len(probs)):
        bounds += [
            F.when(big, F.col("_b")[2 * i]).alias(f"_lo{i}"),
            F.when(big, F.col("_b")[2 * i + 1]).alias(f"_hi{i}"),
        ]
    stats = stats.select(*keys, "_n", big.alias("_big"), *bounds)
    if keys:
        from clvkit.workspace import broadcast_if_small

        stats = broadcast_if_small(stats, df.sparkSession, "quantile-brackets")

    joined = _join(vals, stats, keys)
    below = joined.where("_big").groupBy(*keys).agg(
        *[F.count_if(v < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(len(probs))]
    )
    in_bracket = F.filter(
        F.array(*[F.when(v.between(F.col(f"_lo{i}"), F.col(f"_hi{i}")), F.lit(i)) for i in range(len(probs))]),
        lambda x: x.isNotNull(),
    )
    entries = joined.select(
        *keys, "_v", F.explode(F.when(F.col("_big"), in_bracket).otherwise(F.array(F.lit(-1)))).alias("_i")
    )
    dist = entries.groupBy(*keys, "_i", "_v").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dist = dist.withColumn("_cum", F.sum("_c").over(running))
    ranked = _join(_join(dist, stats.select(*keys, "_n", "_big"), keys), below, keys, "left")

    n = F.col("_n")
    aggs: list[Column] = [F.first("_n").alias("_n")]
    finals: list[Column] = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (n - 1).cast("double")
        k0 = F.floor(pos)
        k1 = F.ceil(pos)
        sel = (F.col("_i") == -1) | (F.col("_i") == i)
        base = F.coalesce(F.col(f"_below{i}"), F.lit(0))
        rank_end = base + F.col("_cum")
        aggs += [
            F.min(F.when(sel & (rank_end > k0), v)).alias(f"_v0_{i}"),
            F.min(F.when(sel & (rank_end > k1), v)).alias(f"_v1_{i}"),
            F.max(F.when(sel, base)).alias(f"_base{i}"),
            F.sum(F.when(sel, F.col("_c"))).alias(f"_cnt{i}"),
            F.first(pos).alias(f"_pos{i}"),
        ]
        lo, hi = F.col(f"_v0_{i}"), F.col(f"_v1_{i}")
        frac = F.col(f"_pos{i}") - F.floor(F.col(f"_pos{i}"))
        ok = (F.col(f"_base{i}") <= F.floor(F.col(f"_pos{i}"))) & (
            F.col(f"_base{i}") + F.col(f"_cnt{i}") > F.ceil(F.col(f"_pos{i}"))
        )
        q = F.when(~ok, F.raise_error(F.lit("quantile bracket missed its target"))).otherwise(
            F.when((lo == hi) | (frac == 0), lo).otherwise(lo + frac * (hi - lo))
        )
        finals.append(q.cast("double").alias(names[i]))
    out = ranked.groupBy(*keys).agg(*aggs)
    extra = [F.col("_n").alias(count_name)] if count_name else []
    return out.select(*keys, *extra, *finals)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch, rank error <= n/accuracy.

    One pass with map-side partial sketches; suited to tables far too large for
    exact order statistics.  NULL and NaN values are ignored.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    out = vals.groupBy(*keys).agg(F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
