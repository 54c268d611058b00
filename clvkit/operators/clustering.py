"""One-dimensional K-means of a value column, per group, best of several starts.

Every group (for example every scoring run) and every start iterate together:
one Lloyd step is one distributed aggregation over the group's distinct values
(weighted by how often each occurs, so ties cost one row) joined to a
broadcast table of current centres.  That table has ``groups x starts`` rows
and is the only thing that reaches the driver between steps.

Starts are seeded: start ``s`` takes its initial centres at seeded random
quantiles of the group's values (from a mergeable sketch).  A cluster that
empties is moved to the value farthest from its centre, so a group with at
least ``k`` distinct values ends with ``k`` non-empty clusters.  The start with
the least within-cluster sum of squares wins.  Clusters are numbered by
ascending centre, so in one dimension every cluster is a contiguous range.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.workspace import stage


def _nearest(v, centres: list) -> F.Column:
    """Index of the nearest centre; the lower index wins a tie."""
    best = F.lit(0)
    best_d = F.abs(v - centres[0])
    for j in range(1, len(centres)):
        d = F.abs(v - centres[j])
        best = F.when(d < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_1d(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int = 3,
    starts: int = 10,
    seed: int = 42,
    max_iter: int = 1000,
) -> DataFrame:
    """Best centres per group: ``keys, Cluster (0..k-1, ascending), Center``."""
    keys = list(keys)
    v = F.col(value)
    weighted = stage(
        df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w")),
        spark, "kmeans-values",
    )
    rng = random.Random(seed)
    probs = [sorted(rng.random() for _ in range(k)) for _ in range(starts)]
    flat = [p for ps in probs for p in ps]
    sketch = weighted.groupBy(*keys).agg(F.percentile_approx(value, flat, 10_000).alias("_q")).collect()
    centres: dict[tuple, list[list[float]]] = {}
    for row in sketch:
        g = tuple(row[c] for c in keys)
        q = row["_q"]
        centres[g] = [[float(q[s * k + j]) for j in range(k)] for s in range(starts)]

    costs: dict[tuple, list[float]] = {}
    for _ in range(max_iter):
        table = _centre_table(spark, weighted, keys, centres, k)
        step = _lloyd_step(weighted, table, keys, value, k).collect()
        moved = False
        new: dict[tuple, list[list[float]]] = {g: [list(c) for c in cs] for g, cs in centres.items()}
        costs = {g: [0.0] * starts for g in centres}
        stats: dict[tuple, dict] = {}
        for r in step:
            g = tuple(r[c] for c in keys)
            stats[(g, r["_start"])] = r
        for (g, s), r in stats.items():
            costs[g][s] = float(r["_cost"])
            cs = centres[g][s]
            for j in range(k):
                wsum = r[f"_w{j}"]
                if wsum:
                    c = float(r[f"_s{j}"]) / float(wsum)
                else:
                    c = float(r["_far"]) if r["_far"] is not None else cs[j]
                if abs(c - cs[j]) > 1e-12 * (1.0 + abs(cs[j])):
                    moved = True
                new[g][s][j] = c
        centres = {g: [sorted(cs) for cs in css] for g, css in new.items()}
        if not moved:
            break
    else:
        if centres:
            raise RuntimeError(f"k-means centres still move after {max_iter} steps")

    rows = []
    for g, css in centres.items():
        best = min(range(starts), key=lambda s: (costs.get(g, [0.0] * starts)[s], s))
        for j, c in enumerate(sorted(css[best])):
            rows.append((*g, j, float(c)))
    schema = ", ".join([f"`{c}` {weighted.schema[c].dataType.simpleString()}" for c in keys] + ["Cluster int", "Center double"])
    return spark.createDataFrame(rows, schema)


def _centre_table(spark: SparkSession, weighted: DataFrame, keys: list[str], centres: dict, k: int) -> DataFrame:
    rows = []
    for g, css in centres.items():
        for s, cs in enumerate(css):
            rows.append((*g, s, *[float(c) for c in cs]))
    key_types = [weighted.schema[c].dataType.simpleString() for c in keys]
    schema = ", ".join([f"`{c}` {t}" for c, t in zip(keys, key_types)] + ["_start int"] + [f"_c{j} double" for j in range(k)])
    return spark.createDataFrame(rows, schema)


def _lloyd_step(weighted: DataFrame, table: DataFrame, keys: list[str], value: str, k: int) -> DataFrame:
    """Per group and start: weighted sums per nearest centre, cost, farthest value."""
    cs = [F.col(f"_c{j}") for j in range(k)]
    # One row per group and start: bounded by groups x starts, never by the data.
    joined = weighted.join(F.broadcast(table), keys) if keys else weighted.crossJoin(F.broadcast(table))
    v = F.col(value).cast("double")
    near = _nearest(v, cs)
    own = F.element_at(F.array(*cs), near + 1)
    d = F.abs(v - own)
    w = F.col("_w")
    with_near = joined.select(*keys, "_start", v.alias("_v"), w, near.alias("_near"), d.alias("_d"))
    aggs = [
        F.sum(F.col("_w") * F.col("_d") * F.col("_d")).alias("_cost"),
        F.max_by("_v", "_d").alias("_far"),
    ]
    for j in range(k):
        hit = F.col("_near") == j
        aggs += [
            F.sum(F.when(hit, F.col("_w") * F.col("_v"))).alias(f"_s{j}"),
            F.sum(F.when(hit, F.col("_w"))).alias(f"_w{j}"),
        ]
    return with_near.groupBy(*keys, "_start").agg(*aggs)


def assign_clusters(df: DataFrame, centres: DataFrame, keys: Sequence[str], value: str, out: str = "CLV_Cluster",
                    k: int = 3) -> DataFrame:
    """Label each row with its nearest centre's cluster number (NULL value: NULL)."""
    keys = list(keys)
    wide = centres.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("Cluster", "Center"))).alias("_cs"))
    # One row per group holding k centres: bounded by the group count.
    joined = df.join(F.broadcast(wide), keys, "left") if keys else df.crossJoin(F.broadcast(wide))
    v = F.col(value)
    best = F.lit(None).cast("int")
    best_d = F.lit(None).cast("double")
    for j in range(k):
        c = F.element_at(F.col("_cs"), j + 1)
        d = F.abs(v - c["Center"])
        better = c.isNotNull() & (best_d.isNull() | (d < best_d))
        best = F.when(better, c["Cluster"]).otherwise(best)
        best_d = F.when(better, d).otherwise(best_d)
    return joined.withColumn(out, F.when(v.isNotNull() & ~F.isnan(v), best)).drop("_cs")
