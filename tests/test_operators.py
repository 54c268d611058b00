"""Properties of the building blocks, checked against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit.operators import segments, selection
from clvkit.operators.clustering import assign_clusters, kmeans_1d
from clvkit.operators.latest import latest_per_key, merge_latest, nulls_lowest
from clvkit.operators.quantiles import approx_quantiles, exact_quantiles
from clvkit.operators.rowindex import with_row_index
from clvkit.operators.sampling import assign_folds, holdout_split


def _values(spark, n, groups=3, seed=1, ties=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = f"g{i % groups}"
        v = float(rng.randint(0, 20)) if ties else rng.gauss(0, 100)
        rows.append((g, v if i % 17 else None))
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("direct_limit", [10, 1_000_000])
@pytest.mark.parametrize("ties", [False, True])
def test_exact_quantiles_match_numpy(spark, direct_limit, ties):
    df = _values(spark, 3000, ties=ties)
    probs = [0.0, 0.25, 0.3, 0.5, 0.8, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, direct_limit=direct_limit, accuracy=200).collect()}
    pdf = df.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.v.to_numpy(), probs, method="linear")
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want), rel=1e-12, abs=1e-9)


def test_global_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, [], "v", [0.5]).first()[0] == 2.5


def test_approx_quantiles_rank_error(spark):
    df = _values(spark, 5000, groups=1)
    vals = np.sort(df.toPandas().v.dropna().to_numpy())
    n = len(vals)
    r = approx_quantiles(df, ["g"], "v", [0.3, 0.8]).first()
    for p, v in ((0.3, r.q0), (0.8, r.q1)):
        assert (vals < v).sum() <= (p + 0.01) * n and (vals <= v).sum() >= (p - 0.01) * n


def test_latest_per_key_is_order_independent(spark):
    rows = [(k % 7, float(k % 5), float("nan") if k % 11 == 0 else float(k), f"x{k}") for k in range(200)]
    df = spark.createDataFrame(rows, "key long, t double, v double, p string")
    order = [F.col("t"), *nulls_lowest(F.col("v"))]
    whole = sorted(latest_per_key(df, ["key"], order).collect())
    a, b, c = df.randomSplit([1.0, 1.0, 1.0], seed=3)
    merged = merge_latest(merge_latest(merge_latest(None, c, ["key"], order), a, ["key"], order), b, ["key"], order)
    assert sorted(merged.collect()) == whole


def test_row_index_is_dense(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") * 3)
    idx = with_row_index(spark, df, "i").select("i").collect()
    assert sorted(r.i for r in idx) == list(range(1000))


def test_holdout_split_sizes_and_stability(spark):
    df = spark.range(0, 1003).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.Split for r in holdout_split(spark, df, "k").collect()}
    b = {r.k: r.Split for r in holdout_split(spark, df.repartition(5), "k").collect()}
    c = {r.k: r.Split for r in holdout_split(spark, df, "k", seed=7).collect()}
    assert sum(1 for s in a.values() if s == "test") == int(np.ceil(0.2 * 1003))
    assert a == b and a != c
    folds = assign_folds(spark, df, "k", 5).groupBy("Fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert sum(sizes) == 1003 and max(sizes) - min(sizes) <= 1


def test_thresholds_and_tiers_small(spark):
    df = spark.createDataFrame([("r", 1.0), ("r", 2.0), ("r", 3.0), ("r", 10.0), ("r", None), ("r", float("nan"))],
                               "run_id string, Predicted_CLV double")
    df = df.withColumn("Predicted_CLV", F.when(~F.isnan("Predicted_CLV"), F.col("Predicted_CLV")))
    th = segments.segment_thresholds(df).first()
    assert th.LowThreshold == pytest.approx(1.9) and th.HighThreshold == pytest.approx(5.8)
    tiers = [r.CLV_Segment for r in segments.percentile_segments(df).orderBy(F.col("Predicted_CLV").asc_nulls_first()).collect()]
    assert tiers == ["Low Value", "Low Value", "Low Value", "Medium Value", "Medium Value", "High Value"]


def test_equal_values_are_all_high_and_empty_tiers_listed(spark):
    df = spark.createDataFrame([("r", 5.0)] * 4, "run_id string, Predicted_CLV double")
    segs = segments.percentile_segments(df)
    dist = {r.CLV_Segment: r.Count for r in segments.segment_distribution(segs).collect()}
    assert dist == {"High Value": 4, "Medium Value": 0, "Low Value": 0}
    hist = segments.segment_histogram_local(segs).collect()
    assert len(hist) == 30 and sum(r.Count for r in hist) == 4
    assert next(r for r in hist if r.Bin == 1).BinLow == pytest.approx(4.5)


def test_histogram_counts_add_up(spark):
    df = _values(spark, 900, groups=2).withColumnRenamed("g", "run_id").withColumnRenamed("v", "Predicted_CLV")
    segs = segments.percentile_segments(df)
    for fn in (segments.segment_histogram_local, segments.segment_histogram_shared):
        counts = {(r.run_id, r.CLV_Segment): 0 for r in segs.select("run_id", "CLV_Segment").distinct().collect()}
        for r in fn(segs).collect():
            counts[(r.run_id, r.CLV_Segment)] += r.Count
        want = segs.where(F.col("Predicted_CLV").isNotNull()).groupBy("run_id", "CLV_Segment").count().collect()
        assert {(r.run_id, r.CLV_Segment): r["count"] for r in want} == counts


def test_f_scores_edge_cases(spark):
    rows = [(float(i), 3.0, 2.0 * i + 1.0, float(i % 3), float(i * i)) for i in range(20)]
    df = spark.createDataFrame(rows, "y double, const double, lin double, noise double, sq double")
    s = {r.Feature: r.Score for r in selection.f_scores(df, ["const", "lin", "noise", "sq"], "y").collect()}
    assert s["const"] == 0.0 and s["lin"] == pytest.approx(1.7976931348623157e308)
    assert 0 < s["noise"] < s["sq"]
    few = {r.Feature: r.Score for r in selection.f_scores(df.limit(2), ["lin"], "y").collect()}
    assert few["lin"] is None


def test_rank_tie_goes_to_later_feature(spark):
    scores = spark.createDataFrame([("a", 5.0, 0), ("b", 5.0 * (1 + 1e-12), 1), ("c", 1.0, 2)],
                                   "Feature string, Score double, Position int")
    ranks = {r.Feature: r.Rank for r in selection.rank_scores(scores, 1).collect()}
    assert ranks == {"b": 1, "a": 2, "c": 3}


def test_kmeans_names_follow_means(spark):
    rng = random.Random(5)
    rows = [("r", i, c + rng.uniform(-1, 1) * c / 100) for i, c in enumerate([10.0] * 50 + [1000.0] * 30 + [100000.0] * 5)]
    df = spark.createDataFrame(rows, "run_id string, CustomerID long, Predicted_CLV double")
    centres = kmeans_1d(spark, df, ["run_id"], "Predicted_CLV")
    clustered = assign_clusters(df, centres, ["run_id"], "Predicted_CLV").toPandas()
    groups = clustered.groupby("CLV_Cluster").Predicted_CLV
    assert sorted(groups.size()) == [5, 30, 50]
    ranges = sorted((g.min(), g.max()) for _, g in groups)
    assert ranges[0][1] < ranges[1][0] and ranges[1][1] < ranges[2][0]
    means = groups.mean()
    for v, c in zip(clustered.Predicted_CLV, clustered.CLV_Cluster):
        assert all(abs(v - means[c]) <= abs(v - m) for m in means)
