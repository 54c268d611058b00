"""Feature scaling and feature selection against a value label.

* ``standardize``: population z-scores from one aggregate, broadcast back as a
  single row (constant columns are divided by 1).
* ``f_scores``: univariate regression F-scores from one aggregate of central
  moments, one output row per feature.
* ``explained_by_earlier``: which features only repeat others.
* ``rank_scores``: descending ranks with a relative tie tolerance in which the
  later feature of the candidate list wins.
* ``recursive_elimination``: refits a regression forest and drops the least
  important feature until ``k`` remain.  Each fit is a distributed MLlib job on
  a staged input; only the feature importances reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DOUBLE = sys.float_info.max
TIE_TOLERANCE = 1e-9


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (), stats_from: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / population sd, with sd 0 replaced by 1.

    ``stats_from`` supplies the rows the mean and sd are taken from (for
    example a training part); by default ``df`` itself.
    """
    src = stats_from if stats_from is not None else df
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(F.col(c)).alias(f"_m{i}"), F.stddev_pop(F.col(c)).alias(f"_s{i}")]
    stats = src.agg(*aggs)
    joined = df.crossJoin(F.broadcast(stats))
    cols = [F.col(k) for k in keep]
    for i, c in enumerate(features):
        sd = F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))
        cols.append(((F.col(c) - F.col(f"_m{i}")) / sd).alias(c))
    return joined.select(*cols)


def f_scores(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """``Feature, Score, Position``: F = r^2 / (1 - r^2) x (n - 2) per feature.

    A constant feature or constant target scores 0, a perfect correlation the
    largest double, and every score is NULL for fewer than three rows.
    """
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n"), F.var_pop(y).alias("_vy")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.covar_pop(x, y).alias(f"_c{i}"), F.var_pop(x).alias(f"_v{i}")]
    moments = df.agg(*aggs)
    rows = []
    n = F.col("_n")
    for i, c in enumerate(features):
        vx, cxy = F.col(f"_v{i}"), F.col(f"_c{i}")
        r2 = (cxy * cxy) / (vx * F.col("_vy"))
        score = (
            F.when(n < 3, F.lit(None).cast("double"))
            .when((vx == 0) | (F.col("_vy") == 0), F.lit(0.0))
            .when(r2 >= 1, F.lit(MAX_DOUBLE))
            .otherwise(F.least(r2 / (F.lit(1.0) - r2) * (n - 2), F.lit(MAX_DOUBLE)))
        )
        rows.append(F.struct(F.lit(c).alias("Feature"), score.alias("Score"), F.lit(i).alias("Position")))
    return moments.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def explained_by_earlier(df: DataFrame, features: Sequence[str], limit: float = 0.999999) -> DataFrame:
    """``Feature, Explained, Redundant, Position``: what each feature adds to those kept before it.

    ``Explained`` is the share of the feature's variance that the best linear
    function of the features kept so far explains; at ``limit`` or above it the
    feature is redundant and not kept.  All covariances come from one aggregate,
    and a Cholesky factorisation that leaves out redundant features gives the
    shares, so only a small matrix reaches the driver.
    """
    x = [F.col(c).cast("double") for c in features]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    # Features of very different size are brought to unit scale first.
    scale = df.agg(*[F.max(F.abs(c)).alias(f"m{i}") for i, c in enumerate(x)]).first()
    unit = [c / F.lit(m) if m else c for c, m in zip(x, scale)]
    found = df.agg(*[F.covar_pop(unit[i], unit[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = {pair: value or 0.0 for pair, value in zip(pairs, found)}
    kept: list[int] = []
    factor: dict[tuple[int, int], float] = {}
    rows = []
    for i, name in enumerate(features):
        own, left = cov[i, i], cov[i, i]
        for at, j in enumerate(kept):
            shared = cov[i, j] - sum(factor[i, k] * factor[j, k] for k in kept[:at])
            factor[i, j] = shared / factor[j, j]
            left -= factor[i, j] ** 2
        explained = min(1.0, max(0.0, 1 - left / own)) if own > 0 else 1.0
        if explained < limit:
            factor[i, i] = left**0.5
            kept.append(i)
        rows.append((name, explained, explained >= limit, i))
    return df.sparkSession.createDataFrame(rows, "Feature string, Explained double, Redundant boolean, Position int")


def rank_scores(scores: DataFrame, k: int) -> DataFrame:
    """Add ``Rank`` (1..n, no gaps) and ``Selected`` (Rank <= k).

    Higher scores rank first; scores within a relative ``TIE_TOLERANCE`` count as
    equal, and among equal scores the later feature (greater ``Position``) wins.
    The input is one row per feature, so this works on a handful of rows.
    """
    a = scores.alias("a")
    b = scores.alias("b")
    sa, sb = F.col("a.Score"), F.col("b.Score")
    close = F.abs(sa - sb) <= F.lit(TIE_TOLERANCE) * F.greatest(F.abs(sa), F.abs(sb))
    both_null = sa.isNull() & sb.isNull()
    b_beats_a = (
        F.when(both_null, F.col("b.Position") > F.col("a.Position"))
        .when(sb.isNull(), F.lit(False))
        .when(sa.isNull(), F.lit(True))
        .when(close, F.col("b.Position") > F.col("a.Position"))
        .otherwise(sb > sa)
    )
    beaten = a.join(b, F.col("a.Feature") != F.col("b.Feature"), "left").groupBy(
        "a.Feature", "a.Score", "a.Position"
    ).agg(F.count_if(b_beats_a).alias("_beaten"))
    from pyspark.sql import Window

    order = Window.orderBy(F.col("_beaten"), F.col("Position").desc())
    ranked = beaten.withColumn("Rank", F.row_number().over(order).cast("int"))
    return ranked.select("Feature", "Score", "Position", "Rank", (F.col("Rank") <= k).alias("Selected"))


def recursive_elimination(
    spark: SparkSession,
    df: DataFrame,
    features: Sequence[str],
    target: str,
    k: int,
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    max_bins: int = 256,
) -> DataFrame:
    """``Feature, Ranking, Selected``: survivors rank 1, the first dropped ranks highest.

    Trees are bagged and binned in row order, so rows are sorted by their values
    first: the ranking does not depend on how ``df`` is laid out.
    """
    from pyspark.ml.feature import VectorAssembler

    from clvkit.operators.models import ForestParams, regression_forest, training_parts
    from clvkit.workspace import stage

    rows = stage(df.select(*features, F.col(target).cast("double").alias("label")), spark, "rfe-rows")
    parts = training_parts(rows.count(), spark.sparkContext.defaultParallelism)
    data = stage(rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns), spark, "rfe-input")
    remaining = list(features)
    dropped: list[str] = []
    while len(remaining) > k:
        assembled = VectorAssembler(inputCols=remaining, outputCol="features").transform(data)
        forest = regression_forest(ForestParams(num_trees, max_depth, seed, max_bins)).fit(assembled)
        imp = forest.featureImportances.toArray()
        worst = min(range(len(remaining)), key=lambda i: (imp[i], i))
        dropped.append(remaining.pop(worst))
    ranking = {f: 1 for f in remaining}
    for i, f in enumerate(reversed(dropped)):
        ranking[f] = i + 2
    rows = [(f, ranking[f], ranking[f] == 1, pos) for pos, f in enumerate(features)]
    return spark.createDataFrame(rows, "Feature string, Ranking bigint, Selected boolean, Position int")
