"""Hard negatives of anchor vectors, with exact scores from float32 matrix products.

Vectors are turned to whole numbers.  Their inner products are computed modulo
several small primes: the remainders are so small that a float32 product of
matrices holds every sum exactly, and the remainders of a score under all primes
give back the signed score (Chinese remainder theorem).

Anchors and rows are dealt into blocks, and each task scores one block of
anchors against one block of rows.  It returns only the best few rows of each
anchor, so what is merged afterwards grows with the anchors and not with pairs.
A first pass finds each anchor's positives, a second one the negatives within
the window below each positive's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvkit.llm.storage import settled

SCALE = 256
#: Below 1024, 64 products of two remainders add up to less than 2 ** 24, which float32 holds exactly.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
EXACT_TERMS = 64
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 16_384
#: Least rows of a block, and anchors and rows that are scored at once inside a task.
LEAST_ROWS = 1024
TILE = (256, 4096)
_LOWEST = np.iinfo(np.int64).min


def primes_needed(bound: float) -> tuple[int, ...]:
    """The fewest primes that tell all whole numbers from ``-bound`` to ``bound`` apart."""
    if bound >= 2**62:
        raise ValueError(f"scores of up to {bound:.3g} may not fit in 64 bits; use a smaller scale")
    return next(PRIMES[:k] for k in range(1, len(PRIMES) + 1) if math.prod(PRIMES[:k]) > 2 * bound + 1)


def remainders(values: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """``values`` modulo each prime, nearest to zero, as float32."""
    return [(values - p * np.rint(values / p)).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two matrices, given as remainders, as 64-bit integers."""
    total, weight = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes):
        rest = np.zeros(total.shape, np.int64)
        for at in range(0, a.shape[1], EXACT_TERMS):
            rest += (a[:, at : at + EXACT_TERMS] @ b[:, at : at + EXACT_TERMS].T).astype(np.int64)
        digit = (rest - total) % p * pow(weight, -1, p) % p
        total += np.where(digit > p // 2, digit - p, digit) * weight
        weight *= p
    return total


def best_columns(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row; smaller column ids win ties."""
    if scores.shape[1] > k:
        ranked = np.where(allowed, scores, _LOWEST)
        allowed = allowed & (scores >= np.partition(ranked, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


class _Block:
    """Rows of one block by label, then id, with their vectors as remainders."""

    def __init__(self, rows: pd.DataFrame, width: int, scale: int, primes: tuple[int, ...]):
        self.rows = rows.sort_values(["id", "label"]).drop_duplicates("id").sort_values(["label", "id"])
        self.ids, self.labels = self.rows["id"].to_numpy(), self.rows["label"].to_numpy()
        vectors = np.zeros((len(self.rows), width))
        for k, vector in enumerate(self.rows["vector"]):
            vectors[k, : len(vector)] = vector
        self.parts, self.primes = remainders(np.floor(vectors * scale), primes), primes

    def of_label(self, label) -> tuple[int, int]:
        return np.searchsorted(self.labels, label, "left"), np.searchsorted(self.labels, label, "right")

    def scores(self, other: _Block, same_label: bool) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Products of some rows here with some of ``other`` at a time, all of the same or of other labels."""
        for label in np.unique(self.labels):
            low, high = other.of_label(label)
            for start, end in [(low, high)] if same_label else [(0, low), (high, len(other.ids))]:
                for own in _pieces(*self.of_label(label), TILE[0]):
                    for theirs in _pieces(start, end, TILE[1]):
                        left, right = [p[own] for p in self.parts], [p[theirs] for p in other.parts]
                        yield own, theirs, exact_products(left, right, self.primes)


def _pieces(start: int, end: int, size: int) -> list[slice]:
    return [slice(at, min(at + size, end)) for at in range(start, end, size)]


def _dealt(vectors: DataFrame, anchors: DataFrame, rows: int, heads: int) -> tuple:
    """Both tables dealt so that every anchor block meets every row block in one group."""
    spread = vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, -(-rows // BLOCK_ROWS), min(spread, rows // LEAST_ROWS))
    anchor_blocks = max(1, -(-heads // BLOCK_ANCHORS))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_a", own(anchor_blocks)).withColumn("_r", every(row_blocks))
    right = vectors.withColumn("_r", own(row_blocks)).withColumn("_a", every(anchor_blocks))
    return left.groupBy("_a", "_r").cogroup(right.groupBy("_a", "_r"))


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows per key with their ``rank``: higher scores first, then smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100), scale: int = SCALE) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (an array of numbers,
    of which ``floor(scale * x)`` is used).  Scores are inner products with the
    anchor; higher ones come first, ties by smaller ``vec_id``.  An anchor's
    positives are its best ``positives`` other rows of the same label.  For each,
    the best ``negatives`` rows of other labels with scores between the two
    percentages of the positive's score are returned, ranked from 1.

    Rows with a null id, label, vector or component, or with a component that is
    not finite, take no part.  A row that stands there twice counts once.  A shorter
    vector counts as if filled up with zeros.  Vectors so long that a score may
    not fit in 64 bits raise ``ValueError``.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.withColumn("_anchor", is_anchor).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    ).select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector"), "_anchor")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    facts = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_anchor").alias("anchors"),
        F.max(F.size("vector")).alias("width"), F.max(square).alias("square"),
    ).first()
    # No score is greater than the greatest squared length.
    width, primes = max(1, facts["width"] or 0), primes_needed(facts["square"] or 0.0)
    anchors = rows.where("_anchor").drop("_anchor").dropDuplicates(["id"])
    rows = rows.drop("_anchor")

    def near(heads: pd.DataFrame, rest: pd.DataFrame) -> pd.DataFrame:
        heads, rest = _Block(heads, width, scale, primes), _Block(rest, width, scale, primes)
        found = [np.empty((0, 3), np.int64)]
        for own, theirs, scores in heads.scores(rest, same_label=True):
            names, ids = heads.ids[own], rest.ids[theirs]
            row, column = best_columns(scores, names[:, None] != ids[None, :], ids, positives)
            found.append(np.stack([names[row], ids[column], scores[row, column]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "id", "score"])

    def below(heads: pd.DataFrame, rest: pd.DataFrame) -> pd.DataFrame:
        heads, rest = _Block(heads, width, scale, primes), _Block(rest, width, scale, primes)
        found = [np.empty((0, 5), np.int64)]
        for own, theirs, scores in heads.scores(rest, same_label=False):
            names, ids, chosen = heads.ids[own], rest.ids[theirs], heads.rows["positives"].iloc[own]
            for k in range(positives):
                # No score lies below that of a missing positive, taken as -1.
                mate, goal = np.array([(p[k]["id"], p[k]["score"]) if len(p) > k else (-1, -1) for p in chosen]).T
                low, high = (goal // 100 * share + -(-(goal % 100) * share // 100) for share in window)
                inside = (scores >= low[:, None]) & (scores <= high[:, None])
                row, column = best_columns(scores, inside, ids, negatives)
                found.append(np.stack([names[row], mate[row], goal[row], ids[column], scores[row, column]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "positive_id", "positive_score", "id", "score"])

    size = facts["rows"], facts["anchors"]
    close = _dealt(rows, anchors, *size).applyInPandas(near, "anchor_id long, id long, score long")
    chosen = _first(close, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")
    )
    chosen = settled(anchors.join(chosen, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    hard = _dealt(rows, chosen, *size).applyInPandas(
        below, "anchor_id long, positive_id long, positive_score long, id long, score long"
    )
    return _first(hard, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
