"""Cross-validation of boosted trees: the models of all folds grow in the same passes.

Fitted one by one, such models pass over the rows once for each model, tree and
level.  Here the rows are cut into bins once and stay with the executors.  For
each level of the next trees, every task adds up its rows' residuals per model,
node, feature and bin; the sums are shuffled by model and reduced to the best
splits, which alone reach the driver.  Trees, bins and steps follow
``GBTRegressor``.  Between equally good splits rounding decides, so scores can
differ slightly from those of the models that it fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.workspace import hadoop_path

BINS = 256
#: Bins are set by about this many rows at most; every row takes part in the fits.
BIN_ROWS = 80_000
#: After so many trees the rows are written to the checkpoint folder, if there is one.
CHECKPOINT_EVERY = 20


@dataclass
class Block:
    """Rows of one task, ordered by fold: ``ends[f - 1]`` to ``ends[f]`` are those of fold ``f``."""

    ends: np.ndarray
    codes: np.ndarray  # left-out fold, feature, row
    label: np.ndarray
    predicted: np.ndarray  # model, row
    errors: list[np.ndarray]  # per tree: squared error of each model on its left-out rows


def thresholds(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Values between which ``values`` fall into at most ``bins`` bins of about the same size."""
    found, counts = np.unique(values, return_counts=True)
    middle = (found[:-1] + found[1:]) / 2.0
    if len(middle) < min(bins, len(values)):
        return middle
    upto, step, cuts = np.cumsum(counts).tolist(), len(values) / bins, []
    target = step
    for i in range(1, len(found)):
        if abs(upto[i - 1] - target) < abs(upto[i] - target):
            cuts.append(middle[i - 1])
            target += step
    return np.array(cuts)


def _places(codes: np.ndarray, tree: list[np.ndarray]) -> np.ndarray:
    """Each row's node in the lowest level of ``tree``, from the left."""
    rows = codes.shape[1]
    flat, at, node = codes.ravel(), np.arange(rows), np.zeros(rows, np.int64)
    for level in tree:
        feature, cut = level[:, 0].astype(np.int64) * rows, level[:, 1].astype(np.uint8)
        if len(level) == 1:
            right = codes[int(level[0, 0])] > cut[0]
        else:
            right = flat[feature[node] + at] > cut[node]
        node = 2 * node + right
    return node


def _sums(block: Block, model: int, fold: int, tree: list[np.ndarray], first: bool) -> np.ndarray:
    """Count, sum and squared sum of the training rows' residuals per node, feature and bin."""
    codes, size = block.codes[fold - 1], 2 ** len(tree) * BINS
    base = _places(codes, tree) * BINS
    rest = block.label if first else 2.0 * (block.label - block.predicted[model])
    out, squares = np.zeros((3, len(codes), size)), rest * rest
    for part in (slice(0, block.ends[fold - 1]), slice(block.ends[fold], None)):
        for f, code in enumerate(codes):
            cell = base[part] + code[part]
            out[0, f] += np.bincount(cell, minlength=size)
            out[1, f] += np.bincount(cell, rest[part], minlength=size)
            out[2, f] += np.bincount(cell, squares[part], minlength=size)
    return out


def best_splits(sums: np.ndarray) -> np.ndarray:
    """Per node: feature, last bin to the left, and the mean residual on both sides.

    A node that no split improves sends all its rows to the left.
    """
    left = sums.reshape(3, sums.shape[1], -1, BINS).transpose(0, 2, 1, 3).cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        whole, *sides = ((s[2] - s[1] * s[1] / s[0]) / s[0] for s in (total, left, right))
        gain = whole - left[0] / total[0] * sides[0] - right[0] / total[0] * sides[1]
        gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0.0).reshape(len(gain), -1)
        best = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), BINS - 1)
        node = np.arange(len(gain))
        side = [np.nan_to_num(s[1] / s[0]).reshape(len(gain), -1)[node, best] for s in (left, right)]
    return np.stack([best // BINS, best % BINS, *side], axis=1)


def r2_by_fold(rows: DataFrame, features: Sequence[str], folds: int, rates: dict[float, int],
               max_depth: int, seed: int = 42) -> dict[tuple[float, int], list[float | None]]:
    """R2 on each left-out fold after the first tree, the second, and so on.

    ``rows`` have the features, ``label`` and ``Fold`` (1 to ``folds``);
    ``rates`` gives the number of trees for each learning rate.
    """
    sc = rows.sparkSession.sparkContext
    about = {r["Fold"]: r for r in rows.groupBy("Fold").agg(F.count("*").alias("n"), F.var_pop("label").alias("var")).collect()}
    total = sum(r["n"] for r in about.values())
    known = rows.select(*features, "Fold")
    some = (known.sample(BIN_ROWS / total, seed) if total > BIN_ROWS else known).toPandas()
    cuts = [[thresholds(some.loc[some["Fold"] != fold, f].to_numpy()) for f in features] for fold in range(1, folds + 1)]
    models = [(rate, fold) for rate in sorted(rates, key=rates.get, reverse=True) for fold in range(1, folds + 1)]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"part": [batch[[*features, "label", "Fold"]].to_numpy(np.float64).tobytes()]})

    def block(parts) -> Iterator[Block]:
        data = [np.frombuffer(p[0]).reshape(-1, len(features) + 2) for p in parts]
        if data:
            data = np.concatenate(data)
            data = data[np.argsort(data[:, -1], kind="stable")]
            codes = np.array([[np.searchsorted(c, data[:, i]) for i, c in enumerate(own)] for own in cuts], np.uint8)
            ends = np.searchsorted(data[:, -1], np.arange(folds + 1), side="right")
            yield Block(ends, codes, data[:, -2].copy(), np.zeros((len(models), len(data))), [])

    def grown(trees: list[list[np.ndarray]], first: bool) -> Callable[[Block], Block]:
        def add(b: Block) -> Block:
            predicted, errors = np.empty((len(trees), len(b.label))), np.zeros(len(models))
            for m, tree in enumerate(trees):
                rate, fold = models[m]
                leaves = tree[-1][:, 2:].ravel() * (1.0 if first else rate / 2.0)
                predicted[m] = b.predicted[m] + leaves[_places(b.codes[fold - 1], tree)]
                own = slice(b.ends[fold - 1], b.ends[fold])
                errors[m] = ((b.label[own] - predicted[m, own]) ** 2).sum()
            return Block(b.ends, b.codes, b.label, predicted, [*b.errors, errors])
        return add

    def level(trees: list[list[np.ndarray]], first: bool) -> Callable[[Block], Iterator[tuple[int, np.ndarray]]]:
        return lambda b: ((m, _sums(b, m, models[m][1], tree, first)) for m, tree in enumerate(trees))

    blocks = rows.mapInPandas(pack, "part binary").rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)
    saved = None
    for t in range(max(rates.values())):
        trees = [[] for rate, _ in models if rates[rate] > t]
        for _ in range(max_depth):
            sums = blocks.flatMap(level(trees, t == 0)).reduceByKey(np.add, blocks.getNumPartitions())
            for m, splits in sums.mapValues(best_splits).collect():
                trees[m].append(splits)
        before, blocks = blocks, blocks.map(grown(trees, t == 0)).persist(StorageLevel.MEMORY_AND_DISK)
        if (t + 1) % CHECKPOINT_EVERY == 0 and sc.getCheckpointDir():
            blocks.checkpoint()
        blocks.count()
        before.unpersist()
        if blocks.isCheckpointed():
            if saved:
                system, old = hadoop_path(rows.sparkSession, saved)
                system.delete(old, True)
            saved = blocks.getCheckpointFile()
    errors = blocks.map(lambda b: np.array(b.errors)).reduce(np.add)
    blocks.unpersist()
    return {
        (rate, fold): [float(1 - e / (about[fold]["n"] * about[fold]["var"])) if fold in about and about[fold]["var"] else None
                       for e in errors[:rates[rate], m]]
        for m, (rate, fold) in enumerate(models)
    }
