"""Language-model scores by context-tree weighting over bytes.

Each byte is eight binary decisions.  For every context of up to five earlier
bytes, a Krichevsky-Trofimov estimator predicts each decision from the counts
in the training texts, and the tree weights the estimators of all depths by how
well they coded those texts.  Every context of the training texts has its own
node, so the tree grows with the corpus.  Where a text leaves the tree, the
deepest node it reached predicts.

The tree is never held in one place.  Subtrees below two bytes of context are
weighted side by side, and only their sums meet.  What remains is a table with
the probability of every run of bytes in the corpus.  Tasks hold its most
frequent rows in memory and the others are looked up by a join.

A word model with add-one smoothing gives a baseline for comparison.  Its counts
take the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.llm.hashing import byte_codes, hash_words
from clvkit.llm.storage import settled

DEPTH = 5
#: Bytes of context above which the parts of the tree meet.
CROWN = 2
#: Byte runs weighted in one group, on average.
PART_GRAMS = 200_000
#: Most frequent byte runs, and words, held in memory by each task.
COMMON = 1 << 19
#: A byte that no UTF-8 text holds; it ends a text and stands before its start.
END_BYTE = 255
END_WORD = 0
_CODES = byte_codes()
_PENDING = 4_000_000
_WORD = np.uint64(1 << 63)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


def grams(data: bytes) -> np.ndarray:
    """Each byte of a text and its end, with the ``DEPTH`` bytes before it, as one number."""
    end = bytes([END_BYTE])
    whole = np.frombuffer(end * DEPTH + data + end, np.uint8).astype(np.int64)
    count = len(whole) - DEPTH
    run = whole[:count]
    for k in range(1, DEPTH + 1):
        run = run << 8 | whole[k : k + count]
    return run


def tokens(data: bytes) -> np.ndarray:
    """Hashes of the words of a text and its end, as negative numbers (byte runs have positive ones)."""
    return (np.append(hash_words(data, _CODES).hashes, np.uint64(END_WORD)) | _WORD).view(np.int64)


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, uses = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(uses[order], first)


def count_corpus(docs: DataFrame) -> DataFrame:
    """``uses`` of every byte run and word (``key``) in all texts, and ``n``, those in training texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tallies: dict[bool, list] = {False: [], True: []}
        waiting: dict[bool, list] = {False: [], True: []}

        def settle(final: bool) -> Iterator[pd.DataFrame]:
            for held_out, parts in waiting.items():
                if parts:
                    keys, uses = np.unique(np.concatenate(parts), return_counts=True)
                    tallies[held_out].append((keys, uses))
                    parts.clear()
                if tallies[held_out] and (final or sum(len(k) for k, _ in tallies[held_out]) > _PENDING):
                    keys, uses = _tally(tallies[held_out])
                    tallies[held_out].clear()
                    yield pd.DataFrame({"key": keys, "uses": uses, "n": 0 if held_out else uses})

        size = 0
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                data = text_bytes(text)
                waiting[bool(held_out)] += [grams(data), tokens(data)]
                size += len(data)
                if size > _PENDING:
                    yield from settle(False)
                    size = 0
        yield from settle(True)

    counted = docs.select("text", "held_out").mapInPandas(run, "key long, uses long, n long")
    return settled(counted.groupBy("key").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")), "corpus-counts")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x >= 0.5, by Stirling's series after a shift by 6."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


class Level(NamedTuple):
    """The decisions of all contexts of one length.

    A decision's name is its context and the bits already decided, in the lowest
    byte.  ``up`` is its place among the decisions of contexts one byte shorter.
    """

    names: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray
    up: np.ndarray | None


def weigh(names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int, least: int,
          weighted: np.ndarray | None = None) -> list[Level]:
    """Levels ``least`` to ``depth`` of the tree, given the deepest one's counts.

    ``weighted`` is the log probability of those counts; without it, the deepest
    contexts predict by their own counts alone.
    """
    levels, split = [], None
    while True:
        stop = np.ones(len(names))
        if weighted is None:
            weighted = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)
            if split is not None:
                stop = 1 / (1 + np.exp(np.clip(split - weighted, -700, 700)))
                weighted = np.logaddexp(weighted, split) - math.log(2)
        if depth == least:
            return [Level(names, zeros, ones, weighted, stop, None), *levels]
        shorter, up = np.unique(names & ((1 << 8 * depth) - 1), return_inverse=True)
        levels.insert(0, Level(names, zeros, ones, weighted, stop, up))
        split, names, depth = np.bincount(up, weighted, len(shorter)), shorter, depth - 1
        zeros, ones, weighted = np.bincount(up, zeros, len(shorter)), np.bincount(up, ones, len(shorter)), None


def descend(levels: list[Level]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of a one at the deepest decisions, from the top down.

    Returns the share already decided before the deepest level, the weight left
    to it, and the whole chance.  A decision never seen in training leaves the
    weight with the shorter context.
    """
    done, left = np.zeros(len(levels[0].names)), np.ones(len(levels[0].names))
    chance = before = rest = done
    for level in levels:
        if level.up is not None:
            seen = level.zeros + level.ones > 0
            done = np.where(seen, done[level.up], chance[level.up])
            left = np.where(seen, left[level.up], 0.0)
        own = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        before, rest, chance = done, left, done + left * own
        done, left = done + left * level.stop * own, left * (1 - level.stop)
    return before, rest, chance


def _decisions(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Name of the decision on a bit (0 the highest) of each byte run, and whether it is a one."""
    byte = keys & 255
    return keys >> 8 << 8 | (256 + byte) >> (8 - bit), (byte >> (7 - bit) & 1).astype(bool)


_CHANCES = [f"chance_{bit}" for bit in range(8)]


def weigh_part(keys: np.ndarray, n: np.ndarray) -> tuple[list[np.ndarray], pd.DataFrame]:
    """Weight the subtrees below ``CROWN`` bytes of context.

    Returns the chance of a one at each of the eight decisions of every byte
    run, and the counts and log probability of each subtree.
    """
    chances, roots = [], []
    for bit in range(8):
        names, one = _decisions(keys, bit)
        names, row = np.unique(names, return_inverse=True)
        zeros, ones = np.bincount(row, np.where(one, 0, n)), np.bincount(row, np.where(one, n, 0))
        levels = weigh(names, zeros, ones, DEPTH, CROWN)
        chances.append(descend(levels)[2][row])
        roots.append(pd.DataFrame(levels[0]._asdict() | {"up": 0})[["names", "zeros", "ones", "weighted"]])
    return chances, pd.concat(roots)


def weigh_crown(roots: pd.DataFrame) -> dict[str, np.ndarray]:
    """For each subtree's decision, the share decided above it and the weight left to the subtree."""
    roots = roots.sort_values("names")
    names, zeros, ones, weighted = (roots[c].to_numpy() for c in ("names", "zeros", "ones", "weighted"))
    done, left, _ = descend(weigh(names, zeros, ones, CROWN, 0, weighted))
    return {"names": names, "done": done, "left": left}


def byte_scores(keys: np.ndarray, chances: list[np.ndarray], crown: dict[str, np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of each run after the others."""
    score = np.zeros(len(keys))
    for bit, chance in enumerate(chances):
        names, one = _decisions(keys, bit)
        at = np.searchsorted(crown["names"], names & ((1 << 8 * (CROWN + 1)) - 1))
        chance = crown["done"][at] + crown["left"][at] * chance
        score += np.log10(np.where(one, chance, 1 - chance))
    return score


def score_grams(counts: DataFrame) -> DataFrame:
    """``key``, ``uses`` and ``score`` of every byte run in the corpus."""
    runs = counts.where("key >= 0")
    groups = 1 + runs.count() // PART_GRAMS
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * CROWN) - 1))

    def weigh_group(group: pd.DataFrame) -> pd.DataFrame:
        chances, roots = weigh_part(group["key"].to_numpy(), group["n"].to_numpy())
        rows = group[["key", "uses"]].assign(**dict(zip(_CHANCES, chances)))
        # Subtrees have negative keys; whole numbers must not pass through a column with gaps, which would round them.
        sums = roots[["zeros", "ones", "weighted"]].assign(key=-1 - roots["names"], uses=0)
        return pd.concat([rows, sums])[columns]

    columns = ["key", "uses", *_CHANCES, "zeros", "ones", "weighted"]
    types = ["long", "long", *["double"] * 11]
    parts = settled(
        runs.withColumn("part", F.pmod(F.xxhash64(context), F.lit(groups))).groupBy("part")
        .applyInPandas(weigh_group, ", ".join(map(" ".join, zip(columns, types)))), "context-tree",
    )
    # At most 255 decisions for each of the contexts of two bytes, however large the corpus is.
    roots = parts.where("key < 0").selectExpr("-1 - key as names", "zeros", "ones", "weighted").toArrow().to_pandas()
    crown = counts.sparkSession.sparkContext.broadcast(weigh_crown(roots))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = byte_scores(batch["key"].to_numpy(), [batch[c].to_numpy() for c in _CHANCES], crown.value)
            yield batch[["key", "uses"]].assign(score=score)

    return parts.where("key >= 0").select("key", "uses", *_CHANCES).mapInPandas(finish, "key long, uses long, score double")


class Lookup:
    """Values of known keys, found by hash in a few array operations."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        """``keys`` are distinct; the first ones are found fastest."""
        self.tables = []
        self.kinds = [v.dtype for v in values]
        while len(keys):
            shift = np.uint64(64 - max(4, (2 * len(keys)).bit_length()))
            slots, first = np.unique(self._slots(keys, shift), return_index=True)
            size = 1 << (64 - int(shift))
            table = [np.zeros(size, x.dtype) for x in (keys, *values)]
            used = np.zeros(size, bool)
            used[slots] = True
            for column, x in zip(table, (keys, *values)):
                column[slots] = x[first]
            self.tables.append((shift, used, table))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], [v[rest] for v in values]

    @staticmethod
    def _slots(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return ((keys.view(np.uint64) + shift) * _SPREAD >> shift).astype(np.int64)

    def sums(self, keys: np.ndarray) -> tuple[list[float], np.ndarray]:
        """Sum of each value over the keys, and the keys that are not known."""
        sums = [0.0] * len(self.kinds)
        for shift, used, (names, *values) in self.tables:
            if not len(keys):
                break
            slot = self._slots(keys, shift)
            found = (names[slot] == keys) & used[slot]
            hit = slot[found]
            sums = [total + float(v[hit].sum(dtype=np.float64)) for total, v in zip(sums, values)]
            keys = keys[~found]
        return sums, keys


def _common(table: DataFrame) -> Lookup:
    """The most frequent rows of ``key``, ``uses``, ``score`` and ``known``, at most ``COMMON`` of them."""
    sizes = table.groupBy("uses").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("uses")).toArrow()
    fitting = np.flatnonzero(np.cumsum(sizes["rows"].to_numpy()) <= COMMON)
    least = sizes["uses"][int(fitting[-1])].as_py() if len(fitting) else None
    rows = table.where(F.col("uses") >= F.lit(least)).toArrow().to_pandas().sort_values(["uses", "key"], ascending=False)
    return Lookup(rows["key"].to_numpy(), rows["score"].to_numpy(), rows["known"].to_numpy())


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text with models learned from those that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  A null text counts as
    empty: one end token.  ``score`` and ``base_score`` are log10 probabilities
    of the whole text, ``bits_per_byte`` the code length that ``score`` means.
    """
    counts = count_corpus(docs)
    words = counts.where("key < 0")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    scale = math.log10(total + kinds + 1)
    word_scores = words.select("key", "uses", (F.log10(F.col("n") + 1.0) - scale).alias("score"), (F.col("n") > 0).cast("long").alias("known"))
    scores = settled(score_grams(counts).withColumn("known", F.lit(0).cast("long")).unionByName(word_scores), "corpus-scores")
    shared = docs.sparkSession.sparkContext.broadcast([_common(scores.where("key >= 0")), _common(scores.where("key < 0"))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, words = shared.value
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                data = text_bytes(text)
                own = tokens(data)
                (score, _), rare_runs = runs.sums(grams(data))
                (base_score, known), rare_words = words.sums(own)
                rows.append((len(own), int(known), base_score, score, len(data), np.concatenate([rare_runs, rare_words])))
            columns = ["n_tokens", "n_known", "base_score", "score", "n_bytes", "rare"]
            yield batch.reset_index(drop=True).join(pd.DataFrame(rows, columns=columns))

    scored = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInPandas(
        run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
        "score double, n_bytes long, rare array<long>",
    )
    scored = settled(scored, "scored-texts")
    is_word = F.col("key") < 0
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(scores.select("key", "score", "known"), "key").groupBy("row")
        .agg(F.sum("known").alias("_n_known"), F.sum(F.when(is_word, F.col("score")).otherwise(0.0)).alias("_base_score"),
             F.sum(F.when(is_word, 0.0).otherwise(F.col("score"))).alias("_score"))
    )

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(f"_{name}", F.lit(0))

    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", whole("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole("base_score").alias("base_score"), whole("score").alias("score"),
        (-whole("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
