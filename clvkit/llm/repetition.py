"""Runs of repeating words in texts, by online square catching.

A square is a passage that stands twice in a row.  Words are appended to a
stream; every completed block of 1, 2, 4, ... words keeps a catcher, which
compares its block with each new suffix of that length at a distance of two to
four blocks.  A match starts a square, which grows with the appended words for
as long as they repeat, and squares of one period that meet merge into a run.
Each appended word costs two comparisons per block size.

The texts of a batch follow each other in one stream, with a mark between them
that equals no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.llm.hashing import byte_codes, hash_words, mix, running_hash, span_hashes

MIN_LENGTH = 24
MIN_EXPONENT = 3
#: Bytes of text that share a stream, unless a single text is longer.
STREAM_BYTES = 1 << 21
_CODES = byte_codes()
_NONE = np.empty((3, 0), np.int64)


class SquareCatcher:
    """Finds all runs of at least two periods in a growing sequence of 64-bit codes."""

    def __init__(self) -> None:
        self._running = np.zeros(1, np.uint64)
        self._levels: list[np.ndarray] = []  # per block size: period, start and end of where codes repeat a period later

    @property
    def size(self) -> int:
        return len(self._running) - 1

    def append(self, codes: np.ndarray, longest: int | None = None) -> None:
        """Append codes; periods over half of ``longest`` need not be found."""
        old = self.size
        self._running = running_hash(codes, self._running)
        longest = self.size if longest is None else longest
        short = _NONE
        for level in range(1 + max(1, longest.bit_length())):
            width = 1 << max(0, level - 1)
            if level > 1 and 4 * width > longest:
                break
            if level == len(self._levels):
                self._levels.append(_NONE)
            known = self._levels[level]
            grows = known[2] + known[0] == old
            known[2, grows] = self._extend(known[0, grows], known[2, grows], len(codes), 1)
            caught = self._catch(old, width, (1,) if level == 0 else (2, 3), short)
            merged = _merge(np.concatenate([known, caught], axis=1), self.size)
            square = merged[2] - merged[1] >= merged[0]
            self._levels[level] = merged[:, square | (merged[2] + merged[0] == self.size)]
            short = np.concatenate([short, merged[:, square]], axis=1)

    def runs(self) -> np.ndarray:
        """``start, length, period`` of every run, by start, then period; only smallest periods."""
        if not self._levels:
            return np.empty((0, 3), np.int64)
        period, start, end = np.concatenate(self._levels, axis=1)
        square = end - start >= period
        found = np.stack([start, end - start + period, period], axis=1)[square]
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        same = (np.diff(found[:, :2], axis=0) == 0).all(axis=1)
        found = found[np.concatenate([[True], ~same])[: len(found)]]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _catch(self, old: int, width: int, back: tuple[int, ...], short: np.ndarray) -> np.ndarray:
        """Stretches that repeat where new suffixes equal an aligned block ``back`` lengths before their own."""
        suffixes = np.arange(max(0, old - width + 1), self.size - width + 1)
        if not len(suffixes):
            return _NONE
        hashes = span_hashes(self._running, suffixes, width)
        blocks, copies = [], []
        for distance in back:
            block = suffixes // width * width - distance * width
            inside = np.flatnonzero(block >= 0)
            same = inside[span_hashes(self._running, block[inside], width) == hashes[inside]]
            blocks.append(block[same])
            copies.append(suffixes[same])
        block, copy = np.concatenate(blocks), np.concatenate(copies)
        # Inside a run of a period up to the block length, matches only repeat multiples of that period.
        covering = short[:, short[0] <= width]
        if covering.shape[1] and len(block):
            covering = covering[:, np.argsort(covering[1], kind="stable")]
            reach = np.concatenate([[0], np.maximum.accumulate(covering[2] + covering[0])])
            fresh = reach[np.searchsorted(covering[1], block, side="right")] < copy + width
            block, copy = block[fresh], copy[fresh]
        chains = _merge(np.stack([copy - block, block, block + width]), self.size)
        chains[1] = self._extend(chains[0], chains[1], width, -1)
        chains[2] = self._extend(chains[0], chains[2], width, 1)
        return chains

    def _extend(self, period: np.ndarray, at: np.ndarray, most: int, way: int) -> np.ndarray:
        """Move ``at`` by at least ``most`` codes, as far as codes equal those a period later."""
        at = at.copy()
        for power in reversed(range(most.bit_length())):
            step = 1 << power
            low = at if way > 0 else at - step
            inside = np.flatnonzero((low >= 0) & (low + period + step <= self.size))
            low = low[inside]
            equal = span_hashes(self._running, low, step) == span_hashes(self._running, low + period[inside], step)
            at[inside[equal]] += way * step
        return at


def _merge(stretches: np.ndarray, size: int) -> np.ndarray:
    """Join stretches of one period that overlap or touch."""
    if not stretches.shape[1]:
        return stretches
    period, start, end = stretches
    first, last = period * (size + 1) + start, period * (size + 1) + end
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    opens = np.concatenate([[True], first[1:] > last[:-1]])
    closes = np.concatenate([opens[1:], [True]])
    period = period[order][opens]
    return np.stack([period, start[order][opens], last[closes] - period * (size + 1)])


def _runs_of_texts(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The runs of each text, with starts counted in its own words."""
    sizes = np.array([len(t) + 1 for t in texts])
    words = hash_words(b" ".join(texts), _CODES)
    counts = np.bincount(np.searchsorted(np.cumsum(sizes), words.starts, side="right"), minlength=len(texts))
    marks = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    stream = np.insert(words.hashes, np.cumsum(counts), marks)
    catcher = SquareCatcher()
    catcher.append(stream, int(counts.max()))
    runs = catcher.runs()
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    place = np.searchsorted(runs[:, 0], first)
    for k in range(len(texts)):
        yield runs[place[k] : place[k + 1]] - np.array([first[k], 0, 0])


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text, joined by blanks, without what only repeats the first period of a run."""
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)])


def _streams(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > STREAM_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every document.

    Words are what ASCII white space separates.  A run is a stretch of at least
    ``min_length`` words and ``min_exponent`` (2 or more) times its smallest
    period that no neighbouring word extends; ``runs`` holds their ``start``
    (word number from 0), ``length`` and ``period``, by start, then period.
    ``collapsed`` joins by one blank the words that are left when every run
    keeps its first period only.  A null text or one without words has no runs
    and an empty ``collapsed``.  Every row gives a row, repeats and null ids
    included; other columns are ignored.
    """
    triple = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            found, left = [], []
            for group in _streams(texts):
                for text, runs in zip(group, _runs_of_texts(group)):
                    long = (runs[:, 1] >= min_length) & (runs[:, 1] >= min_exponent * runs[:, 2])
                    found.append(runs[long])
                    left.append(_collapse(text, found[-1]).decode())
            every = np.concatenate([np.empty((0, 3), np.int64), *found])
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            triples = pa.StructArray.from_arrays([pa.array(c) for c in every.T], fields=list(triple))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), triples), pa.array(left, pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def _steeper(best: Column, run: Column) -> Column:
    """The run with the greater number of periods; the first one where they are equal."""
    return F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
    ).otherwise(best)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods, and checksums of all runs and of the collapsed text."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = F.col("_best")
    return found.withColumn("_best", F.reduce("runs", none, _steeper)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
