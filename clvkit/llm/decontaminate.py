"""Benchmark leaks in documents, found by greedy string tiling.

Shared five-word seeds, found with running hashes, tell which test items may
stand in a document.  The longest common run of words is marked, then the
longest of what is left, and so on; marked runs never overlap.  An item leaks
if the marked runs cover enough of it, in whatever order they stand.  An item
shorter than a seed leaks if all its words stand in a row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.llm.hashing import byte_codes, hash_windows, hash_words

SHORTEST_RUN = 5
COVERAGE = 0.5
#: Shorter items are common phrases; they are reported, but no document is dropped for them.
LEAST_DROPPED = 4
#: Characters of test items held in memory at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 16_000_000
_CODES = byte_codes(fold_case=True, alphanumeric=True)
_FILTER_BITS = 22


class Leak(NamedTuple):
    item: int
    coverage: float
    words: int
    runs: int


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the letter and digit runs of a text, case ignored."""
    return hash_words((text or "").lower().encode("utf-8", "replace"), _CODES).hashes


class Benchmark:
    """Test items indexed by their seeds."""

    def __init__(self, texts: list[str | None]):
        self.items = [words_of(t) for t in texts]
        seeds = [hash_windows(w, SHORTEST_RUN) if len(w) >= SHORTEST_RUN else w[:0] for w in self.items]
        values = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.seeds = values[order]
        self.owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([*(np.arange(len(s)) for s in seeds), np.empty(0, np.int64)])[order]
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, words in enumerate(self.items):
            if 0 < len(words) < SHORTEST_RUN:
                self.short.setdefault(len(words), {}).setdefault(int(hash_windows(words, len(words))[0]), []).append(item)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def whole_items(self, words: np.ndarray) -> Iterator[int]:
        """Items shorter than a seed whose words all stand in a row."""
        for size, known in self.short.items():
            if len(words) >= size:
                windows = hash_windows(words, size)
                for value in np.unique(windows[np.isin(windows, np.fromiter(known, np.uint64, len(known)))]):
                    yield from known[int(value)]

    def shared_seeds(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item that shares a seed: its number, and the seeds' places in text and item."""
        if len(words) < SHORTEST_RUN:
            return
        windows = hash_windows(words, SHORTEST_RUN)
        at = np.flatnonzero(self.filter[windows >> np.uint64(64 - _FILTER_BITS)])
        if not len(at):
            return
        low, high = (np.searchsorted(self.seeds, windows[at], side=s) for s in ("left", "right"))
        uses = high - low
        ends = np.cumsum(uses)
        entry = np.repeat(low - ends + uses, uses) + np.arange(uses.sum())
        text_at, owner = np.repeat(at, uses), self.owner[entry]
        for item in np.unique(owner):
            own = owner == item
            yield int(item), text_at[own], self.place[entry[own]]


def tile(text_at: np.ndarray, item_at: np.ndarray, item_words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, longest first, as (place in text, place in item, words)."""
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    joined = (np.diff(text_at) == 1) & (np.diff(item_at) == 1)
    starts = np.flatnonzero(np.append(True, ~joined))
    sizes = np.diff(np.append(starts, len(text_at))) + SHORTEST_RUN - 1
    queue = [(-int(n), int(text_at[s]), int(item_at[s])) for s, n in zip(starts, sizes)]
    heapq.heapify(queue)
    in_text, in_item, tiles, free = set(), np.zeros(item_words, bool), [], item_words
    while queue and free >= SHORTEST_RUN:
        size, a, b = heapq.heappop(queue)
        size = -size
        taken = in_item[b : b + size].copy()
        taken |= np.fromiter((a + k in in_text for k in range(size)), bool, size)
        if not taken.any():
            tiles.append((a, b, size))
            in_text.update(range(a, a + size))
            in_item[b : b + size] = True
            free -= size
            continue
        edges = np.flatnonzero(np.diff(taken, prepend=True, append=True))  # what is still free goes back in the queue
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= SHORTEST_RUN:
                heapq.heappush(queue, (int(start - end), a + int(start), b + int(start)))
    return tiles


def find_leaks(text: str | None, benchmark: Benchmark, coverage: float = COVERAGE) -> list[Leak]:
    """Items whose words are covered to at least ``coverage`` by runs of the text."""
    words = words_of(text)
    leaks = [Leak(item, 1.0, len(benchmark.items[item]), 1) for item in benchmark.whole_items(words)]
    for item, text_at, item_at in benchmark.shared_seeds(words):
        total = len(benchmark.items[item])
        tiles = tile(text_at, item_at, total)
        covered = sum(size for _, _, size in tiles)
        if covered >= coverage * total:
            leaks.append(Leak(item, covered / total, covered, len(tiles)))
    return leaks


def _blocks(items: DataFrame) -> Iterator[pd.DataFrame]:
    """The test items in blocks of bounded size."""
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toPandas()


def leaked_items(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and leaked test item.

    Columns: ``doc_id``, ``item_id``, ``coverage`` of the item's words, ``words``
    covered and the number of ``runs``.  Clean documents have no row.  Null texts
    have no words, and an item without words is never found.
    """
    found = None
    for block in _blocks(items):
        ids = block["item_id"].tolist()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(block["text"].tolist()))

        def run(batches: Iterator[pd.DataFrame], shared=shared, ids=ids) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc, ids[leak.item], leak.coverage, leak.words, leak.runs)
                    for doc, text in zip(batch["doc_id"], batch["text"]) for leak in find_leaks(text, shared.value, coverage)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "words", "runs"])

        part = docs.select("doc_id", "text").mapInPandas(
            run, "doc_id long, item_id long, coverage double, words long, runs long"
        )
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents in which no test item of four or more words leaks, all columns unchanged.

    A null text or one without words holds no item and stays.
    """
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(block["text"].tolist()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                clean = [all(leak.words < LEAST_DROPPED for leak in find_leaks(t, shared.value, coverage)) for t in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
