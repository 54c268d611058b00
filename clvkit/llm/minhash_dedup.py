"""Near-duplicate classes of texts, by MinHash with tensored banding.

A text is the set of its five-word shingles.  Two collections of eight short
MinHash keys are computed for each distinct set, and every pair of a key from
the first and one from the second collection forms the key of one table: 64
tables from 16 short keys, instead of 64 long ones.  Two sets at the threshold
meet in at least one table with a probability of 0.999.

Sets that share a table's bucket and have similar sketches are gathered in
groups, and links within a group are confirmed on the full sets.  A large group
is dealt into parts, each of which also holds the group's pivots.  Sets that
stay apart from the group's largest class are then compared with all others,
part by part.  No list of pairs is made, and no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.llm.components import connected_components
from clvkit.llm.hashing import byte_codes, hash_windows, hash_words, mix
from clvkit.llm.ngram_join import similar
from clvkit.llm.storage import settled

WORDS = 5
THRESHOLD = 0.85
#: Short keys in each of the two collections, and the MinHash values that make up one.
KEYS = 8
VALUES = 3
SKETCH = 2 * KEYS * VALUES
#: Sets of a bucket, sets and shingles of a group that are compared in one task.
BUCKET_SETS = 2048
PART_SETS = 1024
PART_SHINGLES = 2_000_000
#: Sets that stand in every part of a large group, on average.
PIVOTS = 32
_CODES = byte_codes(fold_case=True)
_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs in lower case; a shorter text is one run."""
    return np.unique(hash_windows(hash_words(text, _CODES).hashes, WORDS))


def sketch(own: np.ndarray) -> np.ndarray:
    """The set's smallest value under each hash function."""
    least = np.full(SKETCH, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(own), 2048):
        values = mix(own[None, at : at + 2048] ^ _SEEDS[:, None]) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1))
    return least.astype("<u4")


def table_keys(sketches: np.ndarray) -> np.ndarray:
    """Bucket of each set in every table: all pairs of a key from either collection."""
    short = np.zeros((len(sketches), 2 * KEYS), np.uint64)
    for k in range(VALUES):
        short = mix(short * np.uint64(31) + sketches[:, k :: VALUES].astype(np.uint64) + np.uint64(1))
    table = np.arange(KEYS * KEYS, dtype=np.uint64).reshape(KEYS, KEYS)
    pairs = mix(short[:, :KEYS, None] + table) ^ (short[:, None, KEYS:] * np.uint64(0x9E3779B97F4A7C15))
    return mix(pairs).reshape(len(sketches), -1).view(np.int64)


def gather(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` members the first one it is connected to; ``alike`` tells a member's neighbours."""
    first, left = np.arange(count), np.arange(count)
    while len(left):
        seed, left = left[0], left[1:]
        queue = [seed]
        while queue and len(left):
            near = alike(queue.pop(), left)
            first[left[near]] = seed
            queue.extend(left[near])
            left = left[~near]
    return first


def _sets(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, key of its set (null without words) and sketch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [shingles(t or b"") for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in own],
                "key": pd.array([int(mix(mix(s).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in own], "Int64"),
                "sketch": [sketch(s).tobytes() if len(s) else None for s in own],
            })

    rows = docs.select(F.col("doc_id").cast("long"), _text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, "doc_id long, text_key long, n_shingles long, key long, sketch binary")


def _text_key() -> Column:
    return F.xxhash64("text")


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<u4").reshape(-1, SKETCH)


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Edges that gather the similar-looking sets of each bucket."""
    likely = threshold - 4 * (threshold * (1 - threshold) / SKETCH) ** 0.5  # four standard deviations below

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = table_keys(_matrix(batch["sketch"]))
                yield pd.DataFrame({"key": np.repeat(batch["key"].to_numpy(), keys.shape[1]), "bucket": keys.ravel()})

    rows = settled(sets.select("key", "sketch").mapInPandas(deal, "key long, bucket long"), "tables")
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets"), F.min("key").alias("root")).where("sets > 1")
    part = F.pmod(F.xxhash64("key", "bucket"), F.ceil(F.col("sets") / BUCKET_SETS))
    shared = settled(rows.join(sizes, "bucket").select("key", "root", F.xxhash64("bucket", part).alias("bucket")), "buckets")
    bundles = max(1, -(-shared.count() // 50_000))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "key"])
        keys, roots, values = rows["key"].to_numpy(), rows["root"].to_numpy(), _matrix(rows["sketch"])
        bucket = rows["bucket"].to_numpy()
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(starts[1:], len(keys))
        leader = np.repeat(starts, ends - starts)
        alike = (values == values[leader]).mean(axis=1) >= likely
        first = np.where(alike, leader, np.arange(len(keys)))
        for start, end in zip(starts, ends):
            if end - start > 2 and not alike[start:end].all():
                own = values[start:end]
                first[start:end] = start + gather(end - start, lambda k, left: (own[left] == own[k]).mean(axis=1) >= likely)
        # The parts of a large bucket are joined by their first sets.
        edges = np.stack([np.append(keys, keys[starts]), np.append(keys[first], roots[starts])], axis=1)
        edges = edges[edges[:, 0] != edges[:, 1]]
        return pd.DataFrame(np.unique(edges, axis=0), columns=["node", "root"])

    dealt = shared.join(sets.select("key", "sketch"), "key")
    return dealt.groupBy(F.pmod("bucket", F.lit(bundles))).applyInPandas(link, "node long, root long")


def _confirmed(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Edges that join the sets of each ``part`` which links on the full sets connect."""
    bundles = max(1, -(-placed.count() // PART_SETS))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        edges = [np.empty((0, 2), np.int64)]
        for _, part in rows.groupby("part"):
            part = part.drop_duplicates("key")
            linked = similar([shingles(t) for t in part["text"]], threshold)
            keys = part["key"].to_numpy()
            edges.append(np.stack([keys, keys[gather(len(keys), lambda k, left: linked[k, left])]], axis=1))
        return pd.DataFrame(np.concatenate(edges), columns=["node", "root"]).query("node != root")

    bundle = F.when(F.col("large"), F.col("part")).otherwise(F.pmod("part", F.lit(bundles)))
    rows = placed.join(texts, "text_key").select("key", "part", "text", bundle.alias("bundle"))
    return settled(rows.groupBy("bundle").applyInPandas(compare, "node long, root long"), "links")


def _parts(sets: Column, grams: Column) -> Column:
    return F.ceil(F.greatest(sets / PART_SETS, grams / PART_SHINGLES)).cast("int")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _links(groups: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Edges between sets that connect whatever links on the full sets connect.

    ``groups`` has the ``key``, ``root`` of the group, ``text_key`` and ``n_shingles`` of each set.
    """
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("sets"), _parts(F.count(F.lit(1)), F.sum("n_shingles")).alias("parts"))
    members = settled(groups.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("key"), "parts").cast("int")), "members")
    texts = docs.select(_text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    texts = settled(texts.join(members.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"]), "texts")
    large = F.col("parts") > 1
    pivot = large & (F.pmod(F.xxhash64("key", F.lit(1)), "sets") < PIVOTS)
    where = F.explode(F.when(pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own")))
    placed = members.select("key", "root", "text_key", large.alias("large"), where.alias("at"))
    links = _confirmed(placed.withColumn("part", F.xxhash64("root", "at")), texts, threshold)
    # What isn't in the largest class of a large group may still link to any of its sets.
    wide = members.where(large)
    if wide.isEmpty():
        return links
    classes = connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("class"))
    wide = settled(wide.join(classes, "key", "left").withColumn("class", F.coalesce("class", "key")), "classes")
    largest = wide.groupBy("root", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("root").agg(F.max_by("class", F.struct("n", "class")).alias("most"))
    apart = wide.join(largest, "root").where("class != most")
    sizes = apart.groupBy("root").agg(_parts(F.count(F.lit(1)), F.sum("n_shingles")).alias("rows"))
    rest = apart.join(sizes, "root").select("key", "root", "text_key", F.pmod(F.xxhash64("key"), "rows").alias("row"), _every("parts").alias("column"))
    every = wide.join(sizes, "root").select("key", "root", "text_key", _every("rows").alias("row"), F.col("own").alias("column"))
    crossed = rest.union(every).withColumn("part", F.xxhash64("root", "row", "column")).withColumn("large", F.lit(True))
    return links.union(_confirmed(crossed, texts, threshold))


def find_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles (A-Z in lower case; a text of fewer words is one shingle)
    is at least ``threshold``.  ``component_id`` is the smallest ``doc_id`` that
    links lead to, and ``kept`` marks the document that has it.  A null text or
    one without words has no shingles, is linked with nothing and kept.  Rows
    with equal ids are kept or dropped together.  A row without an id takes part
    in links, but names no component; it is kept if its component has no id.
    """
    rows = settled(_sets(docs), "sets")
    sets = settled(rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"),
        F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"),
    ), "distinct")
    near = connected_components(_candidates(sets, threshold))
    groups = near.union(near.select("root", "root").distinct()).select(F.col("node").alias("key"), "root")
    links = _links(groups.join(sets.select("key", "text_key", "n_shingles"), "key"), docs, threshold)
    classes = connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("class"))
    classes = classes.union(classes.select("class", "class").distinct())
    placed = sets.join(classes, "key", "left").where("copies > 1 or class is not null").withColumn("class", F.coalesce("class", "key"))
    smallest = placed.groupBy("class").agg(F.min("first_id").alias("component_id"))
    found = settled(placed.join(smallest, "class").select("key", "component_id"), "components")
    component = F.coalesce("component_id", "doc_id")
    return rows.join(found, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
