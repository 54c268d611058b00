"""Set-similarity self-join of texts on word five-grams, by chosen paths.

Each distinct text is a set of hashed five-word runs, sketched by its smallest
values under 64 hash functions, every one of which names a sampled token of the
set.  A run splits all sets on the sampled tokens they share, splits large
buckets again, and compares small buckets pair by pair.  Runs repeat until two
sets at the threshold have met with the target probability.

Texts that met and look similar form groups, in which the exact similarity of
all sets decides on the links.  Groups of any size are compared in blocks of
bounded size, and no list of all pairs is ever made: each text gets its number
of links and the class it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.llm.components import connected_components
from clvkit.llm.hashing import byte_codes, hash_windows, hash_words, mix
from clvkit.llm.storage import settled

WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.99
SKETCH = 64
#: Largest bucket that is compared pair by pair, and the number of splits before one is compared as a whole.
SMALL_BUCKET = 128
DEPTH = 4
#: Texts and five-grams in one block of an exact comparison.
BLOCK_TEXTS = 1024
BLOCK_GRAMS = 2_000_000
_CODES = byte_codes()
_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)
_EXTRA = 0.25  # a set takes a second token with this probability: 1 / threshold tokens on average


def runs_needed(threshold: float = THRESHOLD, recall: float = TARGET_RECALL, depth: int = DEPTH) -> int:
    """Runs after which two sets at the threshold have met with probability ``recall``, even at full depth."""
    meet = 1.0
    for _ in range(depth):
        meet = 1 - (1 - threshold * meet) * (1 - _EXTRA * threshold * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def word_grams(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs; a shorter text is one run."""
    return np.unique(hash_windows(hash_words(text.encode("utf-8", "replace"), _CODES).hashes, WORDS))


def sketch(grams: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    least = np.full(SKETCH, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(grams), 4096):
        part = grams[at : at + 4096]
        for k in range(SKETCH):
            least[k] = min(least[k], ((part * _SEEDS[k]) >> np.uint64(32)).min())
    return least.astype("<u4")


def text_key(text: str = "text") -> Column:
    """Key of a text's content; null for a text without words, which joins nothing."""
    return F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(F.col(text)))


def _sketches(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [word_grams(t) for t in batch["text"]]
            yield pd.DataFrame({
                "key": batch["key"], "grams": [len(g) for g in grams], "sketch": [sketch(g).tobytes() for g in grams],
            })

    return texts.mapInPandas(run, "key long, grams long, sketch binary").dropDuplicates(["key"])


def _matrix(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<u4").reshape(-1, SKETCH)


def _children(keys: np.ndarray, nodes: np.ndarray, sketches: np.ndarray) -> pd.DataFrame:
    """Each set's buckets below its node: by one sampled token, and for some nodes by a second."""
    draw = mix(nodes ^ np.uint64(0x5851F42D4C957F2D))
    first = (draw & np.uint64(SKETCH - 1)).astype(np.int64)
    more = np.flatnonzero((draw >> np.uint64(40)) < np.uint64(int(_EXTRA * (1 << 24))))
    second = (first + 1 + (draw >> np.uint64(8)).astype(np.int64) % (SKETCH - 1))[more] % SKETCH
    rows, token = np.concatenate([np.arange(len(keys)), more]), np.concatenate([first, second])
    child = mix(mix(nodes[rows] + np.uint64(1) + token.astype(np.uint64)) ^ sketches[rows, token].astype(np.uint64))
    return pd.DataFrame({"key": keys[rows], "node": child.view(np.int64)})


def _split_all(sketches: DataFrame, runs: int) -> DataFrame:
    starts = mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, keys = _matrix(batch["sketch"]), batch["key"].to_numpy()
            for start in starts if len(keys) else ():
                yield _children(keys, np.full(len(keys), start), values)

    return sketches.select("key", "sketch").mapInPandas(run, "key long, node long")


def _split_again(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                nodes = batch["node"].to_numpy(np.int64).view(np.uint64)
                yield _children(batch["key"].to_numpy(), nodes, _matrix(batch["sketch"]))

    return rows.select("key", "node", "sketch").mapInPandas(run, "key long, node long")


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row of its connected component in a symmetric link matrix."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, label[None, :], len(label)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def _link_small(rows: DataFrame, threshold: float) -> DataFrame:
    """Edges that join the similar-looking sets of each small bucket."""
    likely = threshold - 4 * math.sqrt(threshold * (1 - threshold) / SKETCH)  # four standard deviations below
    buckets = max(1, -(-rows.count() // 20_000))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["node", "key"])
        keys, values = part["key"].to_numpy(), _matrix(part["sketch"])
        starts = np.flatnonzero(np.diff(part["node"].to_numpy(), prepend=part["node"].iloc[0] - 1))
        found = []
        for start, end in zip(starts, np.append(starts[1:], len(keys))):
            own = values[start:end]
            alike = np.stack([(own == row).mean(axis=1) for row in own]) >= likely
            found.append(start + _least_linked(alike))
        return pd.DataFrame({"node": keys, "root": keys[np.concatenate(found)]}).query("node != root")

    return rows.groupBy(F.pmod(F.xxhash64("node"), F.lit(buckets))).applyInPandas(run, "node long, root long")


def _candidate_edges(sketches: DataFrame, threshold: float) -> DataFrame:
    rows, edges, small = _split_all(sketches, runs_needed(threshold)), [], []
    for level in range(DEPTH):
        rows = settled(rows, "buckets")
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("sets"), F.min("key").alias("root")).where("sets > 1")
        shared = rows.join(sizes, "node")
        small.append(shared.where(F.col("sets") <= SMALL_BUCKET).select("key", "node"))
        large = shared.where(F.col("sets") > SMALL_BUCKET)
        if level == DEPTH - 1:
            edges.append(large.select(F.col("key").alias("node"), "root"))
        else:
            rows = _split_again(large.join(sketches, "key"))
    leaves = small[0]
    for part in small[1:]:
        leaves = leaves.union(part)
    leaves = settled(leaves.join(sketches.select("key", "sketch"), "key"), "leaves")
    return _link_small(leaves, threshold).union(edges[0])


def similar(grams: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each two sets have a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(g) for g in grams], np.float64)
    owner = np.repeat(np.arange(len(grams)), sizes.astype(int))
    values, column, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(grams), len(grams)), np.float32), 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        member = np.zeros((len(grams), width), np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        common += member @ member.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _exact_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links of each text to others of its group, and one of the texts it is linked with."""
    groups = members.groupBy("root").agg(F.count(F.lit(1)).alias("_texts"), F.sum("grams").alias("_grams"))
    blocks = F.ceil(F.greatest(F.col("_texts") / BLOCK_TEXTS, F.col("_grams") / BLOCK_GRAMS)).cast("int")
    bundles = max(1, -(-members.count() // 2_000))
    own = F.pmod("key", "_blocks").cast("int")
    placed = (
        members.join(groups.select("root", blocks.alias("_blocks")), "root").withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select(
            "key", "root", "copies", "_own", F.least("_own", "_other").alias("_low"),
            F.greatest("_own", "_other").alias("_high"),
            F.when(F.col("_blocks") > 1, F.col("root")).otherwise(F.pmod("root", F.lit(bundles))).alias("_bundle"),
        )
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        across = part["_low"].iloc[0] != part["_high"].iloc[0]
        found = []
        for _, group in part.sort_values(["root", "key"]).groupby("root", sort=False):
            keys, side = group["key"].to_numpy(), group["_own"].to_numpy()
            linked = similar([word_grams(t) for t in group["text"]], threshold)
            np.fill_diagonal(linked, False)
            counted = linked & (side[:, None] != side[None, :]) if across else linked
            found.append(pd.DataFrame({
                "key": keys, "links": counted @ group["copies"].to_numpy(), "root": keys[_least_linked(linked)],
            }))
        return pd.concat(found)

    with_text = placed.join(texts, "key")
    return with_text.groupBy("_bundle", "_low", "_high").applyInPandas(compare, "key long, links long, root long")


def join_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per distinct text: ``key``, its ``copies``, ``links``, ``class`` and ``first_id``.

    ``links`` counts the other documents that are at least ``threshold`` similar,
    equal texts included.  ``class`` is shared by all texts that links connect,
    and ``first_id`` is the smallest ``doc_id`` in the class; ``is_first`` marks
    the text that holds it.  Texts without words are left out.
    """
    keyed = docs.select("doc_id", text_key().alias("key"), "text").where("key is not null")
    sketches = settled(_sketches(keyed.select("key", "text")), "sketches")
    copies = settled(
        keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("own_id")), "copies"
    )
    groups = connected_components(_candidate_edges(sketches, threshold))
    grouped = groups.union(groups.select("root", "root").distinct())
    members = settled(
        grouped.select(F.col("node").alias("key"), "root").join(sketches.select("key", "grams"), "key")
        .join(copies.select("key", "copies"), "key"), "members",
    )
    wanted = keyed.join(members.select("key"), "key", "left_semi").select("key", "text").dropDuplicates(["key"])
    exact = settled(_exact_links(members, wanted, threshold), "links")
    links = exact.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(exact.select(F.col("key").alias("node"), "root"))
    texts = (
        copies.join(links, "key", "left").join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select(
            "key", "copies", "own_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("root", "key").alias("class"),
        )
    )
    best = texts.groupBy("class").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "key")).alias("_first"))
    return texts.join(best, "class").select(
        "key", "copies", "links", "class", F.col("_first.own_id").alias("first_id"),
        (F.col("key") == F.col("_first.key")).alias("is_first"),
    )


def link_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its class) and ``n_links`` of every document.

    A null text or one without words has no links and is a class of its own.
    """
    rows = docs.select("doc_id", text_key().alias("key"))
    joined = rows.join(join_similar(docs, threshold).select("key", "links", "first_id"), "key", "left")
    return joined.select(
        "doc_id", F.coalesce("first_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the smallest id stays.

    Texts without words are not compared and all stay.
    """
    firsts = join_similar(docs, threshold).where("is_first").select("key", "first_id")
    keyed = docs.withColumn("_key", text_key())
    kept = keyed.join(
        firsts, (F.col("_key") == firsts["key"]) & keyed["doc_id"].eqNullSafe(firsts["first_id"]), "left_semi"
    ).dropDuplicates(["_key"])
    return kept.union(keyed.where("_key is null")).drop("_key")
