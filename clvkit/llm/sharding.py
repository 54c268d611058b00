"""Placement of rows on shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  At each level every child draws a
number from the row's key and the child's name, scaled by the child's weight,
and the largest draw wins.  A child's draw depends on nothing but itself, so
changing a weight only moves rows into or out of the subtrees above and below
it.  A shard added as a region of its own takes rows only into itself; a shard
added to an existing rack also draws rows to its neighbours there.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvkit.llm.storage import settled


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def regular_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Shards 0..n-1 of equal weight, filled into racks and regions of fixed size."""
    return [Shard(k // (per_rack * racks), k // per_rack, k) for k in range(shards)]


def _heaviest_draw(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the largest ln(u) / weight, u uniform in (0, 1) by key and child."""
    def draw(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}{child}")), 12)
        u = (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
        return F.struct((F.log(u) / weight).alias("draw"), F.lit(child).alias("child"))

    draws = [draw(child, weight) for child, weight in sorted(weights.items()) if weight > 0]
    return F.array_max(F.array(*draws))["child"]


def place(rows: DataFrame, key: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """Add the shard of each row; ``key`` and ``tree`` alone decide it.

    Rows with a null key share one shard.  Children of weight 0 get no rows.
    """
    regions, racks, leaves = defaultdict(float), defaultdict(lambda: defaultdict(float)), defaultdict(dict)
    for s in tree:
        regions[s.region] += s.weight
        racks[s.region][s.rack] += s.weight
        leaves[s.rack][s.shard] = s.weight
    if not any(s.weight > 0 for s in tree):
        raise ValueError("the tree has no shard of positive weight")

    def below(parent: str, level: str, children: dict[int, dict[int, float]]) -> Column:
        chosen = F.lit(None).cast("int")
        for node, weights in sorted(children.items()):
            if any(w > 0 for w in weights.values()):
                chosen = F.when(F.col(parent) == node, _heaviest_draw(F.col(key), level, weights)).otherwise(chosen)
        return chosen

    return (
        rows.withColumn("_region", _heaviest_draw(F.col(key), "region", regions))
        .withColumn("_rack", below("_region", "rack", racks))
        .withColumn(name, below("_rack", "shard", leaves))
        .drop("_region", "_rack")
    )


def number_slots(placed: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2... without gathering a shard in one task.

    Rows are numbered within each (partition, shard) and shifted by the counts
    of earlier partitions, so the largest group is one partition of the input.
    """
    marked = settled(
        placed.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "shard-rows"
    )
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        marked.groupBy("_part", shard).agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    )
    local = F.row_number().over(Window.partitionBy("_part", shard).orderBy("_at")) - 1
    return (
        marked.withColumn("_local", local).join(offsets, ["_part", shard])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_at", "_local", "_offset")
    )


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place documents on ``shards`` equal shards and show where one more shard would put them.

    The size of a document is the UTF-8 length of its text, 0 if null, plus 16.
    ``grown_shard`` is the shard with one shard more, which stands in a region
    of its own.
    """
    tree = regular_tree(shards)
    grown = [*tree, Shard(tree[-1].region + 1, tree[-1].rack + 1, shards)]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
    )
    placed = place(place(rows, "doc_id", tree), "doc_id", grown, "grown_shard")
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
