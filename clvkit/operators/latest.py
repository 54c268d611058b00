"""Pick one row per key by an ordering, as an associative merge.

``latest_per_key`` keeps, for every key, the row that is greatest under a list
of ordering columns.  It is a ``max`` over a struct whose leading fields are the
ordering columns, so Spark reduces each input partition before the shuffle: a
key holding a third of all rows sends one row per partition.  Spark sorts a
partition by key for this where the struct holds text.

Because ``max`` is associative and commutative, merging a table in batches in
any order (``merge_latest``) gives the same rows as one pass over all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_lowest(x: Column) -> list[Column]:
    """Ordering fields that rank NULL and NaN below every number."""
    valid = x.isNotNull() & ~F.isnan(x)
    return [valid, F.when(valid, x)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """One row per key: the greatest under ``order``, then under all columns.

    Trailing fields compare every remaining column, so identical repeats
    collapse to one row and any leftover tie is broken deterministically.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def merge_latest(
    current: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Merge ``batch`` into ``current`` keeping the greatest row per key."""
    combined = batch if current is None else current.unionByName(batch)
    return latest_per_key(combined, keys, order)
