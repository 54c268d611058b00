"""Each event with the best fact that was known about its key by then.

Events and facts are sorted together by key and time over all partitions, and
the greatest fact so far is carried along.  A key with many rows stretches over
several partitions; what earlier ones knew is then carried across their borders,
by a table with at most one row per partition.  No key has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvkit.workspace import stage


def join_best_known(events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str,
                    order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Every row of ``events`` with ``columns`` of the greatest fact under ``order`` known at its time.

    A fact counts for events of the same ``key`` at or after ``fact_time``.  The
    columns are null for an event without one, and for one without a key or time.
    """
    best = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"_f{i}") for i, c in enumerate(columns)])
    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(fact_time).alias("_time"), F.lit(0).alias("_kind"), best.alias("_fact")
    )
    asked = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_kind"), F.struct("*").alias("_event"))
    rows = known.unionByName(asked, allowMissingColumns=True)
    # The hash also spreads rows of one key and time.
    spread = rows.repartitionByRange("_key", "_time", "_kind", F.xxhash64("_event", "_fact"))
    placed = stage(spread.withColumn("_part", F.spark_partition_id()), events.sparkSession, "best-known")
    so_far = Window.partitionBy("_key", "_part").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.groupBy("_key", "_part").agg(F.max("_fact").alias("_end"))
    carried = ends.select("_key", "_part", F.max("_end").over(earlier).alias("_carried")).where("_carried is not null")
    found = placed.withColumn("_fact", F.max("_fact").over(so_far)).where("_kind = 1").join(F.broadcast(carried), ["_key", "_part"], "left")
    greatest = F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(), F.greatest("_fact", "_carried"))
    return found.select("_event.*", greatest.alias("_best")).select(
        *events.columns, *[F.col("_best")[f"_f{i}"].alias(c) for i, c in enumerate(columns)]
    )
