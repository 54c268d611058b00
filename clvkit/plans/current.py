"""Current-state tables kept by merging batches: latest extract, newest score.

Each merge writes a complete new version of the table, so an interrupted merge
leaves the previous one intact.  The merge is the associative ``latest_per_key``
reduction, so feeding batches in any split or order, or a batch twice, gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from clvkit.operators.latest import merge_latest
from clvkit.sources.sinks import read_newest, write_and_read


def merge_into_current(spark: SparkSession, path: str, batch: DataFrame, order: list[Column]) -> DataFrame:
    """Merge a batch into the table at ``path``: per customer, the greatest row under ``order`` stays."""
    return write_and_read(spark, merge_latest(read_newest(spark, path), batch, ["customer_id"], order), path)
