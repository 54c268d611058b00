"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clvkit.workspace import stage


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared workspace and read it back.

    Later steps reuse the stored rows, and losing an executor never repeats the
    work that made them.
    """
    return stage(df, df.sparkSession, name)
