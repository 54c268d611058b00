"""Rows and columns that the stages of a run pass on, counted while they run.

The counts are observed metrics of the jobs that write the stages' results, so
they cost no pass of their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class StageCounts:
    """Collects row counts by stage name; columns are counted from the frames."""

    columns: dict[str, int] = field(default_factory=dict)
    fixed: dict[str, int] = field(default_factory=dict)
    observed: list[Observation] = field(default_factory=list)

    def watch(self, df: DataFrame, columns: int | None = None, **stages: Column | None) -> DataFrame:
        """``df``, whose rows count for each named stage where its condition holds (None: all rows).

        The frame returned must be written or otherwise run as a whole once.
        """
        observation = Observation()
        self.observed.append(observation)
        self.columns |= dict.fromkeys(stages, len(df.columns) if columns is None else columns)
        every = F.lit(True)
        return df.observe(observation, *[F.count_if(every if c is None else c).alias(name) for name, c in stages.items()])

    def rows(self) -> dict[str, int]:
        """Rows by stage; waits for jobs that still run."""
        found: dict[str, int] = {}
        for observation in self.observed:
            found |= observation.get
        return found | self.fixed

    def table(self, spark: SparkSession, stages: dict[str, str]) -> DataFrame:
        """``Position, Stage, RowCount, ColumnCount`` in the order of ``stages``, which gives their titles."""
        rows = self.rows()
        found = [(k, title, rows[name], self.columns[name]) for k, (name, title) in enumerate(stages.items(), 1)]
        return spark.createDataFrame(found, "Position int, Stage string, RowCount bigint, ColumnCount int")
