"""Writers for the tables the jobs produce.

A table's folder holds one folder per version, ``v<number>-<random>``.  A write
adds a version and never replaces or deletes files, so readers of the old one
are not disturbed and an interrupted write is never read.  Old versions can be
removed when no job reads them any more.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from clvkit.workspace import hadoop_path

_VERSION = re.compile(r"v(\d+)-\w+")


def finished_versions(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """``(number, time, folder)`` of every version at ``path`` that has finished writing, oldest first."""
    system, root = hadoop_path(spark, path)
    if not system.exists(root):
        return []
    found = []
    for status in system.listStatus(root):
        folder = status.getPath()
        version = _VERSION.fullmatch(folder.getName())
        if version and system.exists(folder.suffix("/_SUCCESS")):
            found.append((int(version[1]), status.getModificationTime(), folder.toString()))
    return sorted(found)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version at ``path``, or None."""
    found = finished_versions(spark, path)
    return found[-1][2] if found else None


def next_version(spark: SparkSession, path: str, number: int | None = None) -> str:
    """A folder for one more version, with the given number or the one after the newest."""
    if number is None:
        found = finished_versions(spark, path)
        number = found[-1][0] + 1 if found else 0
    return f"{path}/v{number}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", number: int | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``path``; return the version's folder.

    ``fmt`` is ``parquet`` (default) or ``csv`` (with a header row).
    """
    folder = next_version(df.sparkSession, path, number)
    if fmt == "csv":
        df.write.option("header", True).csv(folder)
    else:
        df.write.parquet(folder)
    return folder


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it as read back from storage."""
    return spark.read.parquet(write_table(df, path))


def read_newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the Parquet table at ``path``, or None."""
    folder = newest_version(spark, path)
    return spark.read.parquet(folder) if folder else None
