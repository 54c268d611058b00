"""Streaming readers for landed tables (a folder of files, or one file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvkit.sources.schemas import TABLE_SCHEMAS
from clvkit.sources.tables import require_columns
from clvkit.workspace import hadoop_path


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``path``.

    ``path`` is a landing folder, or a single file (then its folder is watched
    for that file name only).  Files are taken oldest first.  A table that
    lacks a declared column raises ``ValueError`` when the stream starts.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    system, full = hadoop_path(spark, path)
    if system.exists(full) and system.getContentSummary(full).getFileCount():
        # The reader would fill a missing column with nulls.
        require_columns(spark.read.parquet(path), TABLE_SCHEMAS[name].fieldNames(), name)
    if system.exists(full) and system.getFileStatus(full).isFile():
        reader = reader.option("pathGlobFilter", full.getName())
        path = full.getParent().toString()
    return reader.parquet(path)
