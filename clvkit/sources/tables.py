"""Readers for the stored tables and the raw CSV export.

Readers bind columns by name to a declared schema: extra columns are ignored,
a missing business column is an error, and nothing is type-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.sources.schemas import (
    CSV_HEADER,
    LINE_TEXT_COLUMNS,
    TABLE_SCHEMAS,
)
from clvkit.workspace import hadoop_path


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Raise ``ValueError`` naming every required column ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; it has {df.columns}")


def _require_path(spark: SparkSession, path: str) -> None:
    """Fail when the session's file systems have nothing at ``path``."""
    system, full = hadoop_path(spark, path)
    if not system.exists(full):
        raise FileNotFoundError(f"input path does not exist: {path}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table and project it onto its declared schema.

    Columns are selected and cast by name, so column order and extra columns
    in the file do not matter; a missing column raises ``ValueError``.
    """
    _require_path(spark, path)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    require_columns(df, schema.fieldNames(), name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed invoice lines (all business columns text)."""
    return read_table(spark, path, "invoice_lines")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "customer_snapshots")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "value_scores")


def read_playbook(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "segment_playbook")


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw retail CSV exports into the landed line layout.

    The files are ISO-8859-1 with a header row and doubled quotes inside
    quoted fields, which may hold line breaks; a file is therefore read by one
    task.  Every column is read as text; the landing columns are taken
    from the file name and modification time.
    """
    _require_path(spark, path)
    raw = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    require_columns(raw, [c for c, _ in CSV_HEADER], "invoice CSV")
    return raw.select(
        *[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in CSV_HEADER],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingested_at"),
    )


def require_line_columns(df: DataFrame) -> None:
    require_columns(df, LINE_TEXT_COLUMNS, "invoice lines")
