"""Where jobs keep the tables, models and staged intermediates they write.

Everything goes under one shared folder.  By default that is the folder the
cluster names in ``spark.checkpoint.dir`` (a ``clvkit`` subfolder of it); a job
may name another one with ``spark.clvkit.workspace``.  Only a local session
(``local[...]`` master) with neither setting gets a fresh temporary folder, so
that a laptop run works out of the box; on a cluster a missing setting is an
error, because a machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.clvkit.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def workspace_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    explicit = _conf(spark, WORKSPACE_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, CHECKPOINT_CONF)
    if checkpoint is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} (or {WORKSPACE_CONF}) to a folder shared by all executors"
            )
        checkpoint = tempfile.mkdtemp(prefix="clvkit-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, checkpoint)
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/") + "/clvkit"


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and its full path there."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(found)


def _folder_name(path: str, *parts: str) -> str:
    digest = hashlib.sha1("\n".join((path, *parts)).encode()).hexdigest()[:10]
    return f"{path.rstrip('/').rsplit('/', 1)[-1] or 'data'}-{digest}"


def dataset_key(spark: SparkSession, data_dir: str) -> str:
    """A name for the present content of an input folder, on any file system.

    It changes when a file below the folder is added, removed or rewritten, so
    models and tables derived from one version are never reused for another.
    """
    system, path = hadoop_path(spark, data_dir)
    files = []
    if system.exists(path):
        found = system.listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return _folder_name(str(path), *sorted(files))


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for what can be reused while the content of ``data_dir`` stays the same."""
    return f"{workspace_root(spark)}/{dataset_key(spark, data_dir)}"


def state_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for current tables, stream progress and reports of ``data_dir``.

    It depends on the folder's full path alone, so merges and streams carry on
    when new files land.
    """
    return f"{workspace_root(spark)}/{_folder_name(str(hadoop_path(spark, data_dir)[1]))}"


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once to a fresh staging folder and read it back.

    This cuts the lineage at a durable copy: later actions re-read the staged
    Parquet instead of recomputing the plan, and a lost executor costs a
    re-read, not a re-run of the upstream shuffles.
    """
    path = f"{workspace_root(spark)}/staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, spark: SparkSession, name: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Stage a per-group table and mark it for broadcast when its row count is checked small.

    Per-group tables (thresholds, quantile brackets, value ranges) are joined
    back to row-level data on the group key.  A shuffle join on a key with few
    values would put each group's rows into one task, so such a table is
    broadcast instead, but only after its row count is verified to be at
    most ``max_rows``; above that the ordinary shuffle join is kept.
    """
    staged = stage(df, spark, name)
    if staged.count() <= max_rows:
        from pyspark.sql import functions as F

        return F.broadcast(staged)
    return staged
