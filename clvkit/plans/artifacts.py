"""Reuse of stage outputs (tables and models) derived from the same inputs.

Outputs are stored under a key of the input files and of this package's code,
so a later job over unchanged data reuses them, and any change to either
starts afresh.  Seeds are fixed, so a rebuilt output equals the reused one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clvkit.sources.model_store import load_model, model_exists, save_model
from clvkit.sources.sinks import read_newest, write_and_read
from clvkit.workspace import dataset_dir

_CODE_KEY: str | None = None


def code_key() -> str:
    global _CODE_KEY
    if _CODE_KEY is None:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.sha1()
        for base, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(base, name), "rb") as fh:
                        digest.update(fh.read())
        _CODE_KEY = digest.hexdigest()[:10]
    return _CODE_KEY


def artifact_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_dir(spark, data_dir)}/artifacts-{code_key()}/{name}"


def table(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``name``, built and written first if absent."""
    path = artifact_path(spark, data_dir, name)
    stored = read_newest(spark, path)
    return write_and_read(spark, build(), path) if stored is None else stored


def model(spark: SparkSession, path: str, fit: Callable[[], PipelineModel], refit: bool = False) -> PipelineModel:
    """The model saved at ``path``, fitted and saved first if absent or if ``refit`` is set."""
    if refit or not model_exists(spark, path):
        save_model(fit(), path)
    return load_model(path)[0]
