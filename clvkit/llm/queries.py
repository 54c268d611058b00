"""The corpus operators applied to stored tables.

Each function takes a session and the folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet, and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clvkit.llm import (
    context_tree, decontaminate, html_text, language, licenses, minhash_dedup, ngram_join, packing, quality, secrets,
    sharding,
)
from clvkit.sources.tables import table_path
from clvkit.workspace import state_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def secret_ledger(spark: SparkSession, data_dir: str) -> str:
    """Folder of the secret ledger of ``data_dir``, which all scans of its texts share."""
    return f"{state_dir(spark, data_dir)}/secret-ledger"


def vocabulary() -> str:
    """Vocabulary file of the packing tokenizer, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secrets.summarise(secrets.scan_versions(read(spark, data_dir, "documents"), secret_ledger(spark, data_dir)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.shard_documents(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.apply_rules(quality.text_statistics(docs)).drop("text", "lang")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, their ids as a checksum, and their place in training sequences."""
    packed = packing.pack_pieces(packing.cut_pieces(read(spark, data_dir, "documents"), vocabulary()))
    return packing.digest_ids(packed)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.link_documents(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontaminate.leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.scan_licences(read(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    docs = read(spark, data_dir, "documents")
    return context_tree.score_texts(docs.select("doc_id", "text", language.held_out(parts=7).alias("held_out")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether the document is the one to keep."""
    return minhash_dedup.find_near_duplicates(read(spark, data_dir, "documents"))
