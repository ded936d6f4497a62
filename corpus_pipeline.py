"""Prepare a corpus for training, stage by stage.

Each stage reads the documents that the one before it kept and is written as
Parquet before the next one starts, so a stopped run loses one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smichut.llm import bpe, mixing, near_duplicates, quality, secrets
from smichut.llm.columns import free_name
from smichut.operators.sizing import saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdict = free_name(docs, "quality")
    return quality.with_quality(docs, verdict).filter(f"{verdict}.kept").select(*docs.columns)


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80% alike."""
    return near_duplicates.deduplicated(docs, size=5, percent=80)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all texts."""
    return secrets.redacted(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all texts."""
    return bpe.with_token_ids(docs, out="ids").select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_texts),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
