"""Crawled documents to training tokens, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of the other tables. All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import decontaminate, near_copies, quality, secrets
from meterflow.llm.frames import stored
from meterflow.llm.jobs import digest_tokens
from meterflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break the quality rules."""
    return quality.kept_documents(docs)


def near_copy_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.first_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return secrets.redact_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the texts, and decodes them again as a check."""
    return digest_tokens(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copy_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_redaction),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over the folder's documents; each stage's is stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
