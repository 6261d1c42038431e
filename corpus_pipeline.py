"""From raw documents to token files: five stages, each working on what the one before kept.

    run(spark, "/data/raw")

``documents``, ``labels`` and ``benchmark`` are read from the given folder. Every stage is written
as Parquet below the session's shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.minhash import drop_near_duplicates
from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.quality import keep_good_documents
from ledgerline.llm.tables import stage
from ledgerline.llm.token_store import tokenize_documents
from ledgerline.session import read_table


def reject_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return keep_good_documents(docs, read_table(spark, root, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return tokenize_documents(docs)


STAGES = [
    ("quality", reject_poor_text),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one tells of the token files."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), f"pipeline-{name}")
    return docs
