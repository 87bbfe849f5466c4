"""Prepare a training corpus from raw documents, one stage after another.

Every stage reads all that the one before it kept and is written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.joins import broadcast_if_small
from barsmith.llm.common import DOCUMENT_COLUMNS, documents, staged
from barsmith.llm.decontamination import find_leaks
from barsmith.llm.language import UNDETERMINED, identify_languages, train_language_model
from barsmith.llm.mixing import mix_sources
from barsmith.llm.near_duplicates import link_groups
from barsmith.llm.secret_scan import redact_secrets, scan_secrets
from barsmith.sources.tables import read_table

LEAST_LANGUAGE_SHARE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in a known language and name it; texts without letters, or in no language for the most part, go."""
    found = identify_languages(docs.select(DOCUMENT_COLUMNS), train_language_model(docs))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of each group of near duplicates."""
    kept = staged(link_groups(docs).where("doc_id = component_id").select("doc_id").distinct(), "kept")
    return docs.join(broadcast_if_small(kept), "doc_id", "left_semi").select(DOCUMENT_COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = staged(find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(DOCUMENT_COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with its secrets blanked out."""
    clean = redact_secrets(docs, scan_secrets(docs, F.col("source")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(DOCUMENT_COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the source mix takes, with how often it repeats each."""
    mixed = mix_sources(docs, carry=["text", "lang", "n_chars"])
    return mixed.where("repeats > 0").select(*DOCUMENT_COLUMNS, "repeats")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir`` and return the last one's result."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
