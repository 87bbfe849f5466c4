"""Shared pieces of the corpus operators: table access, staging and word rules."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import new_run_dir
from barsmith.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than space, tab, line feed, vertical tab, form feed and return."""

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", list(columns) or None)


def pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "pages", list(columns) or None)


def hand_over_few_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark pass at most ``rows`` rows to Python at once. Its usual 10,000 whole texts take
    hundreds of megabytes in every task; a lower setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers stay for later stages, and what they hold
    is missing there."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts the lineage, and a lost
    executor costs a file read instead of a recomputation."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
