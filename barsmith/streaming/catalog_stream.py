"""Catalogue stream: keep coins and tokens current as catalogue documents land.

Documents land as files in fetch order. Each micro-batch drops documents applied by
an earlier batch (a document delivered twice changes nothing), folds its documents
in (fetched_at, doc_id) order onto the coins the previous batch left, writes the new
coins snapshot, and replaces the token list from it, as the batch import and token
refresh do. Invalid or empty documents contribute no entries and so change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators import catalog as C
from barsmith.schemas import CATALOG_DOCS_SCHEMA
from barsmith.streaming.ingest_stream import _start
from barsmith.streaming.ledger import BatchAttempt, BatchLedger


def document_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed catalogue documents as a streaming DataFrame, oldest files first."""
    reader = spark.readStream.schema(CATALOG_DOCS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class CatalogBatches:
    """The per-batch catalogue step; ``coins`` is the coins table before the stream."""

    def __init__(self, spark: SparkSession, ledger: BatchLedger, coins: DataFrame | None = None):
        self.spark = spark
        self.ledger = ledger
        self.coins = coins

    def __call__(self, docs: DataFrame, batch_id: int) -> None:
        self.ledger.process(batch_id, lambda attempt: self.run(docs, attempt))

    def run(self, docs: DataFrame, attempt: BatchAttempt) -> None:
        """Write the coins and tokens after ``docs`` into ``attempt``."""
        docs = docs.dropDuplicates(["doc_id"])
        applied = self.ledger.read("applied_docs")
        if applied is not None:
            docs = docs.join(applied.select("doc_id"), "doc_id", "left_anti")
        previous = self.ledger.latest("coins")
        if previous is None:
            previous = self.coins
        batch = C.import_coins(docs)
        coins = batch if previous is None else C.merge_coins(previous, batch)
        written = attempt.write("coins", coins.select(*C.COIN_COLUMNS))
        attempt.write("tokens", C.refresh_tokens(written))
        attempt.write("applied_docs", docs.select("doc_id", "fetched_at"))


def start_catalog_stream(spark: SparkSession, landing_dir: str, work_dir: str, checkpoint_dir: str,
                         coins: DataFrame | None = None, files_per_batch: int | None = None,
                         available_now: bool = True, processing_time: str = "4 hours") -> StreamingQuery:
    """Start the catalogue stream; read the current tables with :func:`current_table`."""
    step = CatalogBatches(spark, BatchLedger(spark, work_dir), coins)
    return _start(document_stream(spark, landing_dir, files_per_batch), step, checkpoint_dir, available_now,
                  processing_time)


def current_table(spark: SparkSession, work_dir: str, table: str = "tokens") -> DataFrame | None:
    """``tokens`` or ``coins`` as the newest committed batch left them."""
    return BatchLedger(spark, work_dir).latest(table)
