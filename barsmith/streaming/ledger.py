"""Exactly-once micro-batch outputs on plain Parquet folders.

Spark's checkpoint replays the last micro-batch after a restart, so ``foreachBatch``
may see a batch twice. Every batch writes its tables into a fresh attempt folder,
``<root>/<table>/attempt=<uuid>``, and only then appends one row to the ``commits``
table. Readers keep only committed attempts, and a batch that is already committed is
skipped. Nothing is overwritten or deleted: an attempt that crashed before its commit
row is simply never read.

A batch is known by its number and the id of its streaming query, which lives in the
checkpoint. A new checkpoint over an old folder therefore continues from what the
folder holds, although its batch numbers start at 0 again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.stores import read_or_empty

COMMITS = "commits"
COMMIT_SCHEMA = "sequence long, query_id string, batch_id long, attempt string"


def running_query_id(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being processed; the same after every restart from its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


class BatchLedger:
    """Committed per-batch versions of the tables that streams write under ``root``.

    The driver only ever sees the newest commit and whether the current batch has one, however
    many batches there were.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commits(self) -> DataFrame:
        """One row per committed batch."""
        return read_or_empty(self.spark, self.path(COMMITS), COMMIT_SCHEMA)

    def newest(self) -> Row | None:
        """The newest commit."""
        return self.commits().agg(F.max(F.struct("sequence", "attempt")).alias("last")).first().last

    def process(self, batch_id: int, write: Callable[[BatchAttempt], object]) -> None:
        """Let ``write`` fill an attempt at the running query's batch and commit it, unless that batch is committed."""
        query_id = running_query_id(self.spark)
        if not self.commits().where((F.col("query_id") == query_id) & (F.col("batch_id") == batch_id)).isEmpty():
            return
        last = self.newest()
        attempt = BatchAttempt(self, "a" + uuid.uuid4().hex, last.sequence + 1 if last else 0)
        write(attempt)
        row = self.spark.createDataFrame([(attempt.sequence, query_id, batch_id, attempt.name)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path(COMMITS))

    def read(self, table: str) -> DataFrame | None:
        """Committed rows of ``table``; None before the first commit."""
        if self.newest() is None:
            return None
        rows = self.spark.read.parquet(self.path(table))
        return rows.join(F.broadcast(self.commits().select("attempt")), "attempt", "left_semi").drop("attempt")

    def latest(self, table: str) -> DataFrame | None:
        """The newest committed version of a table that each batch rewrites whole."""
        last = self.newest()
        return last and self.spark.read.parquet(self.path(table)).where(F.col("attempt") == last.attempt).drop("attempt")


class BatchAttempt:
    """One attempt at writing one micro-batch's outputs."""

    def __init__(self, ledger: BatchLedger, name: str, sequence: int):
        self.ledger, self.name, self.sequence = ledger, name, sequence

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this attempt's part of ``table`` and read it back."""
        path = f"{self.ledger.path(table)}/attempt={self.name}"
        df.write.mode("errorifexists").parquet(path)
        return self.ledger.spark.read.schema(df.schema).parquet(path)
