"""Stores that jobs add to, run after run, on plain Parquet folders.

Nothing is rewritten or deleted. Bars are appended. Tables whose rows change keep every image of a
row with the version that wrote it; readers take the newest image of each key. A run that stopped
halfway can therefore simply be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.sources import tables as T

CONTROL = ("symbol string, interval_type string, last_collected_time long, status string, error_count int, "
           "last_error string, created_at timestamp, updated_at timestamp")
LOGS = ("log_id long, symbol string, interval_type string, collection_type string, start_time long, end_time long, "
        "records_collected int, status string, error_message string, execution_time decimal(10,3), created_at timestamp")
QUARANTINE = ("fetch_id long, arrival long, symbol string, interval_type string, position int, reason string, detail string")
BARS = ("symbol string, interval_type string, open_time long, close_time long, open_price decimal(20,8), high_price decimal(20,8), "
        "low_price decimal(20,8), close_price decimal(20,8), volume decimal(20,8), quote_asset_volume decimal(20,8), "
        "number_of_trades int, taker_buy_base_asset_volume decimal(20,8), taker_buy_quote_asset_volume decimal(20,8), "
        "fetch_id long, created_at timestamp, updated_at timestamp")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet folder at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class KeyedTable:
    """A table with one row per ``key``, kept as all images that its rows ever had.

    Columns named in ``kept`` hold what the first image of a key said, like a creation time; the
    others hold what the newest one says. Writing the same rows under the same version again
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: str, kept: Sequence[str] = ()):
        self.spark, self.path, self.key, self.kept = spark, path, list(key), list(kept)
        self.schema = f"{schema}, version long, deleted boolean"
        self.columns = spark.createDataFrame([], schema).columns

    def images(self) -> DataFrame:
        """Every image of every row, with its ``version`` and whether it says that the row is ``deleted``."""
        return read_or_empty(self.spark, self.path, self.schema)

    def upsert(self, rows: DataFrame, version: int) -> None:
        (rows.select(*self.columns, F.lit(version).cast("long").alias("version"), F.lit(False).alias("deleted"))
         .write.mode("append").parquet(self.path))

    def delete(self, keys: DataFrame, version: int) -> None:
        """Remove the rows of ``keys``; a later upsert brings a key back as a new row."""
        types = {f.name: f.dataType for f in self.images().schema}
        values = [(F.col(c) if c in self.key else F.lit(None)).cast(types[c]).alias(c) for c in self.columns]
        (keys.select(*values, F.lit(version).cast("long").alias("version"), F.lit(True).alias("deleted"))
         .write.mode("append").parquet(self.path))

    def current(self, version: int | None = None) -> DataFrame:
        """The table as it is now, or as it was after ``version``."""
        images = self.images() if version is None else self.images().where(F.col("version") <= version)
        born = F.max(F.when(F.col("deleted"), F.col("version")))
        latest = [c for c in self.columns if c not in self.key + self.kept]
        rows = images.groupBy(*self.key).agg(
            F.max_by(F.struct("deleted", *latest), "version").alias("last"), born.alias("gone"),
            *([F.array_sort(F.collect_set(F.struct("version", *self.kept))).alias("past")] if self.kept else []))
        first = [F.get(F.filter("past", lambda p: F.col("gone").isNull() | (p["version"] > F.col("gone"))), 0)[c].alias(c) for c in self.kept]
        return rows.where("not last.deleted").select(*self.key, *[F.col(f"last.{c}") for c in latest], *first).select(self.columns)


class MarketStore:
    """Bars, cursors, the collection log and the quarantine under ``root``.

    The tables under ``data_dir``, if given, are what the store starts from; they are only read.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark, self.root, self.data_dir = spark, root.rstrip("/"), data_dir
        self.control = KeyedTable(spark, f"{self.root}/collection_control", SERIES_KEY, CONTROL, ["created_at"])
        self.logs = KeyedTable(spark, f"{self.root}/collection_logs", ["log_id"], LOGS)
        self.quarantine = KeyedTable(spark, f"{self.root}/quarantine", ["fetch_id", "position", "reason"], QUARANTINE)

    def appended(self) -> DataFrame:
        """The bars that jobs appended, with the store's partition columns."""
        return read_or_empty(self.spark, f"{self.root}/candles", f"{BARS}, interval_ms long, period_start date")

    def layers(self) -> list[DataFrame]:
        """The bars that the store started from and those appended since, each with its own partition columns."""
        start = [T.read_table(self.spark, self.data_dir, "candles")] if self.data_dir else []
        return [*start, self.appended()]

    def candles(self, columns: Sequence[str]) -> DataFrame:
        """All stored bars."""
        return reduce(DataFrame.unionByName, [layer.select(*columns) for layer in self.layers()])

    def append(self, bars: DataFrame) -> None:
        T.write_candles(bars, f"{self.root}/candles", mode="append")

    def cursors(self) -> DataFrame | None:
        """The collection cursors as the last run left them; None before the first run."""
        rows = self.control.current()
        return None if rows.isEmpty() else rows
