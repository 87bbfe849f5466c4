"""Stored tables: one Parquet dataset per table under a data folder.

Readers select only the columns a job needs so that the scan's ``ReadSchema`` is
pruned, and leave filtering to the caller so that predicates reach the scan as
``PushedFilters``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.functions import intervals as IV

CANDLE_COLUMNS = [
    "symbol", "interval_type", "open_time", "close_time", "open_price", "high_price", "low_price",
    "close_price", "volume", "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume", "created_at", "updated_at",
]

BAR_KEY = ["symbol", "interval_type", "open_time"]

BAR_VALUE_COLUMNS = [
    "open_price", "high_price", "low_price", "close_price", "volume", "quote_asset_volume",
    "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
]
"""The values of a bar, in storage order; revisions are judged on these."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name``: a ``name.parquet`` file or folder under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


STORE_PARTITIONS = ["interval_ms", "period_start"]
"""Partition columns of a candle store written by the jobs: the bar width in
milliseconds (as a folder name ``1m`` and ``1M`` would collide on case-insensitive file
systems; ``1M`` is 30 days here) and the UTC start date of the open time's period.
Never the symbol: symbols are many and skewed, widths and periods are few and even."""

# Period of a partition by bar width, so that partitions hold comparable row counts
# (about a thousand bars per symbol): a day for bars up to 15m, a month up to 4h, a
# year for longer bars.
DAILY_PERIOD_MAX_MS = 900_000
MONTHLY_PERIOD_MAX_MS = 14_400_000


def candles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The candle store, partitioned or not; partition columns only when asked for."""
    df = read_table(spark, data_dir, "candles", columns)
    return df if columns else df.drop(*STORE_PARTITIONS)


def candle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys of the store, plus its partition columns when it is partitioned, so
    that range predicates on keys can also prune partitions."""
    df = read_table(spark, data_dir, "candles")
    return df.select(*BAR_KEY, *[c for c in STORE_PARTITIONS if c in df.columns])


def utc_date_literal(ms: int):
    """The UTC calendar date of an epoch-millisecond instant, as a Python date."""
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).date()


def _code_width(code: str | None) -> int | None:
    if code is None:
        return None
    return IV.FIXED_WIDTH_MS.get(code, IV.MONTH_AS_DAYS_MS if code == IV.MONTH_CODE else None)


def period_start_literal(ms: int, width: int | None):
    """Start date of the partition period holding an open time; the year's start when
    the width is unknown (the earliest any period can start)."""
    day = utc_date_literal(ms)
    if width is not None and width <= DAILY_PERIOD_MAX_MS:
        return day
    if width is not None and width <= MONTHLY_PERIOD_MAX_MS:
        return day.replace(day=1)
    return day.replace(month=1, day=1)


def period_start_column() -> Column:
    """Spark expression of the partition period start of each bar."""
    day = F.date_from_unix_date(F.floor(F.col("open_time") / F.lit(IV.DAY_MS)).cast("int"))
    width = IV.width_ms(F.col("interval_type"))
    return (F.when(width <= F.lit(DAILY_PERIOD_MAX_MS), day)
             .when(width <= F.lit(MONTHLY_PERIOD_MAX_MS), F.trunc(day, "month"))
             .otherwise(F.trunc(day, "year")))


def store_partition_predicate(df: DataFrame, code: str | None, lo: int, hi: int) -> Column:
    """Partition filter implied by ``open_time`` in ``[lo, hi]`` (and the interval code,
    when given) on a partitioned store; TRUE on a store without partition columns."""
    cond = F.lit(True)
    width = _code_width(code)
    if "period_start" in df.columns:
        cond = cond & F.col("period_start").between(F.lit(period_start_literal(lo, width)),
                                                    F.lit(utc_date_literal(hi)))
    if width is not None and "interval_ms" in df.columns:
        cond = cond & (F.col("interval_ms") == F.lit(width))
    return cond


def write_candles(bars: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write bars as a store partitioned by ``STORE_PARTITIONS``: one shuffle on the
    partition columns, in which large partitions are split over several tasks, and rows sorted by symbol
    and open time inside each file so Parquet row-group statistics skip symbols and
    times that a query does not ask for."""
    parts = [IV.width_ms(F.col("interval_type")).alias("interval_ms"), period_start_column().alias("period_start")]
    staged = bars.drop(*STORE_PARTITIONS).select("*", *parts)
    (staged.hint("rebalance", *STORE_PARTITIONS).sortWithinPartitions(*STORE_PARTITIONS, "symbol", "open_time")
     .write.mode(mode).partitionBy(*STORE_PARTITIONS).parquet(path))


def read_written_candles(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Bars written by :func:`write_candles`, with the columns of ``schema``; none if no bar was written."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed kline pages, one row per fetch (a fetch delivered twice repeats its row)."""
    return read_table(spark, data_dir, "kline_pages")


def catalog_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched exchange catalogue documents."""
    return read_table(spark, data_dir, "catalog_docs")


def collection_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-series collection cursor table."""
    return read_table(spark, data_dir, "collection_control")


def collection_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per collection attempt."""
    return read_table(spark, data_dir, "collection_logs")
