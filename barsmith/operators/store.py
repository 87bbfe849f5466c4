"""Maintenance of the candle store: retention, pruning of delisted symbols, exports
and bounded reads. Pure functions return the kept rows and a report; the jobs write
them to new locations, never over the path being read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions.intervals import DAY_MS
from barsmith.operators.catalog import flatten_entries, valid_documents
from barsmith.sources.tables import store_partition_predicate

LAST_MS = 253_402_300_799_999
"""The last millisecond of year 9999, the open end of an unbounded range."""

SHORT_INTERVALS = ("1m", "3m", "5m")


def expired(as_of: int, days: int = 90, intervals: Sequence[str] = SHORT_INTERVALS):
    """Predicate of bars past retention: listed (case-sensitive) short intervals opened
    more than ``days`` days before ``as_of``."""
    return F.col("interval_type").isin(*intervals) & (F.col("open_time") < F.lit(as_of - days * DAY_MS))


def retention(candles: DataFrame, as_of: int, days: int = 90,
              intervals: Sequence[str] = SHORT_INTERVALS) -> tuple[DataFrame, DataFrame]:
    """(retained rows, per-series report of deleted rows and newest deleted open time)."""
    gone = expired(as_of, days, intervals)
    report = (candles.where(gone).groupBy(*SERIES_KEY)
              .agg(F.count(F.lit(1)).alias("rows_deleted"), F.max("open_time").alias("newest_deleted_open_time")))
    return candles.where(~gone), report


def cascade_prune(candles: DataFrame, control: DataFrame, token_symbols: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept candles, kept control rows, report): rows of symbols that are not tokens are
    removed; the report counts them per table and series."""
    tokens = token_symbols.select("symbol").distinct()
    orphan_bars = candles.join(tokens, "symbol", "left_anti")
    orphan_ctl = control.join(tokens, "symbol", "left_anti")
    report = (orphan_bars.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("rows_removed"))
              .select(F.lit("candles").alias("table_name"), *SERIES_KEY, "rows_removed")
              .unionByName(orphan_ctl.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("rows_removed"))
                           .select(F.lit("collection_control").alias("table_name"), *SERIES_KEY, "rows_removed")))
    return candles.join(tokens, "symbol", "left_semi"), control.join(tokens, "symbol", "left_semi"), report


def delisted(coins: DataFrame, docs: DataFrame) -> DataFrame:
    """Symbols of ``coins`` that no document of the latest valid snapshot lists.

    Documents fetched at the same instant form one snapshot; unreadable or empty ones
    count for nothing, so they never delist a coin.
    """
    valid = valid_documents(docs)
    latest = valid.join(F.broadcast(valid.agg(F.max("fetched_at").alias("fetched_at"))), "fetched_at", "left_semi")
    return coins.select("symbol").join(flatten_entries(latest).select("symbol").distinct(), "symbol", "left_anti")


def created_since(df: DataFrame, as_of: int, days: int = 30) -> DataFrame:
    """Rows created in the ``days`` days before ``as_of`` (a UTC instant)."""
    return df.where(F.col("created_at") >= F.timestamp_millis(F.lit(as_of - days * DAY_MS)))


def candle_range(candles: DataFrame, symbols: Sequence[str] = (), interval: str = "1h",
                 start: int | None = None, end: int | None = None) -> DataFrame:
    """Bars of the listed symbols (all when empty) at one interval between optional
    open-time bounds, with only the price and volume columns. Every bound is a literal
    predicate that reaches the Parquet scan; on a partitioned store (``candles`` read
    with its partition columns) the interval and bounds also prune partitions."""
    cond = (F.col("interval_type") == F.lit(interval)) & store_partition_predicate(
        candles, interval, start if start is not None else 0, end if end is not None else LAST_MS)
    if symbols:
        cond = cond & F.col("symbol").isin(*symbols)
    if start is not None:
        cond = cond & (F.col("open_time") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("open_time") <= F.lit(end))
    return candles.where(cond).select("symbol", "open_time", "open_price", "high_price", "low_price",
                                      "close_price", "volume")
