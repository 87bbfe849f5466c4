"""The indicator refresh job and what reads its stored table: signals and recent rows.

One job for every active token at one interval: a semi-join to the (size-checked,
broadcast) token list, one shuffle on the series key, the newest ``limit`` bars per
series via ``WindowGroupLimit``, the indicators over that tail, and an upsert into
the store's indicator table keyed by (symbol, interval_type, timestamp). Signals and
recent rows come from that table; if the store has none yet, it is refreshed first.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions.joins import broadcast_if_small
from barsmith.operators import indicators as I
from barsmith.operators import signals as G
from barsmith.operators.collection import DEFAULT_AS_OF
from barsmith.operators.refresh_history import VALUES, refresh_history
from barsmith.plans.catalog_jobs import active_trading_tokens, current_tokens
from barsmith.session import new_run_dir
from barsmith.sources.stores import KeyedTable, MarketStore
from barsmith.sources.tables import candles as read_candles

INDICATOR_KEY = ["symbol", "interval_type", "timestamp"]
STORED_COLUMNS = INDICATOR_KEY + ["current_price"] + I.INDICATOR_COLUMNS + ["created_at"]


BAR_COLUMNS = ["symbol", "interval_type", "open_time", "high_price", "low_price", "close_price", "volume"]
INDICATORS = ("symbol string, interval_type string, timestamp long, current_price decimal(20,8), "
              + ", ".join(f"{c} decimal({10 if scale == 4 else 20},{scale})" for c, scale in I.STORED_SCALE.items())
              + ", created_at timestamp, updated_at timestamp")


def universe_bars(spark: SparkSession, data_dir: str, interval: str, bars: DataFrame | None = None) -> DataFrame:
    """Bars at ``interval`` of the active trading tokens (the collection universe), among ``bars``
    or else the table under ``data_dir``."""
    tokens = broadcast_if_small(active_trading_tokens(current_tokens(spark, data_dir)).select("symbol"))
    bars = read_candles(spark, data_dir, BAR_COLUMNS) if bars is None else bars
    return bars.where(F.col("interval_type") == F.lit(interval)).join(tokens, "symbol", "left_semi")


def snapshots(spark: SparkSession, data_dir: str, interval: str = "1h", limit: int = 1000, bars: DataFrame | None = None) -> DataFrame:
    """Latest snapshot of every active series with the ``ok`` flag and tail size."""
    return I.latest_snapshots(universe_bars(spark, data_dir, interval, bars), limit)


def upsert_indicators(existing: DataFrame | None, rows: DataFrame, created_at=None) -> DataFrame:
    """Stored indicator rows after upserting ``rows`` (rounded as stored): every value is
    replaced, ``created_at`` of an existing row is kept."""
    stamp = created_at if created_at is not None else F.current_timestamp()
    fresh = I.round_as_stored(rows.select(*INDICATOR_KEY, "current_price", *I.INDICATOR_COLUMNS))
    if existing is None:
        return fresh.withColumn("created_at", stamp).select(*STORED_COLUMNS)
    old = existing.select(*INDICATOR_KEY, F.col("created_at").alias("_created"))
    kept = existing.join(fresh.select(*INDICATOR_KEY), INDICATOR_KEY, "left_anti").select(*STORED_COLUMNS)
    updated = fresh.join(old, INDICATOR_KEY, "left").withColumn(
        "created_at", F.coalesce(F.col("_created"), stamp)).select(*STORED_COLUMNS)
    return kept.unionByName(updated)


def indicator_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """The stored indicator table; an upsert keeps a row's creation time."""
    return KeyedTable(spark, f"{store_dir.rstrip('/')}/indicators", INDICATOR_KEY, INDICATORS, ["created_at"])


def indicator_refresh_job(spark: SparkSession, data_dir: str, interval: str = "1h", limit: int = 1000,
                          store_dir: str | None = None, now_ms: int | None = None) -> DataFrame:
    """Latest indicator snapshot of every active series that has enough bars, computed from its newest
    ``limit`` bars in the store at ``store_dir`` (by default a new one, which starts from the tables
    under ``data_dir``). Upserts them, rounded, into the store's indicator table."""
    store_dir = store_dir or new_run_dir(spark, "store")
    bars = MarketStore(spark, store_dir, data_dir).candles(BAR_COLUMNS)
    path = f"{new_run_dir(spark, 'refresh')}/snapshots"
    snaps = snapshots(spark, data_dir, interval, limit, bars).where(F.col("ok"))
    snaps.select(*INDICATOR_KEY, "current_price", *I.INDICATOR_COLUMNS).write.parquet(path)
    now_ms = now_ms or int(time.time() * 1000)
    stamp = F.timestamp_millis(F.lit(now_ms))
    rows = I.round_as_stored(spark.read.parquet(path)).withColumns({"created_at": stamp, "updated_at": stamp})
    indicator_table(spark, store_dir).upsert(rows, now_ms)
    return spark.read.parquet(path)


def stored_indicators(spark: SparkSession, data_dir: str, interval: str, store_dir: str | None, limit: int = 1000) -> DataFrame:
    """The store's indicator rows at ``interval``, after a first refresh if it has none."""
    store_dir = store_dir or new_run_dir(spark, "store")
    rows = indicator_table(spark, store_dir).current().where(F.col("interval_type") == F.lit(interval))
    if rows.isEmpty():
        indicator_refresh_job(spark, data_dir, interval, limit, store_dir)
        rows = indicator_table(spark, store_dir).current().where(F.col("interval_type") == F.lit(interval))
    return rows


def refresh_report(spark: SparkSession, data_dir: str, interval: str = "1h", limit: int = 1000) -> DataFrame:
    """Series processed and failures (too few bars or zero mean volume) of a refresh."""
    return snapshots(spark, data_dir, interval, limit).agg(
        F.count(F.lit(1)).alias("series_processed"), F.count_if(~F.col("ok")).alias("failures"))


def trading_signals_job(spark: SparkSession, data_dir: str, interval: str = "1h", limit: int = 1000,
                        store_dir: str | None = None) -> DataFrame:
    """Rule hits on each series' latest stored (rounded) snapshot, for series with a hit."""
    return G.snapshot_signals(stored_indicators(spark, data_dir, interval, store_dir, limit))


def recent_indicators_job(spark: SparkSession, data_dir: str, interval: str = "1h", symbol: str | None = None,
                          k: int = 100, store_dir: str | None = None) -> DataFrame:
    """The ``k`` newest stored indicator rows by insert time for one interval and
    optionally one symbol."""
    rows = stored_indicators(spark, data_dir, interval, store_dir).select(STORED_COLUMNS)
    if symbol is not None:
        rows = rows.where(F.col("symbol") == F.lit(symbol))
    return rows.orderBy(F.desc("created_at"), F.desc("timestamp"), *SERIES_KEY).limit(k)


def indicator_history_job(spark: SparkSession, data_dir: str, interval: str = "1h", limit: int = 1000,
                          as_of: int = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """The indicator table after refreshes every quarter of an hour over the store's history. Its
    rows, rounded, go to the indicator table of the store at ``store_dir`` (by default a new one),
    where the next refresh finds them."""
    path = f"{new_run_dir(spark, 'history')}/indicators"
    bars = universe_bars(spark, data_dir, interval, read_candles(spark, data_dir, [*BAR_COLUMNS, "created_at"]))
    found = refresh_history(bars, as_of, limit=limit)
    stamps = {name: F.timestamp_millis(f"{name[:7]}_ms") for name in ("created_at", "updated_at")}
    found.withColumns(stamps).select(*INDICATOR_KEY, *stamps, "runs", *VALUES).write.parquet(path)
    rows = spark.read.parquet(path)
    rows = rows.select([F.when(~F.isnan(c), F.col(c)).alias(c) if c in VALUES else F.col(c) for c in rows.columns])
    indicator_table(spark, store_dir or new_run_dir(spark, "store")).upsert(I.round_as_stored(rows), as_of)
    return rows
