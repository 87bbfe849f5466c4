"""Collection, health and store-maintenance jobs."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions.joins import broadcast_if_small
from barsmith.operators import collection as L
from barsmith.operators import quality as Q
from barsmith.operators import store as T
from barsmith.operators.catalog import import_coins, refresh_tokens
from barsmith.plans.catalog_jobs import active_trading_tokens, current_tokens, health_counts
from barsmith.plans.refresh_jobs import indicator_table, stored_indicators
from barsmith.session import new_run_dir
from barsmith.sources.tables import candles as read_candles
from barsmith.sources.tables import catalog_docs, collection_control, collection_logs, read_table, write_candles

DEFAULT_AS_OF = L.DEFAULT_AS_OF
CONTROL_COLUMNS = ["symbol", "interval_type", "last_collected_time", "status", "error_count", "last_error",
                   "created_at", "updated_at"]


def collection_tasks_job(spark: SparkSession, data_dir: str, intervals: Sequence[str] = ("1h",)) -> DataFrame:
    """A sweep's tasks: every active trading token with each requested interval."""
    return L.collection_tasks(active_trading_tokens(current_tokens(spark, data_dir)), intervals)


def resume_points_job(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Where the next fetch of every series starts."""
    return L.resume_points(collection_control(spark, data_dir), as_of)


def backfill_ranges_job(spark: SparkSession, data_dir: str, days_back: int = 30, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The last ``days_back`` days of every series cut into requests of at most 1,000 bars."""
    return L.backfill_ranges(collection_control(spark, data_dir), days_back, as_of)


def control_replay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection state replayed from the logged outcomes. The whole control table, cursors
    included, is written as a new version under ``out_dir``."""
    out = out_dir or new_run_dir(spark, "control")
    control = collection_control(spark, data_dir)
    state = L.replay_control(control, collection_logs(spark, data_dir))
    kept = control.select(*SERIES_KEY, "last_collected_time", "created_at").dropDuplicates(SERIES_KEY)
    (state.join(kept, SERIES_KEY, "left").withColumn("created_at", F.coalesce("created_at", "updated_at"))
     .select(CONTROL_COLUMNS).write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out).select(state.columns)


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection totals per collection type and UTC day."""
    return L.run_summary(collection_logs(spark, data_dir))


def data_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes of more than 1.1 gap units in stored series."""
    return Q.data_gaps(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "close_time"]))


def missing_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of strictly missing bars between consecutive stored bars."""
    return Q.missing_bars(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time"]))


def collection_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored series: bar statistics with its collection state."""
    bars = read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "volume", "number_of_trades"])
    return Q.collection_stats(bars, collection_control(spark, data_dir))


def last_candle_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored open time of every series in the store or the cursors."""
    return Q.last_candle_time(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time"]),
                              collection_control(spark, data_dir))


def stale_series_job(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Series in error or more than two hours behind."""
    return Q.stale_series(collection_control(spark, data_dir), as_of)


def recent_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five symbols most recently collected among active series."""
    return Q.recent_collections(collection_control(spark, data_dir))


def health_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series in error, trading tokens and five example symbols."""
    return health_counts(collection_control(spark, data_dir), current_tokens(spark, data_dir))


def series_health_job(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per-series data-quality report."""
    bars = read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "close_time"])
    return Q.series_health(bars, collection_control(spark, data_dir), as_of)


def candle_range_job(spark: SparkSession, data_dir: str, symbols: Sequence[str] = (), interval: str = "1h",
                     start: int | None = None, end: int | None = None) -> DataFrame:
    """Stored bars of chosen symbols at one interval between optional bounds."""
    return T.candle_range(read_table(spark, data_dir, "candles"), symbols, interval, start, end)


def retention_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: int = DEFAULT_AS_OF,
                  days: int = 90, intervals: Sequence[str] = T.SHORT_INTERVALS) -> DataFrame:
    """Write the store without expired short-interval bars; report what was deleted."""
    out = out_dir or new_run_dir(spark, "retention")
    kept, report = T.retention(read_candles(spark, data_dir), as_of, days, intervals)
    write_candles(kept, f"{out}/candles")
    return report


def cascade_prune_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store and cursors without rows of symbols that are no longer tokens;
    report the removed rows per table and series."""
    out = out_dir or new_run_dir(spark, "prune")
    tokens = broadcast_if_small(current_tokens(spark, data_dir).select("symbol"))
    bars, ctl, report = T.cascade_prune(read_candles(spark, data_dir), collection_control(spark, data_dir), tokens)
    write_candles(bars, f"{out}/candles")
    ctl.write.mode("errorifexists").parquet(f"{out}/collection_control")
    return report


def delist_coins_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     store_dir: str | None = None) -> DataFrame:
    """Delete coins that the exchange's latest snapshot no longer lists, and report what went.

    Coins, tokens, candles and cursors are written without them under ``out_dir``, and their rows go
    from the indicator table of the store at ``store_dir`` (by default a new one, refreshed first).
    Log rows and rows of symbols that never were coins stay.
    """
    out = out_dir or new_run_dir(spark, "delist")
    docs = catalog_docs(spark, data_dir)
    import_coins(docs).write.mode("errorifexists").parquet(f"{out}/coins_before")
    coins = spark.read.parquet(f"{out}/coins_before")
    T.delisted(coins, docs).write.mode("errorifexists").parquet(f"{out}/delisted")
    gone = broadcast_if_small(spark.read.parquet(f"{out}/delisted"))
    tokens, bars, control = refresh_tokens(coins), read_candles(spark, data_dir), collection_control(spark, data_dir)

    write_candles(bars.join(gone, "symbol", "left_anti"), f"{out}/candles")
    rest = {"coins": coins, "tokens": tokens, "collection_control": control}
    for name, table in rest.items():
        table.join(gone, "symbol", "left_anti").write.mode("errorifexists").parquet(f"{out}/{name}")

    store_dir = store_dir or f"{out}/store"
    stored = stored_indicators(spark, data_dir, "1h", store_dir)
    indicator_table(spark, store_dir).delete(stored.join(gone, "symbol", "left_semi"), int(time.time() * 1000))

    def removed(table: DataFrame, name: str) -> DataFrame:
        return table.select("symbol").join(gone, "symbol", "left_semi").groupBy("symbol").agg(F.count("*").alias(name))

    return (gone.join(removed(tokens, "_tokens"), "symbol", "left").join(removed(bars, "_bars"), "symbol", "left")
            .join(removed(control, "_cursors"), "symbol", "left")
            .select("symbol", F.col("_tokens").isNotNull().alias("was_token"),
                    F.coalesce("_bars", F.lit(0)).cast("long").alias("candles_removed"),
                    F.coalesce("_cursors", F.lit(0)).cast("long").alias("cursors_removed")))


def recent_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: int = DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Export candles and cursor rows created in the last ``days`` days to a folder named
    by the ``as_of`` date; report the rows exported per table."""
    base = out_dir or new_run_dir(spark, "export")
    day = datetime.fromtimestamp(as_of / 1000, tz=timezone.utc).strftime("%Y-%m-%d")
    reports = []
    for name, df in (("candles", read_candles(spark, data_dir)), ("collection_control", collection_control(spark, data_dir))):
        path = f"{base}/{day}/{name}"
        T.created_since(df, as_of, days).write.mode("errorifexists").parquet(path)
        reports.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_exported"))
                       .select(F.lit(name).alias("table_name"), "rows_exported"))
    return reports[0].unionByName(reports[1])


_AS_OF = 1_780_099_200_000

RESUME_POINTS_SQL = f"""
SELECT symbol, interval_type, last_collected_time,
  CASE WHEN interval_type NOT IN ('1m','3m','5m','15m','30m','1h','2h','4h','6h','8h','12h','1d','3d','1w','1M') THEN NULL
       WHEN last_collected_time IS NULL OR last_collected_time = 0 THEN {_AS_OF} - 2592000000
       WHEN interval_type = '1M' THEN epoch_ms(make_timestamp(last_collected_time * 1000) + INTERVAL 1 MONTH)
       ELSE last_collected_time + CASE interval_type WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000
            WHEN '15m' THEN 900000 WHEN '30m' THEN 1800000 WHEN '1h' THEN 3600000 WHEN '2h' THEN 7200000
            WHEN '4h' THEN 14400000 WHEN '6h' THEN 21600000 WHEN '8h' THEN 28800000 WHEN '12h' THEN 43200000
            WHEN '1d' THEN 86400000 WHEN '3d' THEN 259200000 WHEN '1w' THEN 604800000 END END AS next_start
FROM collection_control
"""

_WIDTH_30D = """CASE interval_type WHEN '1m' THEN 60000 WHEN '3m' THEN 180000 WHEN '5m' THEN 300000
            WHEN '15m' THEN 900000 WHEN '30m' THEN 1800000 WHEN '1h' THEN 3600000 WHEN '2h' THEN 7200000
            WHEN '4h' THEN 14400000 WHEN '6h' THEN 21600000 WHEN '8h' THEN 28800000 WHEN '12h' THEN 43200000
            WHEN '1d' THEN 86400000 WHEN '3d' THEN 259200000 WHEN '1w' THEN 604800000 WHEN '1M' THEN 2592000000 END"""

BACKFILL_RANGES_SQL = f"""
WITH c AS (SELECT symbol, interval_type, ({_WIDTH_30D}) * 1000 AS step FROM collection_control),
r AS (SELECT symbol, interval_type, step, k FROM c, range(0, 100000) t(k)
      WHERE step IS NOT NULL AND {_AS_OF - 30 * 86_400_000} + k * step < {_AS_OF})
SELECT symbol, interval_type, CAST(k AS INTEGER) AS range_index, {_AS_OF - 30 * 86_400_000} + k * step AS range_start,
       least({_AS_OF - 30 * 86_400_000} + (k + 1) * step, {_AS_OF}) AS range_end
FROM r
"""

RUN_SUMMARY_SQL = """
SELECT collection_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS run_date, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'error') AS failures, sum(records_collected) AS records,
       count(DISTINCT (symbol, interval_type)) AS series, sum(execution_time) AS seconds
FROM collection_logs GROUP BY 1, 2
"""

_GAP_UNIT = """CASE interval_type WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000
              WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 ELSE 60000 END"""

DATA_GAPS_SQL = f"""
WITH n AS (
  SELECT c.symbol, c.interval_type, c.close_time,
         (SELECT min(d.open_time) FROM candles d WHERE d.symbol = c.symbol AND d.interval_type = c.interval_type
                                                   AND d.open_time > c.close_time) AS next_open
  FROM candles c)
SELECT symbol, interval_type, close_time AS gap_start, next_open AS gap_end, next_open - close_time AS gap_duration_ms,
       (next_open - close_time)::DOUBLE / ({_GAP_UNIT}) AS gap_intervals
FROM n WHERE next_open IS NOT NULL AND next_open - close_time > 1.1 * ({_GAP_UNIT})
"""

COLLECTION_STATS_SQL = """
SELECT c.symbol, c.interval_type, count(*) AS total_candles, min(open_time) AS first_candle_time,
       max(open_time) AS last_candle_time, sum(volume)::DOUBLE / count(*) AS avg_volume,
       avg(number_of_trades) AS avg_trades, any_value(k.status) AS collection_status,
       any_value(k.last_collected_time) AS last_collected_time, any_value(k.error_count) AS error_count,
       any_value(k.last_error) AS last_error
FROM candles c LEFT JOIN collection_control k ON c.symbol = k.symbol AND c.interval_type = k.interval_type
GROUP BY c.symbol, c.interval_type
"""

LAST_CANDLE_TIME_SQL = """
SELECT symbol, interval_type, max(open_time) AS last_open_time
FROM (SELECT symbol, interval_type, open_time FROM candles
      UNION ALL SELECT symbol, interval_type, NULL FROM collection_control)
GROUP BY symbol, interval_type
"""

STALE_SERIES_SQL = f"""
SELECT symbol, interval_type, status, make_timestamp(last_collected_time * 1000) AS last_collection, error_count
FROM collection_control WHERE status = 'error' OR last_collected_time < {_AS_OF} - 7200000
"""

RECENT_COLLECTIONS_SQL = """
SELECT symbol, make_timestamp(max(last_collected_time) * 1000) AS last_collection
FROM collection_control WHERE status = 'active' AND last_collected_time IS NOT NULL
GROUP BY symbol ORDER BY max(last_collected_time) DESC, symbol LIMIT 5
"""

CANDLE_RANGE_SQL = """
SELECT symbol, open_time, open_price, high_price, low_price, close_price, volume
FROM candles WHERE interval_type = '1h'
"""

RETENTION_SQL = f"""
SELECT symbol, interval_type, count(*) AS rows_deleted, max(open_time) AS newest_deleted_open_time
FROM candles WHERE interval_type IN ('1m', '3m', '5m') AND open_time < {_AS_OF - 90 * 86_400_000}
GROUP BY symbol, interval_type
"""

RECENT_EXPORT_SQL = f"""
SELECT 'candles' AS table_name, count(*) AS rows_exported FROM candles
WHERE created_at >= make_timestamp(({_AS_OF - 30 * 86_400_000}) * 1000)
UNION ALL
SELECT 'collection_control', count(*) FROM collection_control
WHERE created_at >= make_timestamp(({_AS_OF - 30 * 86_400_000}) * 1000)
"""

_KNOWN = "('1m','3m','5m','15m','30m','1h','2h','4h','6h','8h','12h','1d','3d','1w','1M')"
_WIDTH = _WIDTH_30D.replace("WHEN '1M' THEN 2592000000 ", "")

MISSING_BARS_SQL = f"""
WITH p AS (
  SELECT symbol, interval_type, open_time AS a,
         lead(open_time) OVER (PARTITION BY symbol, interval_type ORDER BY open_time) AS b
  FROM candles WHERE interval_type IN {_KNOWN}),
m AS (
  SELECT symbol, interval_type, a, b,
         CASE WHEN interval_type = '1M'
              THEN (SELECT count(*) FROM range(1, 2000) t(k) WHERE epoch_ms(make_timestamp(a * 1000) + to_months(k::INTEGER)) < b)
              ELSE (b - a - 1) // ({_WIDTH}) END AS missing
  FROM p WHERE b IS NOT NULL)
SELECT symbol, interval_type, a AS after_open_time, b AS next_open_time, missing FROM m WHERE missing >= 1
"""

CONTROL_REPLAY_SQL = """
WITH l AS (
  SELECT g.symbol, g.interval_type, g.status, g.error_message, g.created_at,
         row_number() OVER (PARTITION BY g.symbol, g.interval_type ORDER BY g.created_at, g.log_id) AS i
  FROM collection_logs g LEFT JOIN collection_control c ON g.symbol = c.symbol AND g.interval_type = c.interval_type
  WHERE c.updated_at IS NULL OR g.created_at > c.updated_at),
s AS (
  SELECT symbol, interval_type, max(i) AS n, max(CASE WHEN status <> 'error' THEN i END) AS last_ok
  FROM l GROUP BY 1, 2),
t AS (
  SELECT s.symbol, s.interval_type, s.last_ok, last.status AS last_status, last.error_message AS last_message,
         last.created_at AS last_at,
         (SELECT count(*) FROM l x WHERE x.symbol = s.symbol AND x.interval_type = s.interval_type
             AND x.status = 'error' AND (s.last_ok IS NULL OR x.i > s.last_ok)) AS trailing
  FROM s JOIN l last ON last.symbol = s.symbol AND last.interval_type = s.interval_type AND last.i = s.n)
SELECT coalesce(c.symbol, t.symbol) AS symbol, coalesce(c.interval_type, t.interval_type) AS interval_type,
       CASE WHEN t.symbol IS NULL THEN c.status WHEN t.last_status = 'error' THEN 'error' ELSE 'active' END AS status,
       CAST(CASE WHEN t.symbol IS NULL THEN c.error_count
                 WHEN t.last_status = 'error' THEN t.trailing + CASE WHEN t.last_ok IS NULL THEN coalesce(c.error_count, 0) ELSE 0 END
                 ELSE 0 END AS INTEGER) AS error_count,
       CASE WHEN t.symbol IS NULL THEN c.last_error WHEN t.last_status = 'error' THEN t.last_message END AS last_error,
       CASE WHEN t.symbol IS NULL THEN c.updated_at ELSE t.last_at END AS updated_at
FROM collection_control c FULL JOIN t ON c.symbol = t.symbol AND c.interval_type = t.interval_type
"""

SERIES_HEALTH_SQL = f"""
WITH k AS (SELECT symbol, interval_type FROM candles UNION SELECT symbol, interval_type FROM collection_control),
n AS (SELECT symbol, interval_type, count(*) AS total FROM candles GROUP BY 1, 2),
g AS (SELECT symbol, interval_type, count(*) AS gaps FROM ({DATA_GAPS_SQL}) GROUP BY 1, 2),
m AS (SELECT symbol, interval_type, sum(missing) AS missing FROM ({MISSING_BARS_SQL}) GROUP BY 1, 2),
s AS (SELECT DISTINCT symbol, interval_type FROM ({STALE_SERIES_SQL}))
SELECT k.symbol, k.interval_type, coalesce(n.total, 0) AS total_candles, coalesce(g.gaps, 0) AS gap_count,
       CAST(coalesce(m.missing, 0) AS BIGINT) AS missing_total, c.status, c.error_count, s.symbol IS NOT NULL AS stale
FROM k LEFT JOIN n USING (symbol, interval_type) LEFT JOIN g USING (symbol, interval_type)
       LEFT JOIN m USING (symbol, interval_type) LEFT JOIN collection_control c USING (symbol, interval_type)
       LEFT JOIN s USING (symbol, interval_type)
"""
