"""Market analytics jobs: trailing statistics, rankings, price matrix, correlations.

``as_of`` defaults to one ms after the newest stored close, found by a one-value
aggregate before the job is planned, so that look-back cut-offs are literals that
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import market as M
from barsmith.sources.tables import candles as read_candles

DEFAULT_ANCHOR = "ORBIXUSDT"


def _as_of(spark: SparkSession, data_dir: str, as_of: int | None) -> int:
    return as_of if as_of is not None else M.default_as_of(read_candles(spark, data_dir, ["close_time"]))


def basic_indicators_job(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Per-series statistics of the last 24 hours, for series with at least 20 bars in it."""
    cut = _as_of(spark, data_dir, as_of)
    return M.basic_indicators(read_candles(spark, data_dir), cut)


def price_matrix_job(spark: SparkSession, data_dir: str, as_of: int | None = None, days: int = 30) -> DataFrame:
    """Thirty days of hourly closes, one row per open time mapping symbols to closes."""
    cut = _as_of(spark, data_dir, as_of)
    return M.price_matrix(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "close_price"]), cut, days)


def _hourly_bars(spark: SparkSession, data_dir: str, as_of: int | None, days: int) -> DataFrame:
    cut = _as_of(spark, data_dir, as_of)
    bars = read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "close_price"])
    return M.hourly_window(bars, cut, days).select("symbol", "open_time", "close_price")


def price_correlation_job(spark: SparkSession, data_dir: str, as_of: int | None = None, days: int = 30) -> DataFrame:
    """Pearson correlation of hourly close levels for every ordered symbol pair."""
    return M.price_correlation(_hourly_bars(spark, data_dir, as_of, days))


def top_correlated_job(spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR,
                       as_of: int | None = None, days: int = 30, k: int = 10) -> DataFrame:
    """The ten symbols whose hourly closes correlate most with ``anchor``."""
    return M.top_correlated(_hourly_bars(spark, data_dir, as_of, days), anchor, k)


def top_volume_job(spark: SparkSession, data_dir: str, as_of: int | None = None, k: int = 10) -> DataFrame:
    """Top ten symbols by hourly base volume over the last 24 hours."""
    cut = _as_of(spark, data_dir, as_of)
    return M.top_volume(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "volume", "number_of_trades"]), cut, k)


def top_volatility_job(spark: SparkSession, data_dir: str, as_of: int | None = None, k: int = 15) -> DataFrame:
    """Top fifteen symbols by the high-low range of four-hour bars over seven days."""
    cut = _as_of(spark, data_dir, as_of)
    return M.top_volatility(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "high_price", "low_price"]), cut, k)


_AS_OF = "(SELECT max(close_time) + 1 FROM candles)"

BASIC_INDICATORS_SQL = f"""
SELECT symbol, interval_type, sum(close_price)::DOUBLE / count(*) AS avg_close_24,
       min(low_price) AS min_low_24, max(high_price) AS max_high_24, sum(volume) AS total_volume_24,
       count(*) AS candles_count,
       (max(close_price) - min(close_price))::DOUBLE / min(close_price)::DOUBLE * 100 AS price_range_percent,
       stddev_pop(close_price::DOUBLE) AS price_volatility
FROM candles WHERE open_time >= {_AS_OF} - 86400000
GROUP BY symbol, interval_type HAVING count(*) >= 20
"""

PRICE_MATRIX_SQL = f"""
SELECT open_time, map_from_entries(list(struct_pack(k := symbol, v := close_price) ORDER BY symbol)) AS closes
FROM candles WHERE interval_type = '1h' AND open_time >= {_AS_OF} - 2592000000
GROUP BY open_time
"""

_HOURLY = f"""b AS (SELECT symbol, open_time, close_price::DOUBLE AS x FROM candles
       WHERE interval_type = '1h' AND open_time >= {_AS_OF} - 2592000000)"""

PRICE_CORRELATION_SQL = f"""
WITH {_HOURLY},
p AS (SELECT a.symbol AS symbol_a, c.symbol AS symbol_b, count(*) AS n_common, covar_pop(a.x, c.x) AS cov,
             stddev_pop(a.x) AS sa, stddev_pop(c.x) AS sb, min(a.x) AS amin, max(a.x) AS amax,
             min(c.x) AS bmin, max(c.x) AS bmax
      FROM b a JOIN b c ON a.open_time = c.open_time GROUP BY 1, 2)
SELECT symbol_a, symbol_b, n_common,
       CASE WHEN n_common < 2 OR amin = amax OR bmin = bmax THEN NULL
            WHEN symbol_a = symbol_b THEN 1.0
            ELSE greatest(-1.0, least(1.0, cov / (sa * sb))) END AS corr
FROM p
"""

TOP_CORRELATED_SQL = f"""
WITH {_HOURLY},
p AS (SELECT a.symbol AS symbol, count(*) AS n, covar_pop(a.x, c.x) AS cov, stddev_pop(a.x) AS sa,
             stddev_pop(c.x) AS sb, min(a.x) AS amin, max(a.x) AS amax, min(c.x) AS bmin, max(c.x) AS bmax
      FROM b a JOIN b c ON a.open_time = c.open_time WHERE c.symbol = '{DEFAULT_ANCHOR}' GROUP BY 1),
r AS (SELECT symbol, CASE WHEN n < 2 OR amin = amax OR bmin = bmax THEN NULL
                         WHEN symbol = '{DEFAULT_ANCHOR}' THEN 1.0
                         ELSE greatest(-1.0, least(1.0, cov / (sa * sb))) END AS corr FROM p)
SELECT symbol, corr FROM r ORDER BY corr DESC NULLS LAST, symbol LIMIT 10
"""

TOP_VOLUME_SQL = f"""
SELECT symbol, sum(volume) AS volume_24h, avg(number_of_trades) AS avg_trades
FROM candles WHERE interval_type = '1h' AND open_time >= {_AS_OF} - 86400000
GROUP BY symbol ORDER BY volume_24h DESC, symbol LIMIT 10
"""

TOP_VOLATILITY_SQL = f"""
SELECT symbol, CASE WHEN min(low_price) = 0 THEN NULL
                    ELSE (max(high_price) - min(low_price))::DOUBLE / min(low_price)::DOUBLE * 100 END AS volatility_percent
FROM candles WHERE interval_type = '4h' AND open_time >= {_AS_OF} - 604800000
GROUP BY symbol ORDER BY volatility_percent DESC NULLS LAST, symbol LIMIT 15
"""
