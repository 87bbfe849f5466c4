"""Per-bar indicator jobs over the whole candle store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.operators import indicators as I
from barsmith.operators import screens as S
from barsmith.operators import signals as G
from barsmith.operators import windows as W
from barsmith.operators.recurrences import RecurrenceSpec, add_recurrences
from barsmith.sources.tables import candles as read_candles

PRICE_COLUMNS = ["symbol", "interval_type", "open_time", "close_price"]
BAR_COLUMNS = ["symbol", "interval_type", "open_time", "high_price", "low_price", "close_price", "volume"]


def sma_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Simple moving average of the close over the last ``n`` bars, at every bar."""
    return W.sma(read_candles(spark, data_dir, PRICE_COLUMNS), n)


def ema_job(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Exponential moving average at every bar, seeded by the first ``n``-bar mean."""
    out = add_recurrences(read_candles(spark, data_dir, PRICE_COLUMNS), RecurrenceSpec((n,), None, None))
    return out.select(*SERIES_KEY, "open_time", F.col(f"ema_{n}").alias("ema"))


def rsi_job(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """Wilder RSI at every bar."""
    out = add_recurrences(read_candles(spark, data_dir, PRICE_COLUMNS), RecurrenceSpec((), n, None))
    return out.select(*SERIES_KEY, "open_time", F.col(f"rsi_{n}").alias("rsi"))


def macd_job(spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, signal line and histogram at every bar."""
    out = add_recurrences(read_candles(spark, data_dir, PRICE_COLUMNS), RecurrenceSpec((), None, (fast, slow, signal)))
    return out.select(*SERIES_KEY, "open_time", "macd_line", "macd_signal", "macd_histogram")


def bollinger_job(spark: SparkSession, data_dir: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands at every bar."""
    return W.bollinger(read_candles(spark, data_dir, PRICE_COLUMNS), n, k)


def stochastic_job(spark: SparkSession, data_dir: str, k_period: int = 14, d_period: int = 3) -> DataFrame:
    """Stochastic %K and %D at every bar."""
    return W.stochastic(read_candles(spark, data_dir, BAR_COLUMNS), k_period, d_period)


def volume_ratio_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Twenty-bar mean volume and the bar's volume relative to it."""
    return W.volume_ratio(read_candles(spark, data_dir, BAR_COLUMNS), n)


def support_resistance_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Lowest low and highest high of the last ``n`` bars at every bar."""
    return W.support_resistance(read_candles(spark, data_dir, BAR_COLUMNS), n)


def bar_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All indicators at every stored bar: the input of screens and per-bar signals."""
    return I.bar_indicators(read_candles(spark, data_dir, BAR_COLUMNS))


def band_breaches_job(spark: SparkSession, data_dir: str, interval: str = "1h") -> DataFrame:
    """Bars that closed on or outside their Bollinger band."""
    return S.band_breaches(read_candles(spark, data_dir, PRICE_COLUMNS), interval)


def oversold_screen_job(spark: SparkSession, data_dir: str, rsi_below: float = 30.0,
                        volume_ratio_above: float = 1.2) -> DataFrame:
    """Hourly bars with RSI below 30 on a volume ratio above 1.2."""
    return S.oversold_screen(read_candles(spark, data_dir, BAR_COLUMNS), "1h", rsi_below, volume_ratio_above)


def breakout_screen_job(spark: SparkSession, data_dir: str, factor: float = 1.02,
                        volume_ratio_above: float = 1.5) -> DataFrame:
    """Bars closing above the previous bar's resistance by ``factor`` on high volume."""
    return S.breakout_screen(read_candles(spark, data_dir, BAR_COLUMNS), factor, volume_ratio_above)


def bar_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four signal rules at every bar, one row per hit."""
    return G.bar_signals(I.bar_indicators(read_candles(spark, data_dir, BAR_COLUMNS)))


def double_bottom_job(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Double-bottom matches of every series."""
    return S.double_bottom(read_candles(spark, data_dir, ["symbol", "interval_type", "open_time", "low_price"]), window)


def latest_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar with its newest-first rank in its series."""
    return W.latest_candles(read_candles(spark, data_dir))


def tail_candles_job(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """The newest ``limit`` bars of every series, numbered oldest first."""
    return W.tail_candles(read_candles(spark, data_dir), limit)


def _series(n_preceding: int) -> str:
    return (f"(PARTITION BY symbol, interval_type ORDER BY open_time "
            f"ROWS BETWEEN {n_preceding} PRECEDING AND CURRENT ROW)")


_RN = "row_number() OVER (PARTITION BY symbol, interval_type ORDER BY open_time)"

SMA_SQL = f"""
SELECT symbol, interval_type, open_time,
       CASE WHEN {_RN} >= 20 THEN sum(close_price) OVER {_series(19)}::DOUBLE / 20 END AS sma
FROM candles
"""

BOLLINGER_SQL = f"""
SELECT symbol, interval_type, open_time,
       mid + 2 * sd AS bb_upper, mid AS bb_middle, mid - 2 * sd AS bb_lower
FROM (SELECT symbol, interval_type, open_time,
             CASE WHEN {_RN} >= 20 THEN sum(close_price) OVER {_series(19)}::DOUBLE / 20 END AS mid,
             CASE WHEN {_RN} >= 20 THEN stddev_pop(close_price::DOUBLE) OVER {_series(19)} END AS sd
      FROM candles)
"""

STOCHASTIC_SQL = f"""
WITH k AS (
  SELECT symbol, interval_type, open_time, {_RN} AS rn,
         CASE WHEN {_RN} >= 14 THEN
           CASE WHEN max(high_price) OVER {_series(13)} = min(low_price) OVER {_series(13)} THEN 50.0::DOUBLE
                ELSE (close_price - min(low_price) OVER {_series(13)})::DOUBLE
                     / (max(high_price) OVER {_series(13)} - min(low_price) OVER {_series(13)})::DOUBLE * 100 END
         END AS stoch_k
  FROM candles)
SELECT symbol, interval_type, open_time, stoch_k,
       CASE WHEN rn >= 16 THEN sum(stoch_k) OVER {_series(2)} / 3 END AS stoch_d
FROM k
"""

VOLUME_RATIO_SQL = f"""
SELECT symbol, interval_type, open_time, volume_sma_20,
       CASE WHEN volume_sma_20 <> 0 THEN volume::DOUBLE / volume_sma_20 END AS volume_ratio
FROM (SELECT symbol, interval_type, open_time, volume,
             CASE WHEN {_RN} >= 20 THEN sum(volume) OVER {_series(19)}::DOUBLE / 20 END AS volume_sma_20
      FROM candles)
"""

SUPPORT_RESISTANCE_SQL = f"""
SELECT symbol, interval_type, open_time,
       CASE WHEN {_RN} >= 20 THEN min(low_price) OVER {_series(19)} END AS support_20,
       CASE WHEN {_RN} >= 20 THEN max(high_price) OVER {_series(19)} END AS resistance_20
FROM candles
"""


def ema_recursive_sql(n: int = 12) -> str:
    """EMA by a recursive CTE, one step per bar, with the same operation order as the fold."""
    return f"""
WITH RECURSIVE b AS (
  SELECT symbol, interval_type, open_time, close_price::DOUBLE AS x, {_RN} AS rn,
         sum(close_price) OVER {_series(n - 1)}::DOUBLE / {n} AS seed
  FROM candles),
r AS (
  SELECT symbol, interval_type, rn, seed AS ema FROM b WHERE rn = {n}
  UNION ALL
  SELECT b.symbol, b.interval_type, b.rn,
         (2.0::DOUBLE / {n + 1}) * b.x + (1.0::DOUBLE - 2.0::DOUBLE / {n + 1}) * r.ema
  FROM r JOIN b ON b.symbol = r.symbol AND b.interval_type = r.interval_type AND b.rn = r.rn + 1)
SELECT b.symbol, b.interval_type, b.open_time, r.ema
FROM b LEFT JOIN r ON b.symbol = r.symbol AND b.interval_type = r.interval_type AND b.rn = r.rn
"""


EMA_SQL = ema_recursive_sql(12)

RSI_SQL = f"""
WITH RECURSIVE d AS (
  SELECT symbol, interval_type, open_time, {_RN} AS rn,
         greatest(close_price - lag(close_price) OVER (PARTITION BY symbol, interval_type ORDER BY open_time), 0) AS gain,
         greatest(lag(close_price) OVER (PARTITION BY symbol, interval_type ORDER BY open_time) - close_price, 0) AS loss
  FROM candles),
b AS (
  SELECT *, sum(gain) OVER {_series(13)}::DOUBLE / 14 AS g0, sum(loss) OVER {_series(13)}::DOUBLE / 14 AS l0
  FROM d),
r AS (
  SELECT symbol, interval_type, rn, g0 AS g, l0 AS l FROM b WHERE rn = 15
  UNION ALL
  SELECT b.symbol, b.interval_type, b.rn, (r.g * 13 + b.gain::DOUBLE) / 14, (r.l * 13 + b.loss::DOUBLE) / 14
  FROM r JOIN b ON b.symbol = r.symbol AND b.interval_type = r.interval_type AND b.rn = r.rn + 1)
SELECT b.symbol, b.interval_type, b.open_time,
       CASE WHEN r.l IS NULL THEN NULL WHEN r.l = 0 THEN 100.0::DOUBLE ELSE 100.0 - 100.0 / (1.0 + r.g / r.l) END AS rsi
FROM b LEFT JOIN r ON b.symbol = r.symbol AND b.interval_type = r.interval_type AND b.rn = r.rn
"""

MACD_SQL = f"""
WITH RECURSIVE b AS (
  SELECT symbol, interval_type, open_time, close_price::DOUBLE AS x, {_RN} AS rn,
         sum(close_price) OVER {_series(11)}::DOUBLE / 12 AS s12,
         sum(close_price) OVER {_series(25)}::DOUBLE / 26 AS s26
  FROM candles),
e AS (
  SELECT symbol, interval_type, rn, s12 AS e12, CAST(NULL AS DOUBLE) AS e26 FROM b WHERE rn = 12
  UNION ALL
  SELECT b.symbol, b.interval_type, b.rn,
         (2.0::DOUBLE / 13) * b.x + (1.0::DOUBLE - 2.0::DOUBLE / 13) * e.e12,
         CASE WHEN b.rn = 26 THEN b.s26
              WHEN b.rn > 26 THEN (2.0::DOUBLE / 27) * b.x + (1.0::DOUBLE - 2.0::DOUBLE / 27) * e.e26 END
  FROM e JOIN b ON b.symbol = e.symbol AND b.interval_type = e.interval_type AND b.rn = e.rn + 1),
l AS (
  SELECT b.symbol, b.interval_type, b.open_time, b.rn, e.e12 - e.e26 AS line
  FROM b LEFT JOIN e ON b.symbol = e.symbol AND b.interval_type = e.interval_type AND b.rn = e.rn),
ls AS (
  SELECT *, sum(line) OVER {_series(8)} / 9 AS seed FROM l),
s AS (
  SELECT symbol, interval_type, rn, seed AS sig FROM ls WHERE rn = 34
  UNION ALL
  SELECT ls.symbol, ls.interval_type, ls.rn, (2.0::DOUBLE / 10) * ls.line + (1.0::DOUBLE - 2.0::DOUBLE / 10) * s.sig
  FROM s JOIN ls ON ls.symbol = s.symbol AND ls.interval_type = s.interval_type AND ls.rn = s.rn + 1)
SELECT ls.symbol, ls.interval_type, ls.open_time, ls.line AS macd_line, s.sig AS macd_signal,
       ls.line - s.sig AS macd_histogram
FROM ls LEFT JOIN s ON ls.symbol = s.symbol AND ls.interval_type = s.interval_type AND ls.rn = s.rn
"""

BAND_BREACHES_SQL = f"""
SELECT symbol, open_time, close, bb_lower, bb_upper,
       CASE WHEN close <= bb_lower THEN 'lower' ELSE 'upper' END AS side
FROM (SELECT symbol, open_time, close_price::DOUBLE AS close, mid - 2 * sd AS bb_lower, mid + 2 * sd AS bb_upper
      FROM (SELECT symbol, open_time, close_price,
                   CASE WHEN {_RN} >= 20 THEN sum(close_price) OVER {_series(19)}::DOUBLE / 20 END AS mid,
                   CASE WHEN {_RN} >= 20 THEN stddev_pop(close_price::DOUBLE) OVER {_series(19)} END AS sd
            FROM candles WHERE interval_type = '1h'))
WHERE bb_lower IS NOT NULL AND (close <= bb_lower OR close >= bb_upper)
"""

BREAKOUT_SCREEN_SQL = f"""
WITH f AS (
  SELECT symbol, interval_type, open_time, close_price::DOUBLE AS close,
         CASE WHEN {_RN} >= 20 THEN max(high_price) OVER {_series(19)}::DOUBLE END AS resistance_20,
         CASE WHEN {_RN} >= 20 THEN sum(volume) OVER {_series(19)}::DOUBLE / 20 END AS vsma,
         volume::DOUBLE AS vol
  FROM candles),
p AS (
  SELECT *, lag(resistance_20) OVER (PARTITION BY symbol, interval_type ORDER BY open_time) AS prev_resistance,
         CASE WHEN vsma <> 0 THEN vol / vsma END AS volume_ratio
  FROM f)
SELECT symbol, interval_type, open_time, close, prev_resistance, volume_ratio,
       (close - prev_resistance) / prev_resistance * 100 AS breakout_percent
FROM p WHERE close > prev_resistance * 1.02 AND volume_ratio > 1.5
"""

DOUBLE_BOTTOM_SQL = """
WITH f AS (
  SELECT symbol, interval_type, open_time, low_price,
         row_number() OVER (PARTITION BY symbol, interval_type ORDER BY open_time) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, interval_type) AS cnt,
         min(low_price) OVER (PARTITION BY symbol, interval_type ORDER BY open_time
                              ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS lft,
         min(low_price) OVER (PARTITION BY symbol, interval_type ORDER BY open_time
                              ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS rgt
  FROM candles)
SELECT symbol, interval_type, CAST(i AS INTEGER) AS bar_index, open_time, 'double_bottom' AS pattern,
       low_price AS support_level
FROM f
WHERE i >= 20 AND i < cnt - 20 AND lft <> 0 AND abs(lft - rgt) / lft < 0.02 AND low_price <= lft * 1.01
"""

LATEST_CANDLES_SQL = """
SELECT symbol, interval_type, open_time, close_time, open_price, high_price, low_price, close_price, volume,
       quote_asset_volume, number_of_trades, created_at,
       CAST(row_number() OVER (PARTITION BY symbol, interval_type ORDER BY open_time DESC) AS INTEGER) AS rn
FROM candles
"""

TAIL_CANDLES_SQL = """
SELECT symbol, interval_type, open_time, CAST(cnt - rk + 1 AS INTEGER) AS position,
       open_price, high_price, low_price, close_price, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval_type ORDER BY open_time DESC) AS rk,
             least(count(*) OVER (PARTITION BY symbol, interval_type), 1000) AS cnt
      FROM candles)
WHERE rk <= 1000
"""


def sma_sql(n: int, column: str = "close_price", name: str = "sma") -> str:
    return (f"SELECT symbol, interval_type, open_time, CASE WHEN {_RN} >= {n} THEN "
            f"sum({column}) OVER {_series(n - 1)}::DOUBLE / {n} END AS {name} FROM candles")


_KEY_JOIN = "USING (symbol, interval_type, open_time)"

BAR_INDICATORS_SQL = f"""
SELECT symbol, interval_type, open_time, close_price::DOUBLE AS close, s20.sma AS sma_20, s50.sma AS sma_50,
       e12.ema AS ema_12, e26.ema AS ema_26, r.rsi AS rsi_14, m.macd_line, m.macd_signal, m.macd_histogram,
       b.bb_upper, b.bb_middle, b.bb_lower, k.stoch_k, k.stoch_d, v.volume_sma_20, v.volume_ratio,
       sr.resistance_20::DOUBLE AS resistance_20, sr.support_20::DOUBLE AS support_20
FROM candles
JOIN ({sma_sql(20)}) s20 {_KEY_JOIN} JOIN ({sma_sql(50)}) s50 {_KEY_JOIN}
JOIN ({ema_recursive_sql(12)}) e12 {_KEY_JOIN} JOIN ({ema_recursive_sql(26)}) e26 {_KEY_JOIN}
JOIN ({RSI_SQL}) r {_KEY_JOIN} JOIN ({MACD_SQL}) m {_KEY_JOIN} JOIN ({BOLLINGER_SQL}) b {_KEY_JOIN}
JOIN ({STOCHASTIC_SQL}) k {_KEY_JOIN} JOIN ({VOLUME_RATIO_SQL}) v {_KEY_JOIN}
JOIN ({SUPPORT_RESISTANCE_SQL}) sr {_KEY_JOIN}
"""

OVERSOLD_SCREEN_SQL = f"""
SELECT symbol, open_time, close_price::DOUBLE AS close, r.rsi AS rsi_14, v.volume_ratio
FROM candles JOIN ({RSI_SQL}) r {_KEY_JOIN} JOIN ({VOLUME_RATIO_SQL}) v {_KEY_JOIN}
WHERE interval_type = '1h' AND r.rsi < 30 AND v.volume_ratio > 1.2
"""

BAR_SIGNALS_SQL = f"""
WITH b AS ({BAR_INDICATORS_SQL}),
h AS (
  SELECT symbol, interval_type, open_time, 'RSI' AS indicator,
         CASE WHEN rsi_14 < 30 THEN 'BUY' ELSE 'SELL' END AS type,
         CASE WHEN rsi_14 < 30 THEN 'Oversold' ELSE 'Overbought' END AS reason, rsi_14 AS value
  FROM b WHERE rsi_14 IS NOT NULL AND rsi_14 <> 0 AND (rsi_14 < 30 OR rsi_14 > 70)
  UNION ALL
  SELECT symbol, interval_type, open_time, 'MACD',
         CASE WHEN macd_line > macd_signal AND macd_line > 0 THEN 'BUY' ELSE 'SELL' END,
         CASE WHEN macd_line > macd_signal AND macd_line > 0 THEN 'Bullish crossover' ELSE 'Bearish crossover' END, NULL
  FROM b WHERE macd_line IS NOT NULL AND macd_line <> 0 AND macd_signal IS NOT NULL AND macd_signal <> 0
    AND ((macd_line > macd_signal AND macd_line > 0) OR (macd_line < macd_signal AND macd_line < 0))
  UNION ALL
  SELECT symbol, interval_type, open_time, 'BB',
         CASE WHEN close <= bb_lower THEN 'BUY' ELSE 'SELL' END,
         CASE WHEN close <= bb_lower THEN 'Price at lower band' ELSE 'Price at upper band' END, NULL
  FROM b WHERE bb_upper IS NOT NULL AND bb_upper <> 0 AND bb_lower IS NOT NULL AND bb_lower <> 0
    AND (close <= bb_lower OR close >= bb_upper)
  UNION ALL
  SELECT symbol, interval_type, open_time, 'STOCH',
         CASE WHEN stoch_k < 20 AND stoch_d < 20 THEN 'BUY' ELSE 'SELL' END,
         CASE WHEN stoch_k < 20 AND stoch_d < 20 THEN 'Oversold' ELSE 'Overbought' END, NULL
  FROM b WHERE stoch_k IS NOT NULL AND stoch_k <> 0 AND stoch_d IS NOT NULL AND stoch_d <> 0
    AND ((stoch_k < 20 AND stoch_d < 20) OR (stoch_k > 80 AND stoch_d > 80)))
SELECT symbol, interval_type, open_time, indicator, type, reason, value FROM h
"""
