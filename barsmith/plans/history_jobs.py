"""Jobs over the store's history: wider bars, a signal back-test and the repair of holes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import backtest, repair
from barsmith.operators import rollup as R
from barsmith.operators.quality import missing_bars
from barsmith.plans.indicator_jobs import BAR_COLUMNS, BAR_SIGNALS_SQL
from barsmith.plans.ingest_jobs import DEFAULT_AS_OF, appended_bars
from barsmith.session import new_run_dir
from barsmith.sources.tables import BAR_KEY, candle_keys, catalog_docs, kline_pages, read_written_candles, write_candles
from barsmith.sources.tables import candles as read_candles

ROLLUP_COLUMNS = [*BAR_KEY, *R.PRICES, "volume", "number_of_trades", "hours", "complete", "agrees"]


def candle_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All wider bars from the stored hourly ones, compared with the stored wider bars."""
    bars = read_candles(spark, data_dir, [*BAR_KEY, *R.PRICES, "volume", "number_of_trades"])
    return R.compare_with_stored(R.rollup(bars), bars).select(ROLLUP_COLUMNS)


def signal_backtest_job(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Trades, wins and returns of the four signal rules on every stored bar."""
    return backtest.signal_backtest(read_candles(spark, data_dir, BAR_COLUMNS), horizon)


def gap_backfill_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Fill the store's holes from all landed pages and report each hole.

    The filling bars are written as a store of their own under ``out_dir``
    (``candles_filled``), to be read beside the unchanged one.
    """
    out = out_dir or new_run_dir(spark, "gap-backfill")
    pages, store = kline_pages(spark, data_dir), candle_keys(spark, data_dir)
    holes = missing_bars(store)
    new = appended_bars(spark, pages, store, catalog_docs(spark, data_dir), as_of, stage_dir=f"{out}/first_writes")
    filling = repair.filling_bars(holes, new)
    write_candles(filling, f"{out}/candles_filled")
    written = read_written_candles(spark, f"{out}/candles_filled", filling.schema)
    backfills = pages.where("end_time is not null").select("fetch_id", F.lit(True).alias("by_backfill")).distinct()
    filled = written.join(backfills, "fetch_id", "left").withColumn("by_backfill", F.coalesce("by_backfill", F.lit(False)))
    return repair.hole_report(holes, filled)


CANDLE_ROLLUP_SQL = """
WITH w(code, width) AS (VALUES ('2h', 2), ('4h', 4), ('6h', 6), ('8h', 8), ('12h', 12), ('1d', 24), ('3d', 72),
                               ('1w', 168), ('1M', NULL)),
h AS (
  SELECT *, CASE code WHEN '1w' THEN epoch_ms(date_trunc('week', make_timestamp(open_time * 1000)))
                      WHEN '1M' THEN epoch_ms(date_trunc('month', make_timestamp(open_time * 1000)))
                      ELSE open_time // (width * 3600000) * (width * 3600000) END AS start
  FROM candles, w WHERE interval_type = '1h' AND open_time % 3600000 = 0),
b AS (
  SELECT symbol, code AS interval_type, start AS open_time, arg_min(open_price, open_time) AS open_price,
         max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, open_time) AS close_price,
         sum(volume) AS volume, sum(number_of_trades) AS number_of_trades, count(*) AS hours,
         count(*) = coalesce(any_value(width), 24 * day(last_day(make_timestamp(start * 1000)))) AS complete
  FROM h GROUP BY symbol, code, start)
SELECT b.*, CASE WHEN complete AND c.symbol IS NOT NULL THEN
         b.open_price = c.open_price AND b.high_price = c.high_price AND b.low_price = c.low_price
         AND b.close_price = c.close_price END AS agrees
FROM b LEFT JOIN candles c ON b.symbol = c.symbol AND b.interval_type = c.interval_type AND b.open_time = c.open_time
"""

SIGNAL_BACKTEST_SQL = f"""
WITH p AS (
  SELECT symbol, interval_type, open_time, close_price::DOUBLE AS entry,
         lead(close_price::DOUBLE, 24) OVER s AS exit,
         count(*) OVER still = 20 AND min(close_price) OVER still = max(close_price) OVER still AS stands_still
  FROM candles
  WINDOW s AS (PARTITION BY symbol, interval_type ORDER BY open_time),
         still AS (PARTITION BY symbol, interval_type ORDER BY open_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
m AS (SELECT *, (exit - entry) / entry * 100 AS move FROM p WHERE exit IS NOT NULL AND entry <> 0 AND NOT stands_still),
t AS (SELECT m.interval_type, indicator, type, CASE type WHEN 'SELL' THEN -move ELSE move END AS gain
      FROM ({BAR_SIGNALS_SQL}) JOIN m USING (symbol, interval_type, open_time))
SELECT t.interval_type, indicator, type, count(*) AS trades, count(*) FILTER (gain > 0) AS wins,
       avg(gain) AS mean_return, any_value(a.market_return) AS market_return
FROM t JOIN (SELECT interval_type, avg(move) AS market_return FROM m GROUP BY ALL) a ON a.interval_type = t.interval_type
GROUP BY ALL
"""
