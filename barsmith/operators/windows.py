"""Row-frame indicators over each series, with Spark's built-in window functions.

Frames count rows, not time: a missing bar is simply skipped. Every expression here
uses one window specification (partition by series, order by open time), so Catalyst
plans all of them as a single exchange, a single sort and one ``Window`` node.

A series is one symbol at one bar width, so its length is bounded by the covered
span divided by the width (about 130,000 one-minute bars per quarter). Data volume
grows through the number of series, which the hash partitioning spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith import SERIES_KEY


def series_window() -> WindowSpec:
    """Bars of one series in open-time order."""
    return Window.partitionBy(*SERIES_KEY).orderBy("open_time")


def trailing(n: int) -> WindowSpec:
    """This bar and the ``n - 1`` before it."""
    return series_window().rowsBetween(1 - n, Window.currentRow)


def bar_number() -> Column:
    """1-based position of the bar in its series."""
    return F.row_number().over(series_window())


def moving_mean(col: str, n: int) -> Column:
    """Mean of the last ``n`` values as a double, NULL before bar ``n``.

    Summed in the column's own (decimal) type and divided once, so the only rounding
    is the final division.
    """
    return F.when(bar_number() >= n, F.sum(col).over(trailing(n)).cast("double") / F.lit(float(n)))


def moving_pop_std(col: str, n: int) -> Column:
    """Population standard deviation of the last ``n`` values, NULL before bar ``n``."""
    return F.when(bar_number() >= n, F.stddev_pop(F.col(col).cast("double")).over(trailing(n)))


def moving_min(col: str, n: int) -> Column:
    return F.when(bar_number() >= n, F.min(col).over(trailing(n)))


def moving_max(col: str, n: int) -> Column:
    return F.when(bar_number() >= n, F.max(col).over(trailing(n)))


def sma(candles: DataFrame, n: int = 20, name: str = "sma") -> DataFrame:
    """Simple moving average of ``close_price`` at every bar."""
    return candles.select(*SERIES_KEY, "open_time", moving_mean("close_price", n).alias(name))


def bollinger_columns(n: int = 20, k: float = 2.0) -> list[Column]:
    middle = moving_mean("close_price", n)
    sd = moving_pop_std("close_price", n)
    return [
        (middle + F.lit(float(k)) * sd).alias("bb_upper"),
        middle.alias("bb_middle"),
        (middle - F.lit(float(k)) * sd).alias("bb_lower"),
    ]


def bollinger(candles: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands: mean close plus and minus ``k`` population deviations."""
    return candles.select(*SERIES_KEY, "open_time", *bollinger_columns(n, k))


def stochastic_k_column(k_period: int = 14) -> Column:
    lo = F.min("low_price").over(trailing(k_period))
    hi = F.max("high_price").over(trailing(k_period))
    span = (hi - lo).cast("double")
    raw = F.when(span == 0, F.lit(50.0)).otherwise(
        (F.col("close_price") - lo).cast("double") / span * F.lit(100.0))
    return F.when(bar_number() >= k_period, raw)


def stochastic_d_column(k_period: int = 14, d_period: int = 3, k_col: str = "stoch_k") -> Column:
    """Mean of the last ``d_period`` %K values; %K is non-NULL from bar ``k_period`` on,
    so these are the last ``d_period`` non-NULL ones."""
    return F.when(bar_number() >= k_period + d_period - 1,
                  F.sum(k_col).over(trailing(d_period)) / F.lit(float(d_period)))


def stochastic(candles: DataFrame, k_period: int = 14, d_period: int = 3) -> DataFrame:
    """Stochastic oscillator %K and %D."""
    with_k = candles.select(*SERIES_KEY, "open_time", stochastic_k_column(k_period).alias("stoch_k"))
    return with_k.select(*SERIES_KEY, "open_time", "stoch_k", stochastic_d_column(k_period, d_period).alias("stoch_d"))


def volume_columns(n: int = 20) -> list[Column]:
    vol_sma = moving_mean("volume", n)
    ratio = F.when(vol_sma != 0, F.col("volume").cast("double") / vol_sma)
    return [vol_sma.alias(f"volume_sma_{n}"), ratio.alias("volume_ratio")]


def volume_ratio(candles: DataFrame, n: int = 20) -> DataFrame:
    """Mean volume of the last ``n`` bars and the bar's volume relative to it."""
    return candles.select(*SERIES_KEY, "open_time", *volume_columns(n))


def support_resistance_columns(n: int = 20) -> list[Column]:
    return [moving_min("low_price", n).alias(f"support_{n}"), moving_max("high_price", n).alias(f"resistance_{n}")]


def support_resistance(candles: DataFrame, n: int = 20) -> DataFrame:
    """Lowest low and highest high of the last ``n`` bars, current bar included."""
    return candles.select(*SERIES_KEY, "open_time", *support_resistance_columns(n))


def latest_candles(candles: DataFrame) -> DataFrame:
    """Every bar with its rank in its series, newest first (the rank does not filter)."""
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("open_time"))
    return candles.select(
        *SERIES_KEY, "open_time", "close_time", "open_price", "high_price", "low_price", "close_price",
        "volume", "quote_asset_volume", "number_of_trades", "created_at",
        F.row_number().over(newest_first).alias("rn"))


def tail_candles(candles: DataFrame, limit: int = 1000, columns: list[str] | None = None) -> DataFrame:
    """The newest ``limit`` bars of every series, numbered from 1 (oldest kept) up.

    ``row_number() <= limit`` over a descending order is planned as a per-partition
    ``WindowGroupLimit`` before the shuffle when ``limit`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so only the tail of each series
    crosses the network.
    """
    columns = columns or ["open_price", "high_price", "low_price", "close_price", "volume"]
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("open_time"))
    kept = (candles.select(*SERIES_KEY, "open_time", *columns)
            .withColumn("_rank", F.row_number().over(newest_first))
            .where(F.col("_rank") <= limit))
    size = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEY))
    return kept.select(*SERIES_KEY, "open_time", (size - F.col("_rank") + 1).cast("int").alias("position"), *columns)
