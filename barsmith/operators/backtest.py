"""How the price moved after each trading signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import bar_indicators
from barsmith.operators.signals import signal_array
from barsmith.operators.windows import series_window, trailing

STILL_BARS = 20
"""A market stands still at a bar whose close equals those of the 19 bars before it."""


def signal_backtest(candles: DataFrame, horizon: int = 24) -> DataFrame:
    """Per interval, indicator and signal type: trades, wins, their mean return and the market's.

    Every signal is a trade from its bar's close to the close ``horizon`` bars later in
    the series; returns are percentages, negated for SELL. Bars without such a later bar,
    with a close of 0 or in a market that stands still are left out. ``market_return`` is
    the mean move after all other bars of the interval, signal or not. The exit price is
    taken in the windows that feed the indicators, so bars are shuffled once.
    """
    still = ((F.count("close_price").over(trailing(STILL_BARS)) == STILL_BARS)
             & (F.min("close_price").over(trailing(STILL_BARS)) == F.max("close_price").over(trailing(STILL_BARS))))
    priced = candles.select("*", F.lead("close_price", horizon).over(series_window()).cast("double").alias("exit"),
                            still.alias("still"))
    bars = (bar_indicators(priced, carry=("exit", "still"))
            .where(F.col("exit").isNotNull() & (F.col("close") != 0) & ~F.col("still"))
            .withColumn("move", (F.col("exit") - F.col("close")) / F.col("close") * 100))
    hits = F.transform(signal_array("close"), lambda s: F.struct(s["indicator"].alias("indicator"), s["type"].alias("type")))
    any_bar = F.array(F.struct(F.lit(None).cast("string").alias("indicator"), F.lit(None).cast("string").alias("type")))
    gain = F.when(F.col("type") == "SELL", -F.col("move")).otherwise(F.col("move"))
    totals = (bars.select("interval_type", "move", F.inline(F.concat(any_bar, hits)))
              .groupBy("interval_type", "indicator", "type")
              .agg(F.count(F.lit(1)).alias("trades"), F.count_if(gain > 0).alias("wins"), F.avg(gain).alias("mean_return")))
    market = F.max(F.when(F.col("indicator").isNull(), F.col("mean_return"))).over(Window.partitionBy("interval_type"))
    return totals.withColumn("market_return", market).where(F.col("indicator").isNotNull())
