"""Trading-signal rules over indicator values.

Four rules, applied in this order: RSI, MACD, Bollinger bands (BB), stochastic
(STOCH). A value of 0 or NULL counts as missing and keeps its rule silent. The MACD
rule compares levels only; it does not look at the previous bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNAL_TYPE = "struct<type:string,indicator:string,value:double,reason:string>"

# Rule labels: (indicator tag, BUY reason, SELL reason).
RSI_LABELS = ("RSI", "Oversold", "Overbought")
MACD_LABELS = ("MACD", "Bullish crossover", "Bearish crossover")
BB_LABELS = ("BB", "Price at lower band", "Price at upper band")
STOCH_LABELS = ("STOCH", "Oversold", "Overbought")

RSI_BUY_BELOW, RSI_SELL_ABOVE = 30.0, 70.0
STOCH_BUY_BELOW, STOCH_SELL_ABOVE = 20.0, 80.0


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def _hit(kind: str, tag: str, reason: str, value: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("type"), F.lit(tag).alias("indicator"),
                    (value if value is not None else F.lit(None)).cast("double").alias("value"),
                    F.lit(reason).alias("reason"))


def rsi_rule(rsi: Column) -> Column:
    tag, buy, sell = RSI_LABELS
    return (F.when(_present(rsi) & (rsi < RSI_BUY_BELOW), _hit("BUY", tag, buy, rsi))
             .when(_present(rsi) & (rsi > RSI_SELL_ABOVE), _hit("SELL", tag, sell, rsi)))


def macd_rule(line: Column, signal: Column) -> Column:
    tag, buy, sell = MACD_LABELS
    both = _present(line) & _present(signal)
    return (F.when(both & (line > signal) & (line > 0), _hit("BUY", tag, buy))
             .when(both & (line < signal) & (line < 0), _hit("SELL", tag, sell)))


def bollinger_rule(price: Column, upper: Column, lower: Column) -> Column:
    tag, buy, sell = BB_LABELS
    both = _present(upper) & _present(lower)
    return (F.when(both & (price <= lower), _hit("BUY", tag, buy))
             .when(both & (price >= upper), _hit("SELL", tag, sell)))


def stochastic_rule(k: Column, d: Column) -> Column:
    tag, buy, sell = STOCH_LABELS
    both = _present(k) & _present(d)
    return (F.when(both & (k < STOCH_BUY_BELOW) & (d < STOCH_BUY_BELOW), _hit("BUY", tag, buy))
             .when(both & (k > STOCH_SELL_ABOVE) & (d > STOCH_SELL_ABOVE), _hit("SELL", tag, sell)))


def signal_array(price: str = "price") -> Column:
    """The rule hits of a row, in rule order, as ``array<struct<type,indicator,value,reason>>``."""
    return F.array_compact(F.array(
        rsi_rule(F.col("rsi_14")),
        macd_rule(F.col("macd_line"), F.col("macd_signal")),
        bollinger_rule(F.col(price), F.col("bb_upper"), F.col("bb_lower")),
        stochastic_rule(F.col("stoch_k"), F.col("stoch_d")),
    ))


def snapshot_signals(snapshots: DataFrame) -> DataFrame:
    """The newest of each series' ``snapshots`` (stored, rounded values) with at least one rule hit."""
    newest = (snapshots.groupBy("symbol", "interval_type").agg(F.max_by(F.struct(*snapshots.columns), "timestamp").alias("s"))
              .select("s.*"))
    doubles = newest.select(
        "symbol", "interval_type", "timestamp",
        F.col("current_price").cast("double").alias("price"),
        *[F.col(c).cast("double").alias(c) for c in
          ("rsi_14", "macd_line", "macd_signal", "bb_upper", "bb_lower", "stoch_k", "stoch_d")])
    return (doubles.select("symbol", "interval_type", "timestamp", "price", signal_array("price").alias("signals"))
            .where(F.size("signals") > 0))


def bar_signals(indicators: DataFrame) -> DataFrame:
    """One row per bar and rule that fires, over unrounded per-bar indicators."""
    hits = indicators.select("symbol", "interval_type", "open_time", signal_array("close").alias("signals"))
    return hits.select("symbol", "interval_type", "open_time", F.inline("signals")).select(
        "symbol", "interval_type", "open_time", "indicator", "type", "reason", "value")
