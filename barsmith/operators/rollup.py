"""Wider bars built from stored hourly bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import intervals as IV
from barsmith.sources.tables import BAR_KEY

SOURCE_CODE = "1h"
ROLLUP_CODES = ["2h", "4h", "6h", "8h", "12h", "1d", "3d", "1w", IV.MONTH_CODE]
FIRST_MONDAY_MS = 4 * IV.DAY_MS
"""1970-01-05, the first Monday after the epoch."""

PRICES = ["open_price", "high_price", "low_price", "close_price"]


def bar_start(code: str, open_ms: Column) -> Column:
    """Open time of the ``code`` bar that holds an instant: weeks start on Monday, months on
    their first day, other bars at multiples of their width since the epoch (UTC)."""
    if code == IV.MONTH_CODE:
        day = F.date_from_unix_date(F.floor(open_ms / F.lit(IV.DAY_MS)).cast("int"))
        return F.unix_date(F.trunc(day, "month")).cast("long") * F.lit(IV.DAY_MS)
    origin = FIRST_MONDAY_MS if code == "1w" else 0
    return open_ms - F.pmod(open_ms - F.lit(origin), F.lit(IV.FIXED_WIDTH_MS[code]))


def rollup(candles: DataFrame) -> DataFrame:
    """One row per symbol, wider interval and bar that holds at least one hourly bar.

    ``hours`` counts the hourly bars, ``complete`` tells that none is missing. Only hourly
    bars that open on a full hour count. Each hourly bar feeds all nine widths in one
    aggregation, whose map-side part leaves about one row per wider bar to shuffle.
    """
    hourly = candles.where((F.col("interval_type") == F.lit(SOURCE_CODE))
                           & (F.pmod("open_time", F.lit(IV.HOUR_MS)) == 0))
    targets = F.array(*[F.struct(F.lit(code).alias("code"), bar_start(code, F.col("open_time")).alias("start"))
                        for code in ROLLUP_CODES])
    spread = hourly.select("symbol", "open_time", *PRICES, "volume", "number_of_trades", F.inline(targets))
    bars = spread.groupBy("symbol", F.col("code").alias("interval_type"), F.col("start")).agg(
        F.min_by("open_price", "open_time").alias("open_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max_by("close_price", "open_time").alias("close_price"),
        F.sum("volume").cast("decimal(38,8)").alias("volume"),
        F.sum(F.col("number_of_trades").cast("long")).alias("number_of_trades"),
        F.count(F.lit(1)).cast("int").alias("hours"))
    width = IV.next_open(F.col("interval_type"), F.col("start")) - F.col("start")
    return (bars.withColumn("complete", F.col("hours") == width / F.lit(IV.HOUR_MS))
            .withColumnRenamed("start", "open_time"))


def compare_with_stored(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """``bars`` with ``agrees``: whether the stored bar of the same key has the same four
    prices; null for an incomplete bar and where none is stored."""
    stored = (candles.where(F.col("interval_type").isin(ROLLUP_CODES))
              .select(*BAR_KEY, F.struct(*PRICES).alias("stored")))
    same = F.struct(*PRICES) == F.col("stored")
    return (bars.join(stored, BAR_KEY, "left")
            .withColumn("agrees", F.when(F.col("complete") & F.col("stored").isNotNull(), same)).drop("stored"))
