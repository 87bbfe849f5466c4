"""Market analytics: trailing statistics, rankings, the price matrix and correlations.

Look-back windows take ``as_of`` as a literal, so the cut-off becomes a Parquet
``PushedFilter`` instead of a join against a computed value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barsmith import SERIES_KEY
from barsmith.functions.intervals import DAY_MS

CORRELATION_SCHEMA = StructType([
    StructField("symbol_a", StringType()), StructField("symbol_b", StringType()),
    StructField("n_common", LongType()), StructField("corr", DoubleType()),
])


def default_as_of(candles: DataFrame) -> int:
    """One ms after the newest close in the store: the natural "now" of a snapshot.

    A one-value aggregate, answered from Parquet footers' statistics where possible.
    """
    value = candles.agg(F.max("close_time")).first()[0]
    return int(value) + 1 if value is not None else 0


def basic_indicators(candles: DataFrame, as_of: int, hours: int = 24, min_bars: int = 20) -> DataFrame:
    """Per series, statistics of bars opened in the last ``hours`` hours, for series
    with at least ``min_bars`` of them."""
    recent = candles.where(F.col("open_time") >= F.lit(as_of - hours * 3_600_000))
    stats = recent.groupBy(*SERIES_KEY).agg(
        (F.sum("close_price").cast("double") / F.count(F.lit(1))).alias("avg_close_24"),
        F.min("low_price").alias("min_low_24"),
        F.max("high_price").alias("max_high_24"),
        F.sum("volume").alias("total_volume_24"),
        F.count(F.lit(1)).alias("candles_count"),
        F.max("close_price").alias("_max_close"),
        F.min("close_price").alias("_min_close"),
        F.stddev_pop(F.col("close_price").cast("double")).alias("price_volatility"),
    )
    pct = F.try_divide((F.col("_max_close") - F.col("_min_close")).cast("double"),
                       F.col("_min_close").cast("double")) * F.lit(100.0)
    return stats.where(F.col("candles_count") >= min_bars).select(
        *SERIES_KEY, "avg_close_24", "min_low_24", "max_high_24", "total_volume_24", "candles_count",
        pct.alias("price_range_percent"), "price_volatility")


def hourly_window(candles: DataFrame, as_of: int, days: int = 30, interval: str = "1h") -> DataFrame:
    """Bars of ``interval`` opened in the ``days`` days before ``as_of``."""
    return candles.where((F.col("interval_type") == interval)
                         & (F.col("open_time") >= F.lit(as_of - days * DAY_MS)))


def price_matrix(candles: DataFrame, as_of: int, days: int = 30) -> DataFrame:
    """One row per open time of the hourly bars of the last ``days`` days, mapping each
    symbol with a bar then to its close (symbols without one are absent)."""
    bars = hourly_window(candles, as_of, days).select("open_time", "symbol", "close_price")
    return bars.groupBy("open_time").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("symbol", "close_price")))).alias("closes"))


def _pair_block_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pearson correlation of every symbol pair in one block pair, pairwise over common times.

    Exact two-pass form per pair (means over the pair's common times, then centred
    sums), vectorised over a times x symbols x symbols cube; constancy is tested with
    min == max so a flat series gives NULL rather than rounding noise.
    """
    block_a, block_b = int(pdf["_ba"].iloc[0]), int(pdf["_bb"].iloc[0])
    wide = pdf.pivot_table(index="open_time", columns="symbol", values="close", aggfunc="first")
    symbols = np.array(wide.columns.tolist(), dtype=object)
    values = wide.to_numpy(dtype="float64")
    blocks = pdf.drop_duplicates("symbol").set_index("symbol")["_block"].reindex(symbols).to_numpy()
    in_a = np.flatnonzero(blocks == block_a)
    in_b = np.flatnonzero(blocks == block_b)
    xa, xb = values[:, in_a], values[:, in_b]
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    common = ma[:, :, None] & mb[:, None, :]
    n = common.sum(axis=0)
    za = np.where(ma, xa, 0.0)[:, :, None]
    zb = np.where(mb, xb, 0.0)[:, None, :]
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_a = (za * common).sum(axis=0) / n
        mean_b = (zb * common).sum(axis=0) / n
        da = np.where(common, za - mean_a[None], 0.0)
        db = np.where(common, zb - mean_b[None], 0.0)
        cov = (da * db).sum(axis=0)
        var_a = (da * da).sum(axis=0)
        var_b = (db * db).sum(axis=0)
        flat_a = np.where(common, za, np.inf).min(axis=0) == np.where(common, za, -np.inf).max(axis=0)
        flat_b = np.where(common, zb, np.inf).min(axis=0) == np.where(common, zb, -np.inf).max(axis=0)
        corr = np.clip(cov / np.sqrt(var_a * var_b), -1.0, 1.0)
    undefined = (n < 2) | flat_a | flat_b
    corr = np.where(undefined, np.nan, corr)
    sa, sb = symbols[in_a], symbols[in_b]
    ia, ib = np.meshgrid(np.arange(len(sa)), np.arange(len(sb)), indexing="ij")
    ia, ib = ia.ravel(), ib.ravel()
    rows = pd.DataFrame({"symbol_a": sa[ia], "symbol_b": sb[ib], "n_common": n.ravel().astype("int64"),
                         "corr": corr.ravel()})
    same = sa[ia] == sb[ib]
    rows.loc[same & ~np.isnan(rows["corr"].to_numpy()), "corr"] = 1.0
    if block_a == block_b:
        # One triangle is computed per unordered pair and mirrored, so corr(a, b) = corr(b, a) exactly.
        rows = rows[rows["symbol_a"] <= rows["symbol_b"]]
    mirrored = rows[rows["symbol_a"] != rows["symbol_b"]].rename(
        columns={"symbol_a": "symbol_b", "symbol_b": "symbol_a"})
    out = pd.concat([rows, mirrored[rows.columns]], ignore_index=True)
    return out[out["n_common"] >= 1]


def price_correlation(bars: DataFrame, block_budget_cells: int = 4_000_000) -> DataFrame:
    """Pearson correlation of close levels for every ordered symbol pair over their
    common open times, diagonal included; NULL below two common times or for a series
    that is constant on them.

    ``bars`` holds ``symbol, open_time, close_price`` with one row per symbol and time.
    Symbols are hashed into blocks sized so that one block pair's cube of
    times x symbols x symbols stays within ``block_budget_cells``; each block pair is
    one pandas group, and each bar is copied once per block (the replication of a
    block matrix product). No row is ever emitted per pair and time.
    """
    bars = bars.select("symbol", "open_time", F.col("close_price").cast("double").alias("close"))
    sizes = bars.agg(F.approx_count_distinct("symbol").alias("s"), F.approx_count_distinct("open_time").alias("t")).first()
    n_symbols, n_times = max(int(sizes["s"] or 0), 1), max(int(sizes["t"] or 0), 1)
    per_block = max(8, int(math.sqrt(block_budget_cells / n_times)))
    n_blocks = max(1, math.ceil(1.3 * n_symbols / per_block))
    blocked = bars.withColumn("_block", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_other")
    copies = blocked.select("*", partner).select(
        "symbol", "open_time", "close", "_block",
        F.least("_block", "_other").alias("_ba"), F.greatest("_block", "_other").alias("_bb"))
    return copies.groupBy("_ba", "_bb").applyInPandas(_pair_block_stats, CORRELATION_SCHEMA)


def correlation_with(bars: DataFrame, anchor: str) -> DataFrame:
    """Correlation of every symbol's closes with ``anchor``'s over their common times.

    The anchor's series is broadcast: it has one row per distinct open time of the
    look-back window, so its size is bounded by the window length over the bar width.
    Spark's ``covar_pop`` and ``stddev_pop`` are streaming (Welford) aggregates, so a
    constant series has exactly zero deviation and ``try_divide`` yields NULL.
    """
    anchor_bars = bars.where(F.col("symbol") == anchor).select(
        "open_time", F.col("close_price").cast("double").alias("_y"))
    joined = bars.select("symbol", "open_time", F.col("close_price").cast("double").alias("_x")).join(
        F.broadcast(anchor_bars), "open_time")
    stats = joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.covar_pop("_x", "_y").alias("_cov"),
        F.stddev_pop("_x").alias("_sx"), F.stddev_pop("_y").alias("_sy"),
        F.max("_x").alias("_xmax"), F.min("_x").alias("_xmin"),
        F.max("_y").alias("_ymax"), F.min("_y").alias("_ymin"))
    defined = (F.col("n_common") >= 2) & (F.col("_xmax") != F.col("_xmin")) & (F.col("_ymax") != F.col("_ymin"))
    raw = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))))
    corr = F.when(defined, F.when(F.col("symbol") == anchor, F.lit(1.0)).otherwise(raw))
    return stats.select("symbol", "n_common", corr.alias("corr"))


def top_correlated(bars: DataFrame, anchor: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols most positively correlated with ``anchor``, anchor included;
    NULL correlations rank last, ties by symbol."""
    return (correlation_with(bars, anchor).orderBy(F.desc_nulls_last("corr"), "symbol")
            .limit(k).select("symbol", "corr"))


def top_volume(candles: DataFrame, as_of: int, k: int = 10, interval: str = "1h", hours: int = 24) -> DataFrame:
    """Top ``k`` symbols by summed base volume of ``interval`` bars in the last ``hours``."""
    recent = candles.where((F.col("interval_type") == interval)
                           & (F.col("open_time") >= F.lit(as_of - hours * 3_600_000)))
    return (recent.groupBy("symbol")
            .agg(F.sum("volume").alias("volume_24h"), F.avg("number_of_trades").alias("avg_trades"))
            .orderBy(F.desc("volume_24h"), "symbol").limit(k))


def top_volatility(candles: DataFrame, as_of: int, k: int = 15, interval: str = "4h", days: int = 7) -> DataFrame:
    """Top ``k`` symbols by high-low range (percent of the low) of ``interval`` bars in
    the last ``days`` days; a zero low gives NULL, ranked last."""
    recent = candles.where((F.col("interval_type") == interval)
                           & (F.col("open_time") >= F.lit(as_of - days * DAY_MS)))
    stats = recent.groupBy("symbol").agg(F.max("high_price").alias("_hi"), F.min("low_price").alias("_lo"))
    pct = F.try_divide((F.col("_hi") - F.col("_lo")).cast("double"), F.col("_lo").cast("double")) * F.lit(100.0)
    return (stats.select("symbol", pct.alias("volatility_percent"))
            .orderBy(F.desc_nulls_last("volatility_percent"), "symbol").limit(k))
