"""Data-quality reports over the candle store and the collection cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions import intervals as IV

DEFAULT_AS_OF = 1_780_099_200_000
STALE_AFTER_MS = 2 * IV.HOUR_MS
GAP_TOLERANCE = 1.1


def data_gaps(candles: DataFrame) -> DataFrame:
    """Holes where the first bar opening after a bar's close opens more than 1.1 gap
    units later.

    Opens and closes of a series are merged into one descending event stream; for a
    close event, the latest open seen so far (a growing frame, evaluated
    incrementally) is the smallest open after it. Exact even for overlapping bars,
    and linear per series.
    """
    bars = candles.select(*SERIES_KEY, "open_time", "close_time")
    events = (bars.select(*SERIES_KEY, F.col("open_time").alias("_t"), F.lit(0).alias("_kind"),
                          F.col("open_time").alias("_open"), F.lit(None).cast("long").alias("_close"))
              .unionByName(bars.select(*SERIES_KEY, F.col("close_time").alias("_t"), F.lit(1).alias("_kind"),
                                       F.lit(None).cast("long").alias("_open"), F.col("close_time").alias("_close"))))
    desc = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("_t"), F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, -1)
    nxt = events.select("*", F.last("_open", ignorenulls=True).over(desc).alias("_next")).where(F.col("_kind") == 1)
    unit = IV.gap_unit_ms(F.col("interval_type"))
    duration = F.col("_next") - F.col("_close")
    return (nxt.where(F.col("_next").isNotNull() & (duration > unit * F.lit(GAP_TOLERANCE)))
            .select(*SERIES_KEY, F.col("_close").alias("gap_start"), F.col("_next").alias("gap_end"),
                    duration.alias("gap_duration_ms"), (duration.cast("double") / unit.cast("double")).alias("gap_intervals")))


def missing_bars(candles: DataFrame) -> DataFrame:
    """Every run of missing bar opens between consecutive stored bars, counted with the
    interval's true width (calendar months for ``1M``); unknown codes give nothing."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("open_time")
    pairs = (candles.where(IV.is_known_code(F.col("interval_type")))
             .select(*SERIES_KEY, F.col("open_time").alias("after_open_time"),
                     F.lead("open_time").over(w).alias("next_open_time"))
             .where(F.col("next_open_time").isNotNull()))
    width = IV.width_ms(F.col("interval_type"), month_as_30_days=False)
    fixed = F.floor((F.col("next_open_time") - F.col("after_open_time") - 1) / width)
    day_a = F.date_from_unix_date(F.floor(F.col("after_open_time") / F.lit(IV.DAY_MS)).cast("int"))
    day_b = F.date_from_unix_date(F.floor(F.col("next_open_time") / F.lit(IV.DAY_MS)).cast("int"))
    months = ((F.year(day_b) - F.year(day_a)) * 12 + F.month(day_b) - F.month(day_a)).cast("int")
    reach = IV.add_months_ms(F.col("after_open_time"), months)
    monthly = F.greatest(F.lit(0), F.when(reach < F.col("next_open_time"), months).otherwise(months - 1))
    missing = F.when(F.col("interval_type") == F.lit(IV.MONTH_CODE), monthly).otherwise(fixed).cast("long")
    return pairs.select("*", missing.alias("missing")).where(F.col("missing") >= 1)


def collection_stats(candles: DataFrame, control: DataFrame) -> DataFrame:
    """Per stored series: bars, first and last open, mean volume and trades, and the
    collection state of the same series (NULL without a control row). Aggregated
    before the join, so the join sees one row per series on each side."""
    stats = candles.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("total_candles"), F.min("open_time").alias("first_candle_time"),
        F.max("open_time").alias("last_candle_time"),
        (F.sum("volume").cast("double") / F.count(F.lit(1))).alias("avg_volume"),
        F.avg("number_of_trades").alias("avg_trades"))
    ctl = control.select(*SERIES_KEY, F.col("status").alias("collection_status"), "last_collected_time",
                         "error_count", "last_error")
    return stats.join(ctl, SERIES_KEY, "left")


def last_candle_time(candles: DataFrame, control: DataFrame) -> DataFrame:
    """Newest stored open time of every series known to the store or to the cursors."""
    newest = candles.groupBy(*SERIES_KEY).agg(F.max("open_time").alias("last_open_time"))
    return newest.join(control.select(*SERIES_KEY).distinct(), SERIES_KEY, "full")


def stale_series(control: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Series in error, or whose cursor is more than two hours behind ``as_of``."""
    stale = (F.col("status") == F.lit("error")) | (F.col("last_collected_time") < F.lit(as_of - STALE_AFTER_MS))
    return control.where(stale).select(
        *SERIES_KEY, "status", F.timestamp_millis("last_collected_time").alias("last_collection"), "error_count")


def recent_collections(control: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` symbols most recently collected among active series."""
    active = control.where((F.col("status") == F.lit("active")) & F.col("last_collected_time").isNotNull())
    return (active.groupBy("symbol").agg(F.max("last_collected_time").alias("_t"))
            .orderBy(F.desc("_t"), "symbol").limit(k)
            .select("symbol", F.timestamp_millis("_t").alias("last_collection")))


def series_health(candles: DataFrame, control: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per series in the store or the cursors: stored bars, reported gaps, strictly
    missing bars, collection status and staleness."""
    counts = candles.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("total_candles"))
    gaps = data_gaps(candles).groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("gap_count"))
    missing = missing_bars(candles).groupBy(*SERIES_KEY).agg(F.sum("missing").alias("missing_total"))
    stale_keys = stale_series(control, as_of).select(*SERIES_KEY, F.lit(True).alias("_stale"))
    ctl = control.select(*SERIES_KEY, "status", "error_count")
    keys = counts.join(ctl, SERIES_KEY, "full")
    out = keys.join(gaps, SERIES_KEY, "left").join(missing, SERIES_KEY, "left").join(stale_keys, SERIES_KEY, "left")
    return out.select(
        *SERIES_KEY, F.coalesce("total_candles", F.lit(0)).cast("long").alias("total_candles"),
        F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"),
        F.coalesce("missing_total", F.lit(0)).cast("long").alias("missing_total"),
        "status", "error_count", F.coalesce("_stale", F.lit(False)).alias("stale"))
