"""All indicators of a bar in one table, and the latest-bar snapshot of a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.operators import windows as W
from barsmith.operators.recurrences import RecurrenceSpec, add_recurrences

INDICATOR_COLUMNS = [
    "sma_20", "sma_50", "ema_12", "ema_26", "rsi_14", "macd_line", "macd_signal", "macd_histogram",
    "bb_upper", "bb_middle", "bb_lower", "stoch_k", "stoch_d", "volume_sma_20", "volume_ratio",
    "resistance_20", "support_20",
]

# Storage scale of each indicator in the indicator table: oscillators and the volume
# ratio keep four places, prices and volumes eight.
STORED_SCALE = {c: 8 for c in INDICATOR_COLUMNS}
STORED_SCALE.update({"rsi_14": 4, "stoch_k": 4, "stoch_d": 4, "volume_ratio": 4})


LONGEST_FRAME = 50
"""Bars that the frame indicators of one bar look at, at most."""

RECURRENCES = RecurrenceSpec((12, 26), 14, (12, 26, 9))


def frame_indicators(candles: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The indicators that depend on the last ``LONGEST_FRAME`` bars only, at every bar."""
    return candles.select(
        *SERIES_KEY, "open_time", "close_price", *carry,
        F.col("close_price").cast("double").alias("close"),
        W.moving_mean("close_price", 20).alias("sma_20"),
        W.moving_mean("close_price", 50).alias("sma_50"),
        *W.bollinger_columns(20, 2.0),
        W.stochastic_k_column(14).alias("stoch_k"),
        *W.volume_columns(20),
        W.moving_max("high_price", 20).cast("double").alias("resistance_20"),
        W.moving_min("low_price", 20).cast("double").alias("support_20"),
    ).withColumn("stoch_d", W.stochastic_d_column(14, 3))


def bar_indicators(candles: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every indicator at every bar, with the default periods.

    The frame indicators share one window node; the recurrences follow in one grouped
    pandas stage on the same partitioning, so the whole table costs one shuffle.
    Columns named in ``carry`` pass through unchanged.
    """
    framed = frame_indicators(candles, carry)
    carried = ["close", "sma_20", "sma_50", "bb_upper", "bb_middle", "bb_lower", "stoch_k", "stoch_d",
               "volume_sma_20", "volume_ratio", "resistance_20", "support_20", *carry]
    full = add_recurrences(framed, RECURRENCES, passthrough=carried)
    return full.select(*SERIES_KEY, "open_time", "close", *INDICATOR_COLUMNS, *carry)


def latest_snapshots(candles: DataFrame, limit: int = 1000, min_bars: int = 20) -> DataFrame:
    """Indicator snapshot of the newest bar of every series, computed from its newest
    ``limit`` bars alone (recurrences start at the tail's first bar). The frames are
    evaluated on the last ``LONGEST_FRAME`` of them, which are all that the newest bar's need.

    Adds ``tail_size`` and ``ok``: a series fails when its tail holds fewer than
    ``min_bars`` bars or its 20-bar mean volume at the newest bar is NULL or 0.
    """
    tail = W.tail_candles(candles, limit, ["high_price", "low_price", "close_price", "volume"])
    sized = tail.withColumn("tail_size", F.max("position").over(Window.partitionBy(*SERIES_KEY)))
    newest = F.col("position") == F.col("tail_size")
    recent = sized.where(F.col("position") > F.col("tail_size") - LONGEST_FRAME)
    framed = frame_indicators(recent, ("position", "tail_size")).where(newest)
    recurring = add_recurrences(sized, RECURRENCES, passthrough=["position", "tail_size"]).where(newest)
    last = framed.join(recurring.drop("open_time", "position", "tail_size"), SERIES_KEY)
    ok = (F.col("tail_size") >= min_bars) & F.col("volume_sma_20").isNotNull() & (F.col("volume_sma_20") != 0)
    return last.select(
        *SERIES_KEY, F.col("open_time").alias("timestamp"), F.col("close").alias("current_price"),
        *INDICATOR_COLUMNS, F.col("tail_size").cast("long").alias("tail_size"), ok.alias("ok"))


def round_as_stored(snapshots: DataFrame) -> DataFrame:
    """Values as the indicator table stores them: decimals rounded half up."""
    cols = []
    for c in snapshots.columns:
        if c in STORED_SCALE:
            precision = 10 if STORED_SCALE[c] == 4 else 20
            cols.append(F.col(c).cast(f"decimal({precision},{STORED_SCALE[c]})").alias(c))
        elif c == "current_price":
            cols.append(F.col(c).cast("decimal(20,8)").alias(c))
        else:
            cols.append(F.col(c))
    return snapshots.select(*cols)
