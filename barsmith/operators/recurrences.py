"""Indicators defined by recurrences: EMA, Wilder RSI and MACD, at every bar.

A window function cannot read its own previous output, so these run as a streaming
fold in Python (``mapInPandas``) placed after the frame windows, whose output is
already hash-partitioned by series and sorted by open time: the fold adds no
exchange and no sort. Only the recurrence itself runs in Python, on whole runs of bars at
once; seeds (the first simple means) are exact decimal window sums computed by Spark and
handed in as columns. State per series is O(1) and is carried across Arrow batches, so memory is
bounded by the batch size, not by the length of the longest series.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from barsmith import SERIES_KEY
from barsmith.operators.windows import series_window, trailing


@dataclass(frozen=True)
class RecurrenceSpec:
    """Which recurrences to compute; ``None`` skips one."""
    ema_periods: tuple[int, ...] = (12, 26)
    rsi_period: int | None = 14
    macd: tuple[int, int, int] | None = (12, 26, 9)

    def ema_needed(self) -> tuple[int, ...]:
        periods = list(self.ema_periods)
        if self.macd:
            periods += [self.macd[0], self.macd[1]]
        return tuple(sorted(set(periods)))

    def output_fields(self) -> list[StructField]:
        fields = [StructField(f"ema_{n}", DoubleType()) for n in self.ema_periods]
        if self.rsi_period:
            fields.append(StructField(f"rsi_{self.rsi_period}", DoubleType()))
        if self.macd:
            fields += [StructField(c, DoubleType()) for c in ("macd_line", "macd_signal", "macd_histogram")]
        return fields


def _seed_columns(spec: RecurrenceSpec) -> tuple[list, list]:
    """Spark-side helper columns: exact simple-mean seeds and per-bar gains and losses."""
    first = []
    for n in spec.ema_needed():
        first.append((F.sum("close_price").over(trailing(n)).cast("double") / F.lit(float(n))).alias(f"_seed_ema_{n}"))
    second = []
    if spec.rsi_period:
        change = F.col("close_price") - F.lag("close_price").over(series_window())
        first += [F.greatest(change, F.lit(0)).alias("_gain"), F.greatest(-change, F.lit(0)).alias("_loss")]
        n = spec.rsi_period
        second += [
            (F.sum("_gain").over(trailing(n)).cast("double") / F.lit(float(n))).alias("_seed_gain"),
            (F.sum("_loss").over(trailing(n)).cast("double") / F.lit(float(n))).alias("_seed_loss"),
        ]
    return first, second


def affine_scan(steps: np.ndarray, decay: float, start: float, block: int = 64) -> np.ndarray:
    """``y[t] = decay * y[t - 1] + steps[t]`` with ``start`` before the first, without a loop over t.

    Each block is solved on its own from 0, as a product with a triangular matrix. What enters a
    block from before it follows the same rule over the blocks' last values.
    """
    if len(steps) == 0:
        return steps
    size = min(block, len(steps))
    rows = np.zeros((-(-len(steps) // size), size))
    rows.ravel()[:len(steps)] = steps
    lag = np.subtract.outer(np.arange(size), np.arange(size))
    alone = rows @ np.where(lag >= 0, decay ** np.maximum(lag, 0), 0.0).T
    entering = np.concatenate([[start], affine_scan(alone[:-1, -1], decay ** size, start, block)])
    return (alone + np.outer(entering, decay ** np.arange(1, size + 1))).ravel()[:len(steps)]


class SeriesFold:
    """State of one series between runs of its bars.

    Seeds arrive as Spark-computed columns on the bar where each recurrence starts
    (index ``n - 1`` for an EMA of period ``n``, index ``n`` for RSI); the MACD signal
    is seeded by the mean of its first ``signal`` line values.
    """

    def __init__(self, spec: RecurrenceSpec):
        self.spec = spec
        self.last: dict[str, float] = {}
        self.first_lines = 0.0
        self.next_index = 0

    def _follow(self, name: str, steps: np.ndarray, decay: float, first: int, seed: np.ndarray | float) -> np.ndarray:
        """Values of a recurrence that starts with ``seed`` at bar ``first``; NaN before it."""
        values = np.full(len(steps), np.nan)
        at = max(0, first - self.next_index)
        if at < len(steps):
            if first >= self.next_index:
                self.last[name] = values[at] = seed[at] if isinstance(seed, np.ndarray) else seed
                at += 1
            values[at:] = affine_scan(steps[at:], decay, self.last[name])
            self.last[name] = values[-1]
        return values

    def advance(self, closes: np.ndarray, columns: dict[str, np.ndarray]) -> list[np.ndarray]:
        """The output columns for the next bars of the series."""
        spec = self.spec
        ema = {n: self._follow(f"ema_{n}", 2 / (n + 1) * closes, 1 - 2 / (n + 1), n - 1, columns[f"_seed_ema_{n}"])
               for n in spec.ema_needed()}
        out = [ema[n] for n in spec.ema_periods]
        if spec.rsi_period:
            n = spec.rsi_period
            gain, loss = (self._follow(side, columns[f"_{side}"] / n, 1 - 1 / n, n, columns[f"_seed_{side}"]) for side in ("gain", "loss"))
            with np.errstate(divide="ignore", invalid="ignore"):
                out.append(np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss)))
        if spec.macd:
            fast, slow, signal = spec.macd
            line, first = ema[fast] - ema[slow], max(fast, slow) - 1
            nth = self.next_index + np.arange(len(line)) - first
            self.first_lines += line[(nth >= 0) & (nth < signal)].sum()
            follows = self._follow("signal", 2 / (signal + 1) * line, 1 - 2 / (signal + 1), first + signal - 1, self.first_lines / signal)
            out += [line, follows, line - follows]
        self.next_index += len(closes)
        return out


def add_recurrences(bars: DataFrame, spec: RecurrenceSpec = RecurrenceSpec(),
                    passthrough: list[str] | None = None) -> DataFrame:
    """Append the recurrence columns of ``spec`` to every bar of ``bars``.

    ``bars`` needs the series key, ``open_time`` and ``close_price``. The columns named
    in ``passthrough`` (default: none) are carried along; decimal ones arrive as
    doubles, because only doubles cross into Python.

    The seed windows partition by series and sort by open time, so their output is
    already grouped and ordered the way the fold needs. ``mapInPandas`` then streams
    each partition through Python in Arrow batches, carrying one small state per
    series across batch boundaries: a series never has to fit in memory at once, and
    the stage adds no shuffle and no sort of its own.
    """
    passthrough = passthrough or []
    first, second = _seed_columns(spec)
    staged = bars.select("*", *first, F.row_number().over(series_window()).alias("_rn"))
    if second:
        staged = staged.select("*", *second)
    decimal_names = {f.name for f in staged.schema.fields if isinstance(f.dataType, DecimalType)}
    carried = [F.col(c).cast("double").alias(c) if c in decimal_names else F.col(c) for c in passthrough]
    helpers = [F.col(c).cast("double").alias(c) for c in staged.columns if c.startswith("_") and c != "_rn"]
    to_python = (staged.select(*SERIES_KEY, "open_time", *carried, F.col("_rn"),
                               F.col("close_price").cast("double").alias("_close"), *helpers)
                 .sortWithinPartitions(*SERIES_KEY, "open_time"))
    kept = [f for f in to_python.schema.fields if not f.name.startswith("_")]
    out_schema = StructType(kept + spec.output_fields())
    kept_names = [f.name for f in kept]
    new_names = [f.name for f in spec.output_fields()]
    helper_names = [c for c in to_python.columns if c.startswith("_") and c not in ("_rn", "_close")]

    def fold_partition(batches):
        key, fold = None, None
        for pdf in batches:
            series = list(zip(pdf["symbol"], pdf["interval_type"]))
            starts = [k for k in range(len(series)) if k == 0 or series[k] != series[k - 1]]
            numbers = pdf["_rn"].to_numpy()
            columns = {c: pdf[c].to_numpy("float64") for c in ["_close", *helper_names]}
            added = np.empty((len(new_names), len(pdf)))
            for a, b in zip(starts, [*starts[1:], len(series)]):
                if series[a] != key:
                    key, fold = series[a], SeriesFold(spec)
                if numbers[a] != fold.next_index + 1:
                    raise RuntimeError(f"bars of series {key} reached the fold out of order")
                added[:, a:b] = fold.advance(columns["_close"][a:b], {c: columns[c][a:b] for c in helper_names})
            yield pd.concat([pdf[kept_names], pd.DataFrame(added.T, columns=new_names, index=pdf.index)], axis=1)

    return to_python.mapInPandas(fold_partition, out_schema)
