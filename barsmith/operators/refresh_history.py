"""The stored indicator table as periodic refreshes leave it, computed in one pass.

A refresh changes a series' row only if bars came into sight since the one before. So each series
is evaluated once per newest bar, however often it was refreshed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.operators.indicators import INDICATOR_COLUMNS
from barsmith.operators.recurrences import RecurrenceSpec, SeriesFold

REFRESH_MS = 900_000
VALUES = ["current_price", *INDICATOR_COLUMNS]
SCHEMA = ("symbol string, interval_type string, timestamp long, created_ms long, updated_ms long, runs long, "
          + ", ".join(f"{c} double" for c in VALUES))


def newest_values(high: np.ndarray, low: np.ndarray, close: np.ndarray, volume: np.ndarray) -> list[float]:
    """``VALUES`` at the last of these bars (20 at least); NaN where there are too few."""
    size, spec = len(close), RecurrenceSpec()
    change = np.diff(close, prepend=close[0])
    gain, loss = np.maximum(change, 0), np.maximum(-change, 0)
    seeds = {"_gain": gain, "_loss": loss} | {f"_seed_ema_{n}": np.full(size, close[:n].mean()) for n in spec.ema_needed()}
    seeds |= {"_seed_gain": np.full(size, gain[1:15].mean()), "_seed_loss": np.full(size, loss[1:15].mean())}
    followed = [column[-1] for column in SeriesFold(spec).advance(close, seeds)]
    middle, spread, mean_volume = close[-20:].mean(), 2 * close[-20:].std(), volume[-20:].mean()

    def stochastic(end: int) -> float:
        least, most = low[end - 14:end].min(), high[end - 14:end].max()
        return 50.0 if least == most else 100 * (close[end - 1] - least) / (most - least)

    percent = [stochastic(size - k) for k in range(3)]
    return [close[-1], middle, close[-50:].mean() if size >= 50 else np.nan, *followed, middle + spread, middle, middle - spread,
            percent[0], np.mean(percent), mean_volume, volume[-1] / mean_volume, high[-20:].max(), low[-20:].min()]


def _history(bars: pd.DataFrame, last: int, every: int, limit: int, min_bars: int) -> Iterator[list]:
    """One row per newest bar that a refresh of this series wrote."""
    bars = bars.sort_values("open_time")
    seen, opened = bars["seen"].to_numpy(), bars["open_time"].to_numpy()
    columns = [bars[c].to_numpy("float64") for c in ("high", "low", "close", "volume")]
    instants = np.unique(seen[seen <= last])
    written: dict[int, list] = {}
    for start, end in zip(instants, [*instants[1:], last + every]):
        tail = np.flatnonzero(seen <= start)[-limit:]
        if len(tail) >= min_bars and columns[3][tail[-20:]].any():
            row = written.setdefault(opened[tail[-1]], [start, 0, 0, None])
            row[1:] = end - every, row[2] + (end - start) // every, tail
    for newest, (created, updated, runs, tail) in written.items():
        yield [newest, created, updated, runs, *newest_values(*[c[tail] for c in columns])]


def refresh_history(bars: DataFrame, as_of: int, every: int = REFRESH_MS, limit: int = 1000, min_bars: int = 20) -> DataFrame:
    """The indicator rows that refreshes at every multiple of ``every`` ms up to ``as_of`` leave.

    Each refresh sees the bars created by then, takes the newest ``limit`` of each series and
    upserts one row for the newest. ``created_ms`` and ``updated_ms`` are the first and last refresh
    that wrote the row, ``runs`` their number. A series with too few bars or without volume in its
    newest 20 writes nothing. A series' bars are bounded by the covered time, so they fit in a task.
    """
    seen = (F.ceil(F.unix_micros("created_at") / (every * 1000)) * every).cast("long")
    names = {"high_price": "high", "low_price": "low", "close_price": "close", "volume": "volume"}
    rows = bars.select(*SERIES_KEY, "open_time", seen.alias("seen"), *[F.col(c).cast("double").alias(name) for c, name in names.items()])

    def of_series(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        found = [[*key, *row] for row in _history(series, as_of // every * every, every, limit, min_bars)]
        return pd.DataFrame(found, columns=[*SERIES_KEY, "timestamp", "created_ms", "updated_ms", "runs", *VALUES])

    return rows.groupBy(*SERIES_KEY).applyInPandas(of_series, SCHEMA)
