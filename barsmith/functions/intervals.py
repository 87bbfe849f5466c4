"""Bar widths of the exchange's interval codes.

Codes are case-sensitive: ``1m`` is one minute and ``1M`` one calendar month.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed widths in milliseconds of the fourteen fixed-length interval codes.
FIXED_WIDTH_MS = {
    "1m": 60_000, "3m": 180_000, "5m": 300_000, "15m": 900_000, "30m": 1_800_000,
    "1h": 3_600_000, "2h": 7_200_000, "4h": 14_400_000, "6h": 21_600_000, "8h": 28_800_000,
    "12h": 43_200_000, "1d": 86_400_000, "3d": 259_200_000, "1w": 604_800_000,
}

MONTH_CODE = "1M"
MONTH_AS_DAYS_MS = 2_592_000_000
"""A month counted as 30 days, as the collector's fixed width table does."""

INTERVAL_CODES = list(FIXED_WIDTH_MS) + [MONTH_CODE]

# Gap-report units: the old gap view knew six codes and used one minute for all others.
GAP_UNIT_MS = {"1m": 60_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000, "4h": 14_400_000, "1d": 86_400_000}
GAP_DEFAULT_UNIT_MS = 60_000

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _literal_map(mapping: dict[str, int]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast("long")) for k, v in mapping.items()))


def width_ms(code: Column, month_as_30_days: bool = True) -> Column:
    """Width of a bar in ms; ``1M`` is 30 days unless ``month_as_30_days`` is false (then NULL).

    Unknown codes give NULL. ``try_element_at`` keeps a bad code from failing the job.
    """
    mapping = dict(FIXED_WIDTH_MS)
    if month_as_30_days:
        mapping[MONTH_CODE] = MONTH_AS_DAYS_MS
    return F.try_element_at(_literal_map(mapping), code)


def gap_unit_ms(code: Column) -> Column:
    """The unit the gap report measures holes in."""
    return F.coalesce(F.try_element_at(_literal_map(GAP_UNIT_MS), code), F.lit(GAP_DEFAULT_UNIT_MS).cast("long"))


def is_known_code(code: Column) -> Column:
    return code.isin(*INTERVAL_CODES)


def add_months_ms(ms: Column, months: Column | int) -> Column:
    """Epoch ms plus calendar months in UTC, keeping the time of day; the day is clamped
    to the target month's last day."""
    months_col = months if isinstance(months, Column) else F.lit(months)
    day_ms = F.pmod(ms, F.lit(DAY_MS))
    day = F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))
    shifted = F.add_months(day, months_col)
    return F.unix_date(shifted).cast("long") * F.lit(DAY_MS) + day_ms


def next_open(code: Column, open_ms: Column) -> Column:
    """Open time of the bar after one opening at ``open_ms``: one width later, or one
    calendar month later for ``1M``; NULL for unknown codes."""
    return F.when(code == F.lit(MONTH_CODE), add_months_ms(open_ms, 1)).otherwise(
        open_ms + width_ms(code, month_as_30_days=False))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant; NULL stays NULL)."""
    return F.timestamp_millis(ms)


# Poll cadence by bar width: bars up to 5m are polled every 5 minutes, up to 30m every
# 15 minutes, up to 2h every hour, longer bars every 4 hours.
POLL_CADENCE_MINUTES = [(300_000, 5), (1_800_000, 15), (7_200_000, 60)]
LONG_BAR_CADENCE_MINUTES = 240


def poll_cadence(codes) -> str:
    """Processing-time trigger for polling series of the given interval codes: the
    cadence of the finest bar among them (unknown codes are ignored)."""
    widths = [FIXED_WIDTH_MS.get(c, MONTH_AS_DAYS_MS if c == MONTH_CODE else None) for c in codes]
    widths = [w for w in widths if w is not None]
    finest = min(widths) if widths else None
    for limit, minutes in POLL_CADENCE_MINUTES:
        if finest is not None and finest <= limit:
            return f"{minutes} minutes"
    return f"{LONG_BAR_CADENCE_MINUTES} minutes"
