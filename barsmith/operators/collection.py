"""Collection bookkeeping: sweep tasks, resume points, backfill ranges, the cursor
table replayed from fetch outcomes, and run totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions import intervals as IV

DEFAULT_AS_OF = 1_780_099_200_000
FIRST_RUN_DAYS = 30
RANGE_BARS = 1000
"""Bars per request the exchange serves at most."""


def collection_tasks(active_tokens: DataFrame, intervals: list[str] | tuple[str, ...] = ("1h",)) -> DataFrame:
    """Every active token paired with each requested interval code (known codes only,
    case-sensitive, each once). The code list is a small driver-side parameter, so it
    is attached with ``explode`` of a literal array, not a join."""
    kept = [c for c in dict.fromkeys(intervals) if c in IV.INTERVAL_CODES]
    if not kept:
        return active_tokens.select("symbol", F.lit(None).cast("string").alias("interval_type")).limit(0)
    return active_tokens.select("symbol", F.explode(F.array(*[F.lit(c) for c in kept])).alias("interval_type"))


def resume_points(control: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Where each series' next fetch starts: the cursor plus one bar (one calendar month
    for ``1M``), or ``FIRST_RUN_DAYS`` before ``as_of`` without a cursor."""
    cursor = F.col("last_collected_time")
    start = (F.when(~IV.is_known_code(F.col("interval_type")), F.lit(None).cast("long"))
              .when(cursor.isNull() | (cursor == 0), F.lit(as_of - FIRST_RUN_DAYS * IV.DAY_MS))
              .otherwise(IV.next_open(F.col("interval_type"), cursor)))
    return control.select(*SERIES_KEY, "last_collected_time", start.alias("next_start"))


def backfill_ranges(control: DataFrame, days_back: int = 30, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The last ``days_back`` days of each series cut into request ranges of at most
    ``RANGE_BARS`` bars (``1M`` counted as 30 days); neighbours share an endpoint and
    the last range is clipped. Stored bars are not consulted."""
    start, end = as_of - days_back * IV.DAY_MS, as_of
    step = IV.width_ms(F.col("interval_type")) * F.lit(RANGE_BARS)
    count = F.ceil((F.lit(end - start)) / step).cast("int")
    ranges = control.where(IV.width_ms(F.col("interval_type")).isNotNull()).select(
        *SERIES_KEY, step.alias("_step"), F.explode(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).alias("range_index"))
    rstart = F.lit(start) + F.col("range_index").cast("long") * F.col("_step")
    return ranges.where(rstart < F.lit(end)).select(
        *SERIES_KEY, F.col("range_index").cast("int").alias("range_index"), rstart.alias("range_start"),
        F.least(rstart + F.col("_step"), F.lit(end)).alias("range_end"))


def replay_control(control: DataFrame, logs: DataFrame) -> DataFrame:
    """Control state brought up to date from the logs newer than each series' last update.

    An ``error`` outcome sets status ``error``, adds one to the error streak and records
    the message; any other outcome resets to ``active``, 0 and NULL. The streak after a
    run of outcomes is the number of errors after the last non-error one, plus the
    stored streak when the run holds no non-error outcome. Two grouped aggregates and
    one join, all keyed by series; no per-series sequential loop.
    """
    state = control.select(*SERIES_KEY, "status", "error_count", "last_error", "updated_at")
    order = F.struct("created_at", "log_id")
    applicable = (logs.select(*SERIES_KEY, "log_id", "status", "error_message", "created_at")
                  .join(state.select(*SERIES_KEY, F.col("updated_at").alias("_since")), SERIES_KEY, "left")
                  .where(F.col("_since").isNull() | (F.col("created_at") > F.col("_since")))
                  .withColumn("_order", order))
    is_error = F.col("status") == F.lit("error")
    summary = applicable.groupBy(*SERIES_KEY).agg(
        F.max_by(F.struct(F.col("status").alias("_last_status"), F.col("error_message").alias("_last_message"),
                          F.col("created_at").alias("_last_at")), F.col("_order")).alias("_last"),
        F.max(F.when(~is_error, F.col("_order"))).alias("_last_ok"))
    trailing = (applicable.where(is_error).join(summary.select(*SERIES_KEY, "_last_ok"), SERIES_KEY)
                .where(F.col("_last_ok").isNull() | (F.col("_order") > F.col("_last_ok")))
                .groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("_trailing")))
    merged = (state.join(summary, SERIES_KEY, "full").join(trailing, SERIES_KEY, "left"))
    applied = F.col("_last").isNotNull()
    last_error = F.col("_last._last_status") == F.lit("error")
    streak = (F.coalesce(F.col("_trailing"), F.lit(0))
              + F.when(F.col("_last_ok").isNull(), F.coalesce(F.col("error_count"), F.lit(0))).otherwise(F.lit(0)))
    return merged.select(
        *SERIES_KEY,
        F.when(applied, F.when(last_error, F.lit("error")).otherwise(F.lit("active"))).otherwise(F.col("status")).alias("status"),
        F.when(applied, F.when(last_error, streak).otherwise(F.lit(0))).otherwise(F.col("error_count")).cast("int").alias("error_count"),
        F.when(applied, F.when(last_error, F.col("_last._last_message"))).otherwise(F.col("last_error")).alias("last_error"),
        F.when(applied, F.col("_last._last_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def run_summary(logs: DataFrame) -> DataFrame:
    """Per collection type and UTC day: attempts, failures, bars, series and seconds."""
    return logs.groupBy("collection_type", IV.utc_date(F.col("created_at")).alias("run_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == F.lit("error")).alias("failures"),
        F.sum(F.col("records_collected").cast("long")).alias("records"),
        F.count_distinct("symbol", "interval_type").alias("series"),
        F.sum("execution_time").cast("decimal(20,3)").alias("seconds"))
