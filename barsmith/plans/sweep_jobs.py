"""Collection from the exchange: fetch bars of many series in parallel, and the
collection sweep that resumes every active series from its cursor, appends the new
closed bars, moves the cursors and logs each series.

Both jobs take a page fetcher (``barsmith.sources.klines.RestKlineFetcher`` for a
live exchange) and write what they fetched before using it, so the fetch happens
once per request even when later stages are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.operators import collection as L
from barsmith.operators import ingest as G
from barsmith.plans.catalog_jobs import active_trading_tokens, current_tokens
from barsmith.plans.ingest_jobs import appended_bars
from barsmith.session import new_run_dir
from barsmith.sources import klines as K
from barsmith.sources.tables import candle_keys, read_written_candles, write_candles
from barsmith.sources.tables import catalog_docs, collection_control

DEFAULT_AS_OF = L.DEFAULT_AS_OF
SWEEP_LIMIT = 100
"""Bars asked per series in one sweep."""

CONTROL_COLUMNS = ["symbol", "interval_type", "last_collected_time", "status", "error_count", "last_error",
                   "created_at", "updated_at"]
LOG_COLUMNS = ["log_id", "symbol", "interval_type", "collection_type", "start_time", "end_time",
               "records_collected", "status", "error_message", "execution_time", "created_at"]


def kline_source_job(spark: SparkSession, data_dir: str, fetcher: K.PageFetcher, start: int | None = None,
                     end: int | None = None, limit: int = K.MAX_BARS_PER_REQUEST, parallelism: int | None = None,
                     out_dir: str | None = None, clock: Callable[[], int] | None = None) -> DataFrame:
    """Bars of every series named by the collection cursors between optional bounds,
    fetched in parallel at most ``min(limit, 1000)`` per request; one row per valid bar
    and request, flagged closed or still open. Fetched pages land under ``out_dir``."""
    out = out_dir or new_run_dir(spark, "klines")
    series = collection_control(spark, data_dir).select(*SERIES_KEY).dropDuplicates(SERIES_KEY)
    requests = K.plan_requests(series, start, end, limit)
    pages = K.land_pages(K.fetch_pages(requests, fetcher, parallelism, clock), f"{out}/kline_pages")
    return G.parse_klines(pages).select(*G.PARSED_COLUMNS)


def sweep_requests(tasks: DataFrame, control: DataFrame, as_of: int, limit: int) -> DataFrame:
    """One request per task from its resume point: the cursor plus one bar, or 30 days
    before ``as_of`` for a series without a cursor. No end bound."""
    cursors = control.select(*SERIES_KEY, "last_collected_time").dropDuplicates(SERIES_KEY)
    resumed = L.resume_points(tasks.join(cursors, SERIES_KEY, "left"), as_of)
    return resumed.where(F.col("next_start").isNotNull()).select(
        *SERIES_KEY, F.col("next_start").alias("start_time"), F.lit(None).cast("long").alias("end_time"),
        F.lit(min(limit, K.MAX_BARS_PER_REQUEST)).alias("req_limit"))


def page_outcomes(pages: DataFrame, as_of: int, elements: DataFrame | None = None) -> DataFrame:
    """Per fetched page: ``outcome`` (``error`` when the body is not a JSON array,
    ``empty`` for an empty array, else ``ok``), its malformed-bar count and the open
    time of its newest closed valid bar (closed by ``as_of`` and by its arrival).
    ``elements`` passes the pages already classified (``classify_elements``)."""
    el = elements if elements is not None else G.classify_elements(pages)
    closed = F.col("bar_ok") & (F.col("close_time") <= F.col("arrival")) & (F.col("close_time") <= F.lit(as_of))
    per_page = el.groupBy("fetch_id").agg(
        F.first("page_ok").alias("_page_ok"),
        F.count("position").alias("_elements"),
        F.count_if(F.col("position").isNotNull() & ~F.col("bar_ok")).alias("bad_bars"),
        F.max(F.when(closed, F.col("open_time"))).alias("newest_closed"))
    outcome = (F.when(~F.col("_page_ok"), F.lit("error"))
                .when(F.col("_elements") == 0, F.lit("empty"))
                .otherwise(F.lit("ok")))
    meta = G.distinct_fetches(pages).select("fetch_id", G.normalize_symbol(F.col("symbol")).alias("symbol"),
                                            "interval_type", "start_time", "end_time", "arrival", "payload",
                                            "fetch_seconds")
    return meta.join(per_page, "fetch_id").select(
        "fetch_id", "symbol", "interval_type", "start_time", "end_time", "arrival", "fetch_seconds",
        outcome.alias("outcome"), "bad_bars", "newest_closed",
        F.when(~F.col("_page_ok"), F.coalesce(F.get_json_object("payload", "$.msg"),
                                              F.lit("response is not a JSON array of bars"))).alias("message"))


def sweep_log(outcomes: DataFrame, appended: DataFrame, as_of: int) -> DataFrame:
    """One log row per page that was not empty: bars actually appended, ``success``,
    ``partial`` when malformed bars were set aside, or ``error`` with the message.
    A missing end is ``as_of``; an error with no start logs 0. ``log_id`` is the fetch
    id, so a replay of the same sweep writes the same rows."""
    won = appended.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_won"))
    logged = outcomes.where(F.col("outcome") != F.lit("empty")).join(won, "fetch_id", "left")
    error = F.col("outcome") == F.lit("error")
    status = (F.when(error, F.lit("error")).when(F.col("bad_bars") > 0, F.lit("partial"))
               .otherwise(F.lit("success")))
    message = (F.when(error, F.col("message"))
                .when(F.col("bad_bars") > 0, F.concat(F.col("bad_bars").cast("string"),
                                                      F.lit(" malformed bars set aside"))))
    return logged.select(
        F.col("fetch_id").alias("log_id"), *SERIES_KEY, F.lit("single").alias("collection_type"),
        F.when(error, F.coalesce("start_time", F.lit(0))).otherwise(F.col("start_time")).cast("long").alias("start_time"),
        F.coalesce("end_time", F.lit(as_of)).cast("long").alias("end_time"),
        F.when(error, F.lit(0)).otherwise(F.coalesce("_won", F.lit(0))).cast("int").alias("records_collected"),
        status.alias("status"), message.alias("error_message"),
        F.col("fetch_seconds").cast("decimal(10,3)").alias("execution_time"),
        F.timestamp_millis("arrival").alias("created_at"))


def apply_outcomes(control: DataFrame, store_keys: DataFrame, outcomes: DataFrame, as_of: int) -> DataFrame:
    """The control table after a sweep.

    A page with closed bars moves the cursor to its newest closed open time and clears
    the error streak. An error page sets status ``error``, adds one to the streak and
    resets the cursor to the newest stored open time, or 0. Empty pages and pages with
    only open bars change nothing. A series without a control row gets one.
    """
    per_series = outcomes.groupBy(*SERIES_KEY).agg(
        F.max("newest_closed").alias("_newest"),
        F.max_by(F.struct("outcome", "message"), F.struct("arrival", "fetch_id")).alias("_last"))
    failed = per_series.where(F.col("_last.outcome") == F.lit("error")).select(*SERIES_KEY)
    stored_max = (store_keys.join(failed, SERIES_KEY, "left_semi")
                  .groupBy(*SERIES_KEY).agg(F.max("open_time").alias("_stored")))
    stamp = F.timestamp_millis(F.lit(as_of))
    merged = (control.select(*CONTROL_COLUMNS).join(per_series, SERIES_KEY, "full")
              .join(stored_max, SERIES_KEY, "left"))
    is_error = F.col("_last.outcome") == F.lit("error")
    advanced = ~is_error & F.col("_newest").isNotNull()
    changed = is_error | advanced
    return merged.select(
        *SERIES_KEY,
        F.when(is_error, F.coalesce("_stored", F.lit(0)).cast("long"))
         .when(advanced, F.col("_newest")).otherwise(F.col("last_collected_time")).alias("last_collected_time"),
        F.when(is_error, F.lit("error")).when(advanced, F.lit("active"))
         .otherwise(F.coalesce("status", F.lit("active"))).alias("status"),
        F.when(is_error, F.coalesce("error_count", F.lit(0)) + 1).when(advanced, F.lit(0))
         .otherwise(F.coalesce("error_count", F.lit(0))).cast("int").alias("error_count"),
        F.when(is_error, F.col("_last.message")).when(advanced, F.lit(None).cast("string"))
         .otherwise(F.col("last_error")).alias("last_error"),
        F.coalesce(F.col("created_at"), stamp).alias("created_at"),
        F.when(changed, stamp).otherwise(F.coalesce("updated_at", stamp)).alias("updated_at"))


def collection_sweep_job(spark: SparkSession, data_dir: str, fetcher: K.PageFetcher,
                         intervals: Sequence[str] = ("1h",), limit: int = SWEEP_LIMIT,
                         as_of: int = DEFAULT_AS_OF, out_dir: str | None = None,
                         parallelism: int | None = None, clock: Callable[[], int] | None = None) -> DataFrame:
    """One collection pass over every active series (trading, spot-enabled tokens at
    each of ``intervals``): fetch up to ``limit`` bars from each resume point, append
    the new closed bars (first write wins), move the cursors and log every series.

    Reads the catalogue, the cursors and the store under ``data_dir`` and never
    rewrites them; the landed pages, their parsed elements (parsed once, read by both
    the append and the outcomes), appended bars, new control version and log rows go
    under ``out_dir``. Returns the log rows of the sweep.
    """
    out = out_dir or new_run_dir(spark, "sweep")
    docs = catalog_docs(spark, data_dir)
    control = collection_control(spark, data_dir)
    tasks = L.collection_tasks(active_trading_tokens(current_tokens(spark, data_dir)), intervals)
    requests = sweep_requests(tasks, control, as_of, limit)
    pages = K.land_pages(K.fetch_pages(requests, fetcher, parallelism, clock), f"{out}/kline_pages")
    G.classify_elements(pages).write.mode("errorifexists").parquet(f"{out}/elements")
    elements = spark.read.parquet(f"{out}/elements")
    store = candle_keys(spark, data_dir)
    new = appended_bars(spark, pages, store, docs, as_of, stage_dir=f"{out}/first_writes",
                        parsed=G.valid_bars(elements))
    write_candles(new, f"{out}/candles_appended")
    appended = read_written_candles(spark, f"{out}/candles_appended", new.schema)
    outcomes = page_outcomes(pages, as_of, elements)
    apply_outcomes(control, store, outcomes, as_of).write.mode("errorifexists").parquet(f"{out}/collection_control")
    sweep_log(outcomes, appended, as_of).write.mode("errorifexists").parquet(f"{out}/collection_logs")
    return spark.read.parquet(f"{out}/collection_logs").select(*LOG_COLUMNS)
