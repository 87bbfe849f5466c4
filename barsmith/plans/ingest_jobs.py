"""Ingest jobs: parse landed kline pages, quarantine rejects, append new bars,
report revisions, and keep cursors and the collection log current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions.joins import broadcast_if_small
from barsmith.operators import catalog as C
from barsmith.operators import ingest as G
from barsmith.session import new_run_dir
from barsmith.sources.stores import CONTROL, MarketStore
from barsmith.sources.tables import candle_keys
from barsmith.sources.tables import candles as read_candles
from barsmith.sources.tables import catalog_docs, collection_control, kline_pages

DEFAULT_AS_OF = 1_780_099_200_000


def known_symbols(docs: DataFrame) -> DataFrame:
    """Symbols listed by any catalogue document that the import accepts."""
    return C.flatten_entries(C.valid_documents(docs)).select("symbol").distinct()


def kline_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid bar of every distinct fetch, flagged closed or still open."""
    return G.parse_klines(kline_pages(spark, data_dir)).select(*G.PARSED_COLUMNS)


def kline_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page or bar that ingest rejects, with a reason and a description."""
    known = broadcast_if_small(known_symbols(catalog_docs(spark, data_dir)))
    return G.quarantine(kline_pages(spark, data_dir), known)


def revised_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed bars refetched with values that differ from their first write."""
    store = read_candles(spark, data_dir, G.BAR_KEY + [c for c in G.STORE_COLUMNS if c not in G.BAR_KEY])
    return G.revised_bars(G.parse_klines(kline_pages(spark, data_dir)), store)


def appended_bars(spark: SparkSession, pages: DataFrame, store: DataFrame, docs: DataFrame,
                  as_of: int = DEFAULT_AS_OF, stage_dir: str | None = None,
                  parsed: DataFrame | None = None) -> DataFrame:
    """The rows an ingest of ``pages`` appends to ``store`` (not written).

    With ``stage_dir``, the winning occurrence of every bar key is written there
    first; its per-interval open-time range then limits the store keys read for the
    anti-join to the slice the pages can collide with, and later stages re-read the
    staged winners instead of parsing the pages again. ``parsed`` passes bars already
    parsed from ``pages`` (as ``parse_klines`` returns them).
    """
    known = broadcast_if_small(known_symbols(docs))
    candidates = G.ingest_candidates(parsed if parsed is not None else G.parse_klines(pages), known, as_of)
    if stage_dir is None:
        return G.new_bars(candidates, store.select(*G.BAR_KEY))
    G.first_writes(candidates).write.mode("errorifexists").parquet(stage_dir)
    winners = spark.read.parquet(stage_dir)
    return G.append_new(winners, G.keys_within(store, G.open_time_bounds(winners)))


def advance_cursors(control: DataFrame, store_keys: DataFrame, appended: DataFrame, stamp_ms: int) -> DataFrame:
    """Control rows with the cursor of every series at its newest stored open time. Series that
    received bars also become active with a cleared error streak; a series without stored bars
    keeps its cursor."""
    received = appended.groupBy(*SERIES_KEY).agg(F.max("open_time").alias("open_time")).withColumn("_received", F.lit(True))
    newest = (store_keys.select(*SERIES_KEY, "open_time", F.lit(False).alias("_received")).unionByName(received)
              .groupBy(*SERIES_KEY).agg(F.max("open_time").alias("_newest"), F.bool_or("_received").alias("_received")))
    stamp = F.timestamp_millis(F.lit(stamp_ms))
    joined = control.join(newest, SERIES_KEY, "full")
    hit = F.coalesce("_received", F.lit(False)) | F.col("status").isNull()
    moved = hit | (F.col("_newest") != F.coalesce("last_collected_time", F.lit(-1)))
    return joined.select(
        *SERIES_KEY,
        F.coalesce("_newest", "last_collected_time").alias("last_collected_time"),
        F.when(hit, F.lit("active")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.lit(0)).otherwise(F.col("error_count")).cast("int").alias("error_count"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("last_error")).alias("last_error"),
        F.coalesce(F.col("created_at"), stamp).alias("created_at"),
        F.when(moved, stamp).otherwise(F.col("updated_at")).alias("updated_at"))


def fetch_log(elements: DataFrame, appended: DataFrame, collection_type: str = "single") -> DataFrame:
    """One collection-log row per fetch in ``elements`` (see ``classify_elements``): its range, the
    bars it won, and ``error`` when the page could not be read. ``log_id`` is the fetch id, so a
    replay writes the same rows again rather than new ones."""
    fetches = elements.where("position is null or position = 0")
    won = appended.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_won"))
    ok = F.col("page_ok")
    return fetches.join(won, "fetch_id", "left").select(
        F.col("fetch_id").alias("log_id"), "symbol", "interval_type", F.lit(collection_type).alias("collection_type"),
        F.when(ok, F.col("start_time")).otherwise(F.coalesce("start_time", F.lit(0))).alias("start_time"),
        F.coalesce("end_time", "arrival").alias("end_time"),
        F.coalesce("_won", F.lit(0)).cast("int").alias("records_collected"),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(~ok, F.lit("payload is null, not JSON or not a JSON array")).alias("error_message"),
        F.lit(0).cast("decimal(10,3)").alias("execution_time"),
        F.timestamp_millis("arrival").alias("created_at"))


def ingest_pages(store: MarketStore, pages: DataFrame, known: DataFrame, as_of: int = DEFAULT_AS_OF,
                 collection_type: str = "single") -> DataFrame:
    """Ingest ``pages`` into ``store``: append the new closed bars of ``known`` symbols (first write
    wins), quarantine rejects, move the cursors and log each fetch. Returns the bars that these
    pages brought.

    Fetches that the store has logged are left out, so ingesting pages again does nothing. The log
    is written last: a run that broke off is repeated from the start, finds the bars that it had
    appended, and completes the rest. Later runs move the cursors by the new bars alone; only the
    first one looks through the bars that the store started from.
    """
    spark, stage = store.spark, new_run_dir(store.spark, "ingest")
    fresh = pages.join(store.logs.images().select(F.col("log_id").alias("fetch_id")).distinct(), "fetch_id", "left_anti")
    G.classify_elements(fresh).write.parquet(f"{stage}/elements")
    elements = spark.read.parquet(f"{stage}/elements")
    known = broadcast_if_small(known)
    G.first_writes(G.ingest_candidates(G.valid_bars(elements), known, as_of)).write.parquet(f"{stage}/first_writes")
    winners = spark.read.parquet(f"{stage}/first_writes")
    bounds = G.open_time_bounds(winners)
    keys = reduce(DataFrame.union, [G.keys_within(layer, bounds) for layer in store.layers()])
    new = G.append_new(winners, keys)
    if not new.isEmpty():
        store.append(new)

    near = G.keys_within(store.appended(), bounds, tuple(store.appended().columns))
    held = near.join(winners.select(*G.BAR_KEY, "fetch_id"), [*G.BAR_KEY, "fetch_id"], "left_semi")
    held.select(*G.STORE_COLUMNS, "fetch_id", "created_at", "updated_at").write.parquet(f"{stage}/appended")
    appended = spark.read.parquet(f"{stage}/appended")
    store.quarantine.upsert(G.quarantine(fresh, known, elements), as_of)
    control = store.cursors()
    if control is None:
        control = spark.createDataFrame([], CONTROL) if store.data_dir is None else collection_control(spark, store.data_dir)
        moved = advance_cursors(control, store.candles(G.BAR_KEY), appended, as_of)
    else:
        keys = control.select(*SERIES_KEY, F.col("last_collected_time").alias("open_time"))
        moved = advance_cursors(control, keys, appended, as_of).join(appended.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    store.control.upsert(moved, as_of)
    store.logs.upsert(fetch_log(elements, appended, collection_type), as_of)
    return appended


def kline_ingest_job(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Ingest every landed page into the store at ``store_dir``, by default a new one, and return
    the bars that the pages brought. The tables under ``data_dir`` are where the store starts from."""
    store = MarketStore(spark, store_dir or new_run_dir(spark, "store"), data_dir)
    return ingest_pages(store, kline_pages(spark, data_dir), known_symbols(catalog_docs(spark, data_dir)), as_of)


REPORT_COLUMNS = ["deliveries", "fetches", "bad_payloads", "bars", "bad_bars", "open_bars", "unknown_symbol_bars",
                  "candidate_bars", "distinct_keys", "appended"]


def ingest_report(spark: SparkSession, pages: DataFrame, store: DataFrame, docs: DataFrame,
                  as_of: int = DEFAULT_AS_OF, stage_dir: str | None = None) -> DataFrame:
    """One row of ingest totals: page rows delivered, distinct fetches, unreadable
    payloads, bar elements, malformed bars, bars still open, closed bars of unknown
    symbols, candidate bars (closed by arrival and ``as_of``, known symbol), distinct
    bar keys among them, and the keys the store lacks (the rows an ingest appends).

    The pages are classified once and staged; element totals are one pass of
    conditional counts over them (a fetch has exactly one row with position NULL or
    0), and the key totals come from the staged first writes and the pruned anti-join
    of the ingest itself, fed from the same staged elements.
    """
    stage = stage_dir or new_run_dir(spark, "ingest-report")
    G.classify_elements(pages).write.mode("errorifexists").parquet(f"{stage}/elements")
    elements = spark.read.parquet(f"{stage}/elements")
    known = broadcast_if_small(known_symbols(docs)).select("symbol", F.lit(True).alias("_known"))
    el = elements.join(known, "symbol", "left")
    is_bar = F.col("position").isNotNull()
    closed = F.col("bar_ok") & (F.col("close_time") <= F.col("arrival"))
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    totals = el.agg(
        F.count_if(F.col("position").isNull() | (F.col("position") == 0)).alias("fetches"),
        F.count_if(~F.col("page_ok")).alias("bad_payloads"),
        F.count_if(is_bar).alias("bars"),
        F.count_if(is_bar & ~F.col("bar_ok")).alias("bad_bars"),
        F.count_if(is_bar & F.col("bar_ok") & ~closed).alias("open_bars"),
        F.count_if(is_bar & closed & ~is_known).alias("unknown_symbol_bars"),
        F.count_if(is_bar & closed & is_known & (F.col("close_time") <= F.lit(as_of))).alias("candidate_bars"))
    delivered = pages.agg(F.count(F.lit(1)).alias("deliveries"))
    appended = appended_bars(spark, pages, store, docs, as_of, stage_dir=f"{stage}/first_writes",
                             parsed=G.valid_bars(elements))
    keys = spark.read.parquet(f"{stage}/first_writes").agg(F.count(F.lit(1)).alias("distinct_keys"))
    added = appended.agg(F.count(F.lit(1)).alias("appended"))
    return delivered.crossJoin(totals).crossJoin(keys).crossJoin(added).select(
        *[F.col(c).cast("long").alias(c) for c in REPORT_COLUMNS])


def ingest_report_job(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Totals of an ingest of every landed page into the store, in one row."""
    return ingest_report(spark, kline_pages(spark, data_dir), candle_keys(spark, data_dir),
                         catalog_docs(spark, data_dir), as_of)
