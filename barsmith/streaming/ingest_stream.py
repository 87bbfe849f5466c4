"""Continuous kline ingest and the indicator stream that rides on it.

Pages land as files in arrival order. Each micro-batch applies the batch ingest
rules against the store as earlier batches left it: fetches already logged are
repeats and are dropped, first write wins within the batch, keys already stored are
skipped, and there is no age limit. Per batch the ledger records the appended bars,
the quarantine, one log row per fetch and a new version of the cursor table.

The indicator stream adds one step per batch. It keeps the newest ``limit`` bars of every
series as its state, so that only the first batch reads bars from the store. The series that a
batch touched get their snapshot recomputed from that state, and the snapshot table (one row per
series) and the stored, rounded indicator table are upserted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith import SERIES_KEY
from barsmith.functions import intervals as IV
from barsmith.functions.joins import broadcast_if_small
from barsmith.operators import indicators as I
from barsmith.operators import ingest as G
from barsmith.operators import universe as U
from barsmith.operators import windows as W
from barsmith.plans import ingest_jobs as J
from barsmith.plans import refresh_jobs as R
from barsmith.schemas import KLINE_PAGES_SCHEMA
from barsmith.streaming.ledger import BatchAttempt, BatchLedger

SNAPSHOT_COLUMNS = ["symbol", "interval_type", "timestamp", "current_price", "rsi_14", "macd_line", "macd_signal",
                    "bb_upper", "bb_lower", "stoch_k", "stoch_d", "volume_ratio"]
CONTROL_COLUMNS = ["symbol", "interval_type", "last_collected_time", "status", "error_count", "last_error",
                   "created_at", "updated_at"]


def page_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed kline pages as a streaming DataFrame, oldest files first."""
    reader = spark.readStream.schema(KLINE_PAGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class IngestBatches:
    """The per-batch ingest step, with the store, catalogue and cursors it starts from.

    ``store`` is the candle store before the stream (only its keys are read) and
    ``control`` the cursor table before it. ``read_docs`` returns the catalogue documents
    as they are now; every batch asks it for new ones, so a pair that is listed while the
    stream runs is collected. Each document is parsed once, and what it says about the pairs
    is kept. Everything the stream adds lives in ``ledger``.
    """

    def __init__(self, spark: SparkSession, ledger: BatchLedger, store: DataFrame,
                 read_docs: Callable[[], DataFrame], control: DataFrame, as_of: int | None = None,
                 collection_type: str = "continuous"):
        self.spark = spark
        self.ledger = ledger
        self.store = store
        self.control = control.select(*CONTROL_COLUMNS)
        self.as_of = as_of
        self.collection_type = collection_type
        self.batch_stamp = 0  # newest arrival of the batch being processed, set by run()
        self.read_docs = read_docs
        self.listed = None  # what the catalogue says as of the batch being processed, set by run()

    def store_keys(self) -> DataFrame:
        keys = self.store.select(*G.BAR_KEY)
        added = self.ledger.read("candles_appended")
        return keys if added is None else keys.unionByName(added.select(*G.BAR_KEY))

    def listings(self, attempt: BatchAttempt) -> DataFrame:
        """What all catalogue documents so far say about the pairs."""
        docs, said, parsed = self.read_docs(), self.ledger.read("listings"), self.ledger.read("parsed_docs")
        if parsed is not None:
            docs = docs.join(F.broadcast(parsed), "doc_id", "left_anti")
        attempt.write("parsed_docs", docs.select("doc_id"))
        new = attempt.write("listings", U.listings(docs))
        return new if said is None else said.unionByName(new)

    def run(self, pages: DataFrame, attempt: BatchAttempt) -> DataFrame:
        """Write the batch's ingest outputs into ``attempt``; returns the appended rows."""
        self.listed = self.listings(attempt)
        known = broadcast_if_small(attempt.write("known_symbols", self.listed.select("symbol").distinct()))
        logged = self.ledger.read("collection_logs")
        if logged is not None:
            pages = pages.join(logged.select(F.col("log_id").alias("fetch_id")), "fetch_id", "left_anti")
        keys = self.store_keys()
        elements = attempt.write("elements", G.classify_elements(pages))
        candidates = G.valid_bars(elements).where(F.col("closed"))
        if self.as_of is not None:
            candidates = candidates.where(F.col("close_time") <= F.lit(self.as_of))
        candidates = candidates.join(known, "symbol", "left_semi")
        near = G.keys_within(keys, G.open_time_bounds(candidates))
        appended = attempt.write("candles_appended", G.append_new(G.first_writes(candidates), near))
        attempt.write("quarantine", G.quarantine(pages, known, elements))
        fetches = attempt.write("collection_logs", J.fetch_log(elements, appended, self.collection_type))
        stamp = fetches.agg(F.unix_millis(F.max("created_at"))).first()[0] or 0
        self.batch_stamp = stamp
        control, stored = self.ledger.latest("collection_control"), keys
        if control is None:
            control = self.control
        else:  # the cursors already stand at the newest stored bars
            stored = control.select(*SERIES_KEY, F.col("last_collected_time").alias("open_time"))
        attempt.write("collection_control", J.advance_cursors(control, stored, appended, stamp))
        return appended

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        self.ledger.process(batch_id, lambda attempt: self.run(pages, attempt))


def start_ingest_stream(spark: SparkSession, landing_dir: str, work_dir: str, store: DataFrame,
                        read_docs: Callable[[], DataFrame], control: DataFrame, checkpoint_dir: str, files_per_batch: int | None = None,
                        as_of: int | None = None, available_now: bool = True,
                        processing_time: str | None = None, intervals: tuple[str, ...] = ("5m",)) -> StreamingQuery:
    """Start the ingest stream; its outputs are read back with :func:`ingested`.

    Without ``available_now`` the stream polls on ``processing_time``, by default the
    cadence of the finest of ``intervals`` (five minutes for bars up to 5m).
    """
    step = IngestBatches(spark, BatchLedger(spark, work_dir), store, read_docs, control, as_of)
    return _start(page_stream(spark, landing_dir, files_per_batch), step, checkpoint_dir, available_now,
                  processing_time or IV.poll_cadence(intervals))


def ingested(spark: SparkSession, work_dir: str, table: str = "candles_appended") -> DataFrame | None:
    """Every committed row the ingest stream wrote to ``table`` so far."""
    return BatchLedger(spark, work_dir).read(table)


class IndicatorBatches(IngestBatches):
    """The ingest step followed by the snapshot refresh of the series it touched.

    In the first batch, every series of the universe gets its snapshot from the store as
    it stands, so untouched series are current too; so does a token that joins the
    universe later. A token that leaves it loses its snapshot.
    """

    def __init__(self, spark: SparkSession, ledger: BatchLedger, store: DataFrame,
                 read_docs: Callable[[], DataFrame], control: DataFrame, interval: str = "1h", limit: int = 1000,
                 as_of: int | None = None):
        super().__init__(spark, ledger, store, read_docs, control, as_of)
        self.interval = interval
        self.limit = limit
        self.bars_store = store

    def newest_bars(self, appended: DataFrame) -> DataFrame:
        """The newest ``limit`` bars of every series at the interval, the ``appended`` ones included."""
        columns = [*G.BAR_KEY, "high_price", "low_price", "close_price", "volume"]
        tails = self.ledger.latest("tails")
        bars = (self.bars_store if tails is None else tails).select(columns).unionByName(appended.select(columns))
        return W.tail_candles(bars.where(F.col("interval_type") == F.lit(self.interval)), self.limit, columns[3:]).select(columns)

    def run(self, pages: DataFrame, attempt: BatchAttempt) -> DataFrame:
        appended = super().run(pages, attempt)
        tokens = U.universe_spans(self.listed).where("until is null").select("symbol")
        universe = broadcast_if_small(attempt.write("universe", tokens))
        previous, before = self.ledger.latest("snapshots"), self.ledger.latest("universe")
        bars = attempt.write("tails", self.newest_bars(appended)).join(universe, "symbol", "left_semi")
        touched = bars.select(*SERIES_KEY).distinct()
        if previous is not None:
            received = appended.where(F.col("interval_type") == F.lit(self.interval)).select(*SERIES_KEY)
            joined = universe.join(before, "symbol", "left_anti")
            if not joined.isEmpty():
                received = received.unionByName(bars.join(joined, "symbol", "left_semi").select(*SERIES_KEY))
            touched = received.join(universe, "symbol", "left_semi").distinct()
            previous = previous.join(universe, "symbol", "left_semi")
        fresh = I.latest_snapshots(bars.join(touched, SERIES_KEY, "left_semi"), self.limit).where(F.col("ok"))
        fresh = fresh.select(*R.INDICATOR_KEY, "current_price", *I.INDICATOR_COLUMNS)
        kept = None if previous is None else previous.join(touched, SERIES_KEY, "left_anti")
        snaps = fresh if kept is None else kept.unionByName(fresh)
        written = attempt.write("snapshots", snaps)
        stored_before = self.ledger.latest("indicators")
        stamp = F.timestamp_millis(F.lit(self.batch_stamp))
        changed = written.join(touched, SERIES_KEY, "left_semi")
        attempt.write("indicators", R.upsert_indicators(stored_before, changed, created_at=stamp))
        return appended


def start_indicator_stream(spark: SparkSession, landing_dir: str, work_dir: str, store: DataFrame,
                           read_docs: Callable[[], DataFrame], control: DataFrame, checkpoint_dir: str,
                           files_per_batch: int | None = None, interval: str = "1h", limit: int = 1000,
                           as_of: int | None = None, available_now: bool = True,
                           processing_time: str = "15 minutes") -> StreamingQuery:
    """Start the indicator stream; read the current snapshots with :func:`current_snapshots`."""
    step = IndicatorBatches(spark, BatchLedger(spark, work_dir), store, read_docs, control, interval, limit, as_of)
    return _start(page_stream(spark, landing_dir, files_per_batch), step, checkpoint_dir, available_now,
                  processing_time)


def current_snapshots(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The latest indicator snapshot of every series, as the newest batch left it."""
    return BatchLedger(spark, work_dir).latest("snapshots")


def _start(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool,
           processing_time: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
