"""Continuous collection whose pairs follow the catalogue.

Pages and catalogue documents are two streams of one query. A fetch counts if its pair was in the
universe when it arrived, so the result is a matter of times on the data, not of when Spark read
what. Usually a document is read before the pages that follow it. If one comes late, the bars
that arrived since its time are decided again: rows of the store get a new image, or one that
says that the bar is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith import SERIES_KEY
from barsmith.operators import ingest as G
from barsmith.operators import universe as U
from barsmith.plans import ingest_jobs as J
from barsmith.sources.stores import CONTROL
from barsmith.streaming.catalog_stream import document_stream
from barsmith.streaming.ingest_stream import _start, page_stream
from barsmith.streaming.ledger import BatchAttempt, BatchLedger

WRITE_ORDER = ["arrival", "fetch_id", "position"]
BAR_COLUMNS = [*G.STORE_COLUMNS, *WRITE_ORDER]


def newest_images(images: DataFrame) -> DataFrame:
    """The bars that the images of all batches leave."""
    values = [c for c in BAR_COLUMNS if c not in G.BAR_KEY]
    return (images.groupBy(*G.BAR_KEY).agg(F.max_by(F.struct("gone", *values), "batch").alias("last"))
            .where("not last.gone").select(*G.BAR_KEY, *[f"last.{c}" for c in values]))


def changed_images(held: DataFrame, winners: DataFrame, late: int | None) -> DataFrame:
    """New images of the ``held`` bars that ``winners`` replace or add to.

    Held bars that arrived before ``late`` (all without it) stand, unless a winner comes before
    them. The others are decided by the winners alone, and are gone if there is none.
    """
    values = [c for c in BAR_COLUMNS if c not in G.BAR_KEY]
    both = (held.select(*G.BAR_KEY, F.struct(*values).alias("old"))
            .join(winners.select(*G.BAR_KEY, F.struct(*values).alias("new")), G.BAR_KEY, "full"))
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in WRITE_ORDER]) for side in ("old", "new"))
    stands = F.col("old").isNotNull() & (F.lit(True) if late is None else F.col("old.arrival") < late)
    gone = F.col("new").isNull()
    changed = both.where(F.when(stands, ~gone & (new < old)).otherwise(new != old))
    return changed.select(*G.BAR_KEY, F.coalesce("new", "old").alias("bar"), gone.alias("gone")).select(
        *G.BAR_KEY, *[f"bar.{c}" for c in values], "gone")


class CollectionBatches:
    """The per-batch step. ``store`` has the bars stored before the stream, ``control`` their cursors.

    The ledger keeps ``listings`` of the catalogue, ``landed`` (every valid closed bar of every
    fetch), ``images`` of the appended bars, the ``quarantine``, ``collection_logs`` and
    ``collection_control``.
    """

    def __init__(self, spark: SparkSession, ledger: BatchLedger, store: DataFrame, control: DataFrame | None = None):
        self.spark, self.ledger, self.store = spark, ledger, store
        self.control = spark.createDataFrame([], CONTROL) if control is None else control

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.ledger.process(batch_id, lambda attempt: self.run(rows, attempt))

    def run(self, rows: DataFrame, attempt: BatchAttempt) -> None:
        said, landed, images, logs = map(self.ledger.read, ("listings", "landed", "images", "collection_logs"))
        new_said = attempt.write("listings", U.listings(rows.where("doc_id is not null").select("doc_id", "fetched_at", "body")))
        spans = attempt.write("spans", U.universe_spans(new_said if said is None else said.unionByName(new_said)))

        pages = rows.where("fetch_id is not null").drop("doc_id", "fetched_at", "body")
        if logs is not None:
            pages = pages.join(logs.select(F.col("log_id").alias("fetch_id")), "fetch_id", "left_anti")
        elements = attempt.write("elements", G.classify_elements(pages))
        new = attempt.write("landed", G.valid_bars(elements).where("closed").select(BAR_COLUMNS))

        undecided, late = new, None
        if landed is not None:
            late = new_said.agg(F.min(F.unix_millis("fetched_at"))).first()[0]
        if late is not None:
            undecided = new.unionByName(landed.where((F.col("arrival") >= late) & F.col("interval_type").isNotNull()))
        bounds = G.open_time_bounds(undecided)
        winners = G.first_writes(U.in_universe(undecided, spans))
        winners = winners.join(G.keys_within(self.store, bounds), G.BAR_KEY, "left_anti").select(BAR_COLUMNS)
        if images is None:
            changed = winners.withColumn("gone", F.lit(False))
        else:
            held = newest_images(G.keys_within(images, bounds, (*BAR_COLUMNS, "gone", "batch")))
            changed = changed_images(held, winners, late)
        written = attempt.write("images", changed.withColumn("batch", F.lit(attempt.sequence).cast("long")))

        appended = written.where("not gone")
        attempt.write("quarantine", G.quarantine(pages, None, elements))
        attempt.write("collection_logs", J.fetch_log(elements, appended, "continuous"))
        control = self.ledger.latest("collection_control")
        stored = self.store.select(*G.BAR_KEY)
        if control is None:
            control = self.control
        else:
            stored = control.select(*SERIES_KEY, F.col("last_collected_time").alias("open_time"))
        stamp = new.agg(F.max("arrival")).first()[0] or 0
        attempt.write("collection_control", J.advance_cursors(control, stored, appended, stamp))


def event_stream(spark: SparkSession, pages_dir: str, docs_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed pages and catalogue documents as one stream; each row has the columns of both."""
    return page_stream(spark, pages_dir, files_per_batch).unionByName(
        document_stream(spark, docs_dir, files_per_batch), allowMissingColumns=True)


def start_collection_stream(spark: SparkSession, pages_dir: str, docs_dir: str, work_dir: str, checkpoint_dir: str,
                            store: DataFrame, control: DataFrame | None = None, files_per_batch: int | None = None,
                            available_now: bool = True, processing_time: str = "5 minutes") -> StreamingQuery:
    """Start the collection; read what it stored with :func:`collected_bars`."""
    step = CollectionBatches(spark, BatchLedger(spark, work_dir), store, control)
    return _start(event_stream(spark, pages_dir, docs_dir, files_per_batch), step, checkpoint_dir, available_now, processing_time)


def collected_bars(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The bars that the stream has added to the store so far."""
    images = BatchLedger(spark, work_dir).read("images")
    return None if images is None else newest_images(images)


def fetches_outside(spark: SparkSession, work_dir: str) -> DataFrame:
    """Logged fetches that stored nothing because of their pair: it was ``not listed yet`` when they
    arrived, or ``not tradable`` then."""
    ledger = BatchLedger(spark, work_dir)
    fetches = ledger.read("collection_logs").select(F.col("log_id").alias("fetch_id"), *SERIES_KEY, F.unix_millis("created_at").alias("arrival"))
    said = ledger.read("listings")
    listed = said.groupBy("symbol").agg(F.min("fetched_at").alias("listed_at"))
    outside = U.in_universe(fetches, U.universe_spans(said), "left_anti").join(listed, "symbol", "left")
    early = F.col("listed_at").isNull() | (F.timestamp_millis("arrival") < F.col("listed_at"))
    return outside.select("fetch_id", *SERIES_KEY, "arrival", F.when(early, "not listed yet").otherwise("not tradable").alias("reason"))
