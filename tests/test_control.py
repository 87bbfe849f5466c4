"""The control tables that jobs write."""

from pyspark.sql import functions as F

from barsmith.operators.collection import resume_points
from barsmith.plans import collection_jobs, ingest_jobs
from barsmith.sources.stores import MarketStore
from barsmith.sources.tables import candles, collection_control


def _cursors(rows):
    return {(r.symbol, r.interval_type): r.last_collected_time for r in rows.collect()}


def test_replayed_control_keeps_its_cursors(spark, sf001, tmp_path):
    collection_jobs.control_replay_job(spark, sf001, f"{tmp_path}/control")
    written = spark.read.parquet(f"{tmp_path}/control")
    before = collection_control(spark, sf001)
    assert _cursors(written).items() >= _cursors(before).items()
    assert resume_points(written).where("next_start is null").isEmpty()


def test_ingest_moves_every_cursor_to_the_newest_stored_bar(spark, sf001, tmp_path):
    appended = ingest_jobs.kline_ingest_job(spark, sf001, f"{tmp_path}/ingest")
    keys = ["symbol", "interval_type", "open_time"]
    newest = (candles(spark, sf001, keys).union(appended.select(keys)).groupBy("symbol", "interval_type")
              .agg(F.max("open_time").alias("last_collected_time")))
    written = _cursors(MarketStore(spark, f"{tmp_path}/ingest").cursors())
    assert written == _cursors(collection_control(spark, sf001)) | _cursors(newest)
