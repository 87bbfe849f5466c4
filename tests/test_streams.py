"""Streams that go on while the catalogue, the checkpoint and the years change. All rows are made up for the tests."""

import json

import pytest

from barsmith.schemas import CATALOG_DOCS_SCHEMA, KLINE_PAGES_SCHEMA
from barsmith.streaming import ingest_stream as S

HOUR = 3_600_000
IN_2027 = 1_798_761_600_000
STORE = ("symbol string, interval_type string, open_time long, high_price decimal(20,8), low_price decimal(20,8), "
         "close_price decimal(20,8), volume decimal(20,8)")
CONTROL = ("symbol string, interval_type string, last_collected_time long, status string, error_count int, "
           "last_error string, created_at timestamp, updated_at timestamp")


class Landing:
    """A folder in which pages and catalogue documents land, and the stream that reads them."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def list_symbols(self, number, *symbols):
        entries = [{"symbol": s, "status": "TRADING", "baseAsset": s[:-4], "quoteAsset": "USDT",
                    "isSpotTradingAllowed": True} for s in symbols]
        row = self.spark.sql(f"select {number}L doc_id, timestamp_seconds({number}) fetched_at").first()
        doc = self.spark.createDataFrame([(row.doc_id, row.fetched_at, json.dumps({"symbols": entries}))],
                                         CATALOG_DOCS_SCHEMA)
        doc.write.mode("append").parquet(f"{self.root}/docs")

    def page(self, fetch_id, symbol, hour):
        start = IN_2027 + hour * HOUR
        bar = [start, "1", "2", "1", "2", "5", start + HOUR - 1, "5", 3, "1", "1", "0"]
        page = self.spark.createDataFrame(
            [(fetch_id, symbol, "1h", None, None, 100, start + 2 * HOUR, json.dumps([bar]))], KLINE_PAGES_SCHEMA)
        page.coalesce(1).write.mode("append").parquet(f"{self.root}/pages")

    def run(self, checkpoint="checkpoint"):
        """Appended keys as (symbol, hour) after the stream has read all that landed."""
        S.start_ingest_stream(
            self.spark, f"{self.root}/pages", f"{self.root}/work", self.spark.createDataFrame([], STORE),
            lambda: self.spark.read.parquet(f"{self.root}/docs"), self.spark.createDataFrame([], CONTROL),
            f"{self.root}/{checkpoint}").awaitTermination()
        rows = S.ingested(self.spark, f"{self.root}/work").collect()
        return sorted((r.symbol, (r.open_time - IN_2027) // HOUR) for r in rows)


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path))


def test_pair_listed_while_the_stream_runs_is_collected(landing, spark):
    landing.list_symbols(1, "OLDUSDT")
    step = S.IngestBatches(spark, S.BatchLedger(spark, f"{landing.root}/work"), spark.createDataFrame([], STORE),
                           lambda: spark.read.parquet(f"{landing.root}/docs"), spark.createDataFrame([], CONTROL))
    for batch, symbol in enumerate(["OLDUSDT", "NEWUSDT"]):
        landing.page(batch, symbol, batch)
        step(spark.read.parquet(f"{landing.root}/pages"), batch)
        landing.list_symbols(2, "OLDUSDT", "NEWUSDT")
    assert sorted(r.symbol for r in S.ingested(spark, f"{landing.root}/work").collect()) == ["NEWUSDT", "OLDUSDT"]


def test_new_checkpoint_continues_an_old_work_folder(landing):
    landing.list_symbols(1, "OLDUSDT")
    landing.page(1, "OLDUSDT", 0)
    assert landing.run() == [("OLDUSDT", 0)]
    landing.page(2, "OLDUSDT", 1)
    assert landing.run("another-checkpoint") == [("OLDUSDT", 0), ("OLDUSDT", 1)]


def test_replayed_and_half_written_batches_count_once(landing, spark):
    landing.list_symbols(1, "OLDUSDT")
    landing.page(1, "OLDUSDT", 0)
    pages = spark.read.parquet(f"{landing.root}/pages")
    ledger = S.BatchLedger(spark, f"{landing.root}/work")
    step = S.IngestBatches(spark, ledger, spark.createDataFrame([], STORE),
                           lambda: spark.read.parquet(f"{landing.root}/docs"), spark.createDataFrame([], CONTROL))

    def crash(attempt):
        step.run(pages, attempt)
        raise RuntimeError("lost before the commit")

    with pytest.raises(RuntimeError):
        ledger.process(0, crash)
    step(pages, 0)
    step(pages, 0)
    assert ledger.read("candles_appended").count() == 1
    assert ledger.read("collection_logs").count() == 1


def test_each_catalogue_document_is_parsed_once(landing, spark):
    landing.list_symbols(1, "OLDUSDT")
    landing.page(1, "OLDUSDT", 0)
    landing.run()
    landing.list_symbols(2, "OLDUSDT", "NEWUSDT")
    landing.page(2, "NEWUSDT", 1)
    assert landing.run() == [("NEWUSDT", 1), ("OLDUSDT", 0)]
    said = S.ingested(spark, f"{landing.root}/work", "listings").collect()
    assert sorted((r.doc_id, r.symbol) for r in said) == [(1, "OLDUSDT"), (2, "NEWUSDT"), (2, "OLDUSDT")]
