"""Kline parse, quarantine, ingest and revisions against a brute-force reader."""

import json

import pytest
from pyspark.sql import functions as F

from barsmith.operators import ingest as G
from barsmith.plans import ingest_jobs as J
from barsmith.schemas import KLINE_PAGES_SCHEMA
from tests import ingest_reference as R
from tests.compare import assert_same, rows_of, spark_rows

FOLDERS = ["sf01", "odd", "sf001"]
AS_OF = J.DEFAULT_AS_OF


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_equals_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    cols = G.PARSED_COLUMNS
    assert_same(spark_rows(J.kline_parse_job(spark, data), cols), rows_of(R.parsed(data), cols), key_len=3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_equals_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    cols = ["fetch_id", "arrival", "symbol", "interval_type", "position", "reason"]
    actual = spark_rows(J.kline_quarantine_job(spark, data), cols)
    assert sorted(actual, key=str) == sorted(R.quarantine(data), key=str)
    details = J.kline_quarantine_job(spark, data).where(F.col("detail").isNull()).count()
    assert details == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_equals_first_write_wins(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    cols = G.STORE_COLUMNS + ["fetch_id"]
    out = J.kline_ingest_job(spark, data, store_dir=str(tmp_path / "run"))
    assert_same(spark_rows(out, cols), rows_of(R.ingest(data, AS_OF), cols), key_len=3)
    assert out.where(F.col("created_at") != F.col("updated_at")).count() == 0


def test_ingest_replay_appends_nothing(spark, sf01, tmp_path):
    from barsmith.sources.tables import candles, catalog_docs, kline_pages
    first = J.kline_ingest_job(spark, sf01, store_dir=str(tmp_path / "run"))
    store = candles(spark, sf01, G.BAR_KEY).unionByName(first.select(*G.BAR_KEY))
    again = J.appended_bars(spark, kline_pages(spark, sf01), store, catalog_docs(spark, sf01))
    assert again.count() == 0


def test_ingest_in_arrival_batches_equals_one_pass(spark, sf01, tmp_path):
    from barsmith.sources.tables import candles, catalog_docs, kline_pages
    pages, docs = kline_pages(spark, sf01), catalog_docs(spark, sf01)
    whole = J.appended_bars(spark, pages, candles(spark, sf01, G.BAR_KEY), docs)
    cuts = pages.select(F.percentile_approx("arrival", [0.25, 0.5, 0.75]).alias("q")).first().q
    store = candles(spark, sf01, G.BAR_KEY)
    parts = []
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("arrival") > lo)
        if hi is not None:
            cond = cond & (F.col("arrival") <= hi)
        batch = J.appended_bars(spark, pages.where(cond), store, docs)
        rows = batch.collect()
        parts.extend(rows)
        if rows:
            store = store.unionByName(spark.createDataFrame(rows, batch.schema).select(*G.BAR_KEY))
    cols = G.STORE_COLUMNS + ["fetch_id"]
    assert_same(rows_of([r.asDict() for r in parts], cols), spark_rows(whole, cols), key_len=3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_revisions_equal_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    cols = ["symbol", "interval_type", "open_time", "fetch_id", "position", "arrival", "changed_fields",
            "first_close", "later_close"]
    assert_same(spark_rows(J.revised_bars_job(spark, data), cols), rows_of(
        [dict(zip(cols, r)) for r in R.revisions(data)], cols), key_len=5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_report_equals_brute_force(spark, request, folder):
    import pyarrow.parquet as pq
    data = request.getfixturevalue(folder)
    got = J.ingest_report_job(spark, data).collect()[0].asDict()
    known = R.known_symbols(data)
    pages = R.fetches(data)
    bars = bad = open_ = unknown = candidates = 0
    for page in pages:
        els = R.elements(page)
        for el in els or []:
            bars += 1
            bar = R.parse_bar(el)
            if bar is None:
                bad += 1
            elif bar["close_time"] > page["arrival"]:
                open_ += 1
            elif page["symbol"] not in known:
                unknown += 1
            elif bar["close_time"] <= AS_OF:
                candidates += 1
    keys = {(b["symbol"], b["interval_type"], b["open_time"]) for b in R.parsed(data)
            if b["closed"] and b["close_time"] <= AS_OF and b["symbol"] in known}
    want = {"deliveries": pq.read_table(f"{data}/kline_pages.parquet").num_rows, "fetches": len(pages),
            "bad_payloads": sum(1 for p in pages if R.elements(p) is None), "bars": bars, "bad_bars": bad,
            "open_bars": open_, "unknown_symbol_bars": unknown, "candidate_bars": candidates,
            "distinct_keys": len(keys), "appended": len(R.ingest(data, AS_OF))}
    assert got == want


def test_partitioned_store_gives_the_same_ingest_and_prunes(spark, sf01, tmp_path):
    from barsmith.sources.tables import (STORE_PARTITIONS, candle_keys, candles, catalog_docs, kline_pages,
                                         write_candles)
    data = str(tmp_path / "partitioned")
    write_candles(candles(spark, sf01), f"{data}/candles.parquet")
    for name in ("kline_pages", "catalog_docs", "collection_control"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    assert set(STORE_PARTITIONS) <= set(spark.read.parquet(f"{data}/candles.parquet").columns)
    assert set(candles(spark, data).columns) == set(candles(spark, sf01).columns)
    cols = G.STORE_COLUMNS + ["fetch_id"]
    flat = J.kline_ingest_job(spark, sf01, store_dir=str(tmp_path / "flat"))
    parted = J.kline_ingest_job(spark, data, store_dir=str(tmp_path / "parted"))
    assert_same(spark_rows(parted, cols), spark_rows(flat, cols), key_len=3)
    keys = G.keys_within(candle_keys(spark, data), G.open_time_bounds(parted))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = keys._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: []" not in plan and "period_start" in plan


def test_text_after_the_payload_rejects_the_page(spark):
    """A made-up page: its one bar is valid, but text follows the array."""
    bar = '[[0,"1","2","1","1","1",3599999,"1",1,"1","1","0"]]'
    rows = [(1, "AUSDT", "1h", None, None, 100, 9_000_000, bar), (2, "AUSDT", "1h", None, None, 100, 9_000_000, bar + "garbage")]
    pages = spark.createDataFrame(rows, "fetch_id long, symbol string, interval_type string, start_time long, end_time long, "
                                        "req_limit int, arrival long, payload string")
    assert [r.fetch_id for r in G.parse_klines(pages).collect()] == [1]
    log = J.fetch_log(G.classify_elements(pages), G.parse_klines(pages)).collect()
    assert {r.log_id: (r.status, r.records_collected) for r in log} == {1: ("success", 1), 2: ("error", 0)}


def test_text_of_a_bar_is_no_bar(spark):
    """Made-up pages whose elements are strings that only look like bars."""
    bar = '[0,"1","2","1","1","1",3599999,"1",1,"1","1","0"]'
    text = '"' + bar.replace('"', '\\"') + '"'
    rows = [(1, f"[{bar},{text}]"), (2, f'["  {text[1:]}]'), (3, f'"[{text[1:-1]}]"')]
    pages = spark.createDataFrame([(i, "AUSDT", "1h", None, None, 100, 9_000_000, p) for i, p in rows],
                                  "fetch_id long, symbol string, interval_type string, start_time long, end_time long, "
                                  "req_limit int, arrival long, payload string")
    found = G.classify_elements(pages).orderBy("fetch_id", "position").collect()
    assert [(r.fetch_id, r.page_ok, r.bar_ok) for r in found] == [(1, True, True), (1, True, False), (2, True, False), (3, False, None)]


def _page(fetch_id, symbol, interval, arrival, *closes):
    """A page of hourly bars made up for the test."""
    bars = [[h * 3_600_000, "1", "9", "1", close, "5", (h + 1) * 3_600_000 - 1, "5", 3, "1", "1", "0"] for h, close in enumerate(closes)]
    return fetch_id, symbol, interval, None, None, 100, arrival, json.dumps(bars)


def test_rejects_are_found_in_one_scan(spark, tmp_path):
    late = 10 * 3_600_000
    pages = spark.createDataFrame([
        _page(1, "AUSDT", "1h", late, "2", "-3"), _page(2, "XUSDT", "1h", late, "2"), _page(3, None, "1h", late, "2"), _page(4, "XUSDT", "1h", 5, "2"),
        (5, "AUSDT", "1h", None, None, 100, late, None), _page(6, "AUSDT", "1h", late)], KLINE_PAGES_SCHEMA)
    G.classify_elements(pages).write.parquet(f"{tmp_path}/elements")
    elements = spark.read.parquet(f"{tmp_path}/elements")
    known = spark.createDataFrame([("AUSDT",), ("AUSDT",), (None,)], "symbol string")
    rejects = G.quarantine(pages, known, elements)
    found = lambda df: sorted((r.fetch_id, r.position, r.reason) for r in df.collect())
    bad = [(1, 1, "bad_bar"), (3, 0, "unknown_symbol"), (5, None, "bad_payload")]
    assert found(rejects) == sorted([*bad, (2, 0, "unknown_symbol")])
    assert found(G.quarantine(pages, None, elements)) == bad
    assert rejects._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
