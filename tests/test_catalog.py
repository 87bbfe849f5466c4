"""Catalogue jobs against a sequential brute-force import."""

import pytest
from pyspark.sql import functions as F

from barsmith.operators import catalog as C
from barsmith.plans import catalog_jobs as J
from barsmith.sources.tables import catalog_docs
from tests import catalog_reference as R
from tests.compare import _close, _norm, rows_of, spark_rows

FOLDERS = ["sf01", "odd", "sf001"]


def _as_rows(dicts, columns):
    return rows_of(list(dicts), columns)


def _same(actual, expected):
    a = sorted(actual, key=lambda r: str(r[0]))
    e = sorted(expected, key=lambda r: str(r[0]))
    assert len(a) == len(e), (len(a), len(e))
    bad = [(x, y) for x, y in zip(a, e) if not _close(list(x), list(y))]
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_equals_sequential_upsert(spark, request, folder):
    data = request.getfixturevalue(folder)
    coins, _ = R.replay(data)
    _same(spark_rows(J.catalog_import_job(spark, data), C.COIN_COLUMNS), _as_rows(coins.values(), C.COIN_COLUMNS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_refresh_and_sync_equal_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    coins, _ = R.replay(data)
    expected = _as_rows(R.tokens(coins).values(), C.TOKEN_COLUMNS)
    _same(spark_rows(J.token_refresh_job(spark, data), C.TOKEN_COLUMNS), expected)
    _same(spark_rows(J.token_sync_job(spark, data), C.TOKEN_COLUMNS), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_events_equal_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    _, events = R.replay(data)
    cols = ["doc_id", "fetched_at", "symbol", "action"]
    actual = spark_rows(J.token_sync_events_job(spark, data), cols)
    expected = [tuple(_norm(v) for v in e) for e in events]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {r[3] for r in actual} >= {"insert"}


def test_reports(spark, sf01):
    coins, _ = R.replay(sf01)
    toks = R.tokens(coins)
    stats = J.import_stats_job(spark, sf01).first()
    assert (stats.total_coins, stats.usdt_active, stats.tokens_synced) == (len(coins), len(toks), len(toks))
    trading = [t for t in toks.values() if t["status"] == "TRADING"]
    ts = J.tokens_stats_job(spark, sf01).first()
    assert ts.total_tokens == len(trading)
    assert ts.margin_enabled == sum(t["is_margin_trading_allowed"] for t in trading)
    notional = [t["min_notional"] for t in trading if t["min_notional"] is not None]
    assert ts.min_notional_value == min(notional) and ts.max_notional_value == max(notional)
    fresh = {r.table_name: r for r in J.table_freshness_job(spark, sf01).collect()}
    assert fresh["coins"].total == len(coins) and fresh["tokens"].total == len(toks)
    quotes = J.quote_asset_summary_job(spark, sf01).collect()
    totals = {}
    for c in coins.values():
        totals[c["quote_asset"]] = totals.get(c["quote_asset"], 0) + 1
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.quote_asset, r.total) for r in quotes] == top
    pairs = J.usdt_pairs_job(spark, sf01).collect()
    want = sorted((c for c in coins.values() if c["quote_asset"] == "USDT" and c["status"] == "TRADING"),
                  key=lambda c: (c["base_asset"].encode(), c["symbol"]))[:10]
    assert [r.symbol for r in pairs] == [c["symbol"] for c in want]
    active = {r.symbol for r in J.active_trading_tokens_job(spark, sf01).collect()}
    assert active == {s for s, t in toks.items() if t["status"] == "TRADING" and t["is_spot_trading_allowed"]}


def test_trailing_text_and_huge_values_spare_the_rest(spark):
    """Made-up documents: one with text after its JSON, one with a minimum no column can hold."""
    entry = '{"symbols": [{"symbol": "%s", "filters": [{"filterType": "MIN_NOTIONAL", "minNotional": "%s"}]}]}'
    bodies = [entry % ("AAA", "1" + "0" * 15), entry % ("BBB", "5") + " trailing", entry % ("CCC", "5")]
    docs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id long, body string").withColumn(
        "fetched_at", F.current_timestamp())
    assert sorted(r.symbol for r in C.import_coins(docs).collect()) == ["AAA", "CCC"]


def test_syncing_in_parts_equals_syncing_at_once(spark, sf01, tmp_path):
    docs = catalog_docs(spark, sf01)
    rows = lambda df: sorted(map(str, df.select(C.TOKEN_COLUMNS).collect()))
    cut = docs.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5).alias("q")).first().q
    early = F.unix_micros("fetched_at") <= cut
    C.import_coins(docs.where(early)).write.parquet(f"{tmp_path}/coins")
    again = C.sync_tokens(docs.where(~early), spark.read.parquet(f"{tmp_path}/coins"))
    assert rows(again) == rows(C.refresh_tokens(C.import_coins(docs)))


def test_import_writes_its_report(spark, sf01, tmp_path):
    coins = J.catalog_import_job(spark, sf01, f"{tmp_path}/run")
    report = spark.read.parquet(f"{tmp_path}/run/report").first()
    assert report.coins_upserted == coins.count() > 0 and report.documents_skipped >= 1
    assert report.documents_applied + report.documents_skipped == report.documents_seen == catalog_docs(spark, sf01).count()
