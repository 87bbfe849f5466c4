"""Collection that follows the catalogue, under several splits into batches, against a plain loop."""

import datetime as dt
import json
import random

import pytest

from barsmith.schemas import CATALOG_DOCS_SCHEMA, KLINE_PAGES_SCHEMA
from barsmith.streaming import collection_stream as S

HOUR = 3_600_000
START = 1_772_323_200_000
STORED = "symbol string, interval_type string, open_time long"


def _made_up(seed=1):
    """Documents and pages made up for the test: pairs are listed, halted and resumed, and pages arrive late and twice."""
    rng, docs, pages = random.Random(seed), [], []
    for i, at in enumerate((0, 10, 20, 20, 30)):
        entries = [{"symbol": f"{s}USDT", "baseAsset": s, "quoteAsset": "USDT", "isSpotTradingAllowed": True,
                    "status": rng.choice(["TRADING", "TRADING", "BREAK"])} for s in "ABCD"[:2 + i // 2]]
        docs.append((i, at * HOUR, entries))
    for i in range(60):
        at = rng.randint(-3, 40)
        bars = [(h, i) for h in range(max(0, at - 4), at + 1)]
        pages.append((i, rng.choice([" ausdt", "BUSDT", "CUSDT", "DUSDT", "XUSDT"]), at, bars))
    return docs, pages + pages[5:9]


def _plain(docs, pages, stored):
    won = {}
    for fetch, symbol, at, bars in sorted(pages, key=lambda p: (p[2], p[0])):
        symbol, state = symbol.strip().upper(), None
        for _, time, entries in docs:
            if time <= at * HOUR:
                state = next((e["status"] for e in entries if e["symbol"] == symbol), state)
        for hour, price in bars:
            if state == "TRADING" and hour + 1 <= at and (symbol, hour) not in stored:
                won.setdefault((symbol, hour), (fetch, price))
    return won


@pytest.mark.parametrize("order", ["in time", "documents last", "shuffled"])
def test_every_split_gives_the_same_bars(spark, tmp_path, order):
    docs, pages = _made_up()
    stored = {("AUSDT", 3), ("BUSDT", 12)}
    page_row = lambda p: (p[0], p[1], "1h", None, None, 100, START + p[2] * HOUR, json.dumps(
        [[START + h * HOUR, "1", "2", "1", str(price), "5", START + (h + 1) * HOUR - 1, "5", 3, "1", "1", "0"] for h, price in p[3]]))
    at = lambda ms: dt.datetime.fromtimestamp((START + ms) / 1000, dt.timezone.utc)
    events = [(p[2] * HOUR, 1, page_row(p)) for p in pages] + [(d[1], 0, (d[0], at(d[1]), json.dumps({"symbols": d[2]}))) for d in docs]
    random.Random(3).shuffle(events)
    if order != "shuffled":
        events.sort(key=lambda e: (order == "documents last" and -e[1], e[0]))
    step = len(events) // 3 + 1
    store = spark.createDataFrame([(s, "1h", START + h * HOUR) for s, h in stored], STORED)
    empty_pages, empty_docs = spark.createDataFrame([], KLINE_PAGES_SCHEMA), spark.createDataFrame([], CATALOG_DOCS_SCHEMA)
    empty_pages.write.parquet(f"{tmp_path}/pages")
    empty_docs.write.parquet(f"{tmp_path}/docs")
    for part in (events[i:i + step] for i in range(0, len(events), step)):  # the stream stops and starts again after each part
        for kind, schema, folder in ((1, KLINE_PAGES_SCHEMA, "pages"), (0, CATALOG_DOCS_SCHEMA, "docs")):
            if rows := [e[2] for e in part if e[1] == kind]:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}")
        S.start_collection_stream(spark, f"{tmp_path}/pages", f"{tmp_path}/docs", f"{tmp_path}/work", f"{tmp_path}/checkpoint",
                                  store).awaitTermination()
    found = {(r.symbol, (r.open_time - START) // HOUR): (r.fetch_id, int(r.close_price)) for r in S.collected_bars(spark, f"{tmp_path}/work").collect()}
    assert found == _plain(docs, pages, stored) and found
    outside = {r.fetch_id: r.reason for r in S.fetches_outside(spark, f"{tmp_path}/work").collect()}
    assert {outside[p[0]] for p in pages if p[1] == "XUSDT"} == {"not listed yet"} and "not tradable" in outside.values()
    assert S.BatchLedger(spark, f"{tmp_path}/work").read("collection_logs").count() == 60


def test_only_bars_whose_first_write_changed_get_an_image(spark):
    """Bars are named by symbol; each has the arrival of its first write."""
    def bars(arrivals, interval="1h"):
        rows = [(symbol, interval, 0, arrival, arrival, 0) for symbol, arrival in arrivals.items()]
        df = spark.createDataFrame(rows, "symbol string, interval_type string, open_time long, arrival long, fetch_id long, position int")
        return df.selectExpr(*[c if c in df.columns else f"1 as {c}" for c in S.BAR_COLUMNS])

    held = bars({"same": 9, "stands": 3, "first": 3, "earlier": 5, "outside": 8, "next": 7})
    winners = bars({"same": 9, "first": 4, "earlier": 2, "next": 8, "new": 6}).unionByName(bars({"no interval": 6}, None))
    images = lambda late: {(r.symbol, r.arrival, r.gone) for r in S.changed_images(held, winners, late).collect()}
    added = {("earlier", 2, False), ("new", 6, False), ("no interval", 6, False)}
    assert images(None) == added
    assert images(6) == added | {("outside", 8, True), ("next", 8, False)}
