"""Request planning and the parallel fetch stage of the kline source."""

import json

from pyspark.sql import functions as F

from barsmith.operators import ingest as G
from barsmith.sources import klines as K

HOUR = 3_600_000


def test_bounded_ranges_are_cut_into_contiguous_requests(spark):
    series = spark.createDataFrame([("AAAUSDT", "1h"), ("AAAUSDT", "1M"), ("BBBUSDT", "1h"), ("CCCUSDT", "2H")],
                                   "symbol string, interval_type string")
    start, end = 0, 2500 * HOUR - 1
    rows = K.plan_requests(series, start, end, limit=1000).orderBy("symbol", "interval_type", "start_time").collect()
    hourly = [(r.start_time, r.end_time) for r in rows if r.symbol == "AAAUSDT" and r.interval_type == "1h"]
    assert hourly == [(0, 1000 * HOUR - 1), (1000 * HOUR, 2000 * HOUR - 1), (2000 * HOUR, end)]
    assert all(r.req_limit == 1000 for r in rows)
    assert {r.symbol for r in rows if r.interval_type == "1M"} == {"AAAUSDT"}
    assert not [r for r in rows if r.symbol == "CCCUSDT"]
    open_ended = K.plan_requests(series, start=5, limit=5000).collect()
    assert {(r.start_time, r.end_time, r.req_limit) for r in open_ended} == {(5, None, 1000)}


class _OneBarFetcher:
    """Made-up answers for the test: one closed bar at the requested start, and a
    connection failure for one symbol."""

    def __call__(self, symbol, interval, start, end, limit):
        if symbol == "DOWNUSDT":
            raise ConnectionError("connection refused")
        t = start or 0
        return json.dumps([[t, "1.0", "2.0", "0.5", "1.5", "10", t + HOUR - 1, "15", 3, "4", "6", "0"]])


def test_fetch_answers_every_request_once(spark):
    requests = spark.createDataFrame(
        [("AAAUSDT", "1h", i * HOUR, None, 100) for i in range(40)] + [("DOWNUSDT", "1h", 0, None, 5000)],
        "symbol string, interval_type string, start_time bigint, end_time bigint, req_limit int")
    pages = K.fetch_pages(requests, _OneBarFetcher(), parallelism=3, clock=lambda: 10**13)
    assert pages.rdd.getNumPartitions() == 3
    rows = pages.collect()
    assert len(rows) == 41 and len({r.fetch_id for r in rows}) == 41
    down = [r for r in rows if r.symbol == "DOWNUSDT"][0]
    assert down.req_limit == 1000 and json.loads(down.payload)["msg"].startswith("ConnectionError")
    again = {r.fetch_id for r in K.fetch_pages(requests, _OneBarFetcher(), parallelism=5).collect()}
    assert again == {r.fetch_id for r in rows}
    bars = G.parse_klines(pages)
    assert bars.count() == 40 and bars.where(~F.col("closed")).count() == 0


def test_poll_cadence_follows_the_finest_bar():
    from barsmith.functions.intervals import poll_cadence
    assert poll_cadence(["1m"]) == "5 minutes"
    assert poll_cadence(["5m", "1d"]) == "5 minutes"
    assert poll_cadence(["15m", "30m"]) == "15 minutes"
    assert poll_cadence(["1h"]) == "60 minutes" and poll_cadence(["2h", "1M"]) == "60 minutes"
    assert poll_cadence(["4h", "1w", "1M"]) == "240 minutes"
    assert poll_cadence(["bogus"]) == "240 minutes"


def test_rest_fetcher_retries_then_fails_into_an_error_page(spark):
    import pytest
    # Nothing listens on this local port, so every attempt is refused at once.
    fetcher = K.RestKlineFetcher("http://127.0.0.1:9/api/v3/klines", timeout=2, attempts=2, retry_wait=0.01)
    with pytest.raises(OSError):
        fetcher("AAAUSDT", "1h", 0, None, 10)
    requests = spark.createDataFrame([("AAAUSDT", "1h", 0, None, 10)],
                                     "symbol string, interval_type string, start_time bigint, end_time bigint, "
                                     "req_limit int")
    page = K.fetch_pages(requests, fetcher, parallelism=1).collect()[0]
    assert "msg" in json.loads(page.payload) and G.parse_klines(spark.createDataFrame([page], K.FETCHED_PAGE_SCHEMA)).count() == 0
