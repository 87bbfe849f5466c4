"""Kline fetch as a distributed source: a DataFrame of requests in, landed pages out.

The exchange serves at most ``MAX_BARS_PER_REQUEST`` bars per request, so the
requests are planned first as a DataFrame (one row per request, cut from bounds
with ``sequence``/``explode``), hash-partitioned by request id and answered by
``mapInPandas``: each task walks its share of requests with a page fetcher and
emits one row per fetch in the landed-page layout (``fetch_id, symbol,
interval_type, start_time, end_time, req_limit, arrival, payload``). The pages are
then parsed by the same code as landed pages, so a live fetch and a replay of
recorded pages give the same bars.

The number of fetch partitions bounds the number of requests in flight, which is
how the exchange's rate limit is respected; hot symbols do not concentrate,
because partitions are keyed by request, not by symbol. ``fetch_id`` is a hash of
the request, so a task retried after a lost executor emits the same ids again and
the first-write-wins append treats the repeat as the duplicate delivery it is.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions import intervals as IV

MAX_BARS_PER_REQUEST = 1000
"""The exchange's cap on bars per kline request."""

FETCHED_PAGE_SCHEMA = (
    "fetch_id bigint, symbol string, interval_type string, start_time bigint, end_time bigint, "
    "req_limit int, arrival bigint, payload string, fetch_seconds double"
)
"""A fetched page: the landed-page columns plus the seconds the fetch took."""

PageFetcher = Callable[[str, str, "int | None", "int | None", int], str]
"""``fetcher(symbol, interval, start_time, end_time, limit) -> response body``."""


class RestKlineFetcher:
    """Fetches one page of bars from an exchange's REST kline endpoint.

    ``endpoint`` is the full URL of the kline resource; the query carries ``symbol``,
    ``interval``, ``limit`` and, when given, ``startTime`` and ``endTime``. A failed
    request is retried ``attempts - 1`` times, waiting ``retry_wait``, then twice that,
    and so on. The response body is returned as text, error bodies included; only
    when every attempt fails is an exception raised, which the fetch stage records
    as an error page. Picklable, so it ships to the executors as is.
    """

    def __init__(self, endpoint: str, timeout: float = 30.0, attempts: int = 3, retry_wait: float = 1.0):
        self.endpoint = endpoint
        self.timeout = timeout
        self.attempts = attempts
        self.retry_wait = retry_wait

    def __call__(self, symbol: str, interval: str, start_time: int | None, end_time: int | None, limit: int) -> str:
        params = {"symbol": symbol, "interval": interval, "limit": min(int(limit), MAX_BARS_PER_REQUEST)}
        if start_time:
            params["startTime"] = int(start_time)
        if end_time:
            params["endTime"] = int(end_time)
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        body, failure = None, None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.retry_wait * attempt)
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.read().decode("utf-8")
            except urllib.error.HTTPError as exc:
                body, failure = exc.read().decode("utf-8", "replace"), exc
            except (urllib.error.URLError, TimeoutError, OSError) as exc:
                body, failure = None, exc
        if body is not None:
            return body
        raise failure


def error_body(message: str) -> str:
    """The page recorded for a request that raised: a JSON error object."""
    return json.dumps({"code": None, "msg": message})


def plan_requests(series: DataFrame, start: int | None = None, end: int | None = None,
                  limit: int = MAX_BARS_PER_REQUEST) -> DataFrame:
    """Requests for every ``(symbol, interval_type)`` row of ``series``.

    With both bounds the range ``[start, end]`` is cut into consecutive requests of at
    most ``min(limit, 1000)`` bars (``1M`` counted as 30 days), so the whole range is
    fetched. With only a start, or no bound, one request per series asks for up to
    ``limit`` bars from the start, or the newest ``limit`` bars.
    """
    cap = min(int(limit), MAX_BARS_PER_REQUEST)
    keyed = series.select(*SERIES_KEY).where(IV.is_known_code(F.col("interval_type")))
    if start is None or end is None:
        return keyed.select(*SERIES_KEY, F.lit(start).cast("long").alias("start_time"),
                            F.lit(end).cast("long").alias("end_time"), F.lit(cap).alias("req_limit"))
    step = IV.width_ms(F.col("interval_type")) * F.lit(cap)
    pieces = F.greatest(F.ceil(F.lit(end - start + 1) / step), F.lit(1)).cast("int")
    cut = keyed.select(*SERIES_KEY, step.alias("_step"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_i"))
    lo = F.lit(start) + F.col("_i").cast("long") * F.col("_step")
    return cut.select(*SERIES_KEY, lo.alias("start_time"),
                      F.least(lo + F.col("_step") - 1, F.lit(end)).alias("end_time"), F.lit(cap).alias("req_limit"))


def request_id(symbol, interval, start, end, limit):
    """A stable 64-bit id of a request: equal requests share it."""
    return F.xxhash64(symbol, interval, F.coalesce(start, F.lit(-1)), F.coalesce(end, F.lit(-1)), limit)


def fetch_pages(requests: DataFrame, fetcher: PageFetcher, parallelism: int | None = None,
                clock: Callable[[], int] | None = None) -> DataFrame:
    """Answer every request of ``requests`` (``symbol, interval_type, start_time,
    end_time, req_limit``) with one fetched page.

    ``parallelism`` is the number of fetch tasks, hence the most requests in flight;
    by default Spark's shuffle partition count. A request that raises becomes a page
    holding a JSON error object, so one failing series never stops the others.
    ``clock`` gives the arrival time in epoch milliseconds (the wall clock by default).
    """
    cap = F.least(F.coalesce(F.col("req_limit"), F.lit(MAX_BARS_PER_REQUEST)), F.lit(MAX_BARS_PER_REQUEST)).cast("int")
    keyed = requests.select("symbol", "interval_type", F.col("start_time").cast("long").alias("start_time"),
                            F.col("end_time").cast("long").alias("end_time"), cap.alias("req_limit"))
    keyed = keyed.withColumn("fetch_id", request_id(F.col("symbol"), F.col("interval_type"), F.col("start_time"),
                                                    F.col("end_time"), F.col("req_limit")))
    n = parallelism or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = keyed.repartition(n, "fetch_id")
    now = clock or (lambda: int(time.time() * 1000))
    columns = ["fetch_id", "symbol", "interval_type", "start_time", "end_time", "req_limit", "arrival", "payload",
               "fetch_seconds"]

    def answer(batches: Iterator) -> Iterator:
        for pdf in batches:
            payloads, arrivals, seconds = [], [], []
            for sym, code, lo, hi, lim in zip(pdf["symbol"], pdf["interval_type"], pdf["start_time"],
                                                 pdf["end_time"], pdf["req_limit"]):
                began = time.perf_counter()
                lo_v = None if lo is None or lo != lo else int(lo)
                hi_v = None if hi is None or hi != hi else int(hi)
                try:
                    body = fetcher(sym, code, lo_v, hi_v, int(lim))
                except Exception as exc:
                    body = error_body(f"{type(exc).__name__}: {exc}")
                payloads.append(body)
                arrivals.append(int(now()))
                seconds.append(time.perf_counter() - began)
            out = pdf.assign(payload=payloads, arrival=arrivals, fetch_seconds=seconds)
            yield out[columns]

    return keyed.mapInPandas(answer, FETCHED_PAGE_SCHEMA)


def land_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write fetched pages once and read them back, so later stages never fetch again
    (a recomputation after a lost executor re-reads the landed file instead)."""
    pages.write.mode("errorifexists").parquet(path)
    return pages.sparkSession.read.parquet(path)
