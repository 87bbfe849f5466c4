"""Which pairs could be traded when: the collection universe at every instant of the catalogue's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.joins import broadcast_if_small
from barsmith.operators import catalog as C

LISTINGS = ("symbol string, fetched_at timestamp, doc_id long, entry_pos int, quote_asset string, status string, "
            "is_spot_trading_allowed boolean")


def listings(docs: DataFrame) -> DataFrame:
    """What each catalogue document says about each pair, as far as the universe depends on it.

    Documents are few and long, so they are dealt out to all tasks before they are parsed."""
    dealt = docs.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return C.flatten_entries(C.valid_documents(dealt)).select(
        "symbol", "fetched_at", "doc_id", "entry_pos", "quote_asset", "status", "is_spot_trading_allowed")


def universe_spans(listed: DataFrame) -> DataFrame:
    """``symbol, since, until``: when each pair was a tradable token, from ``since`` on until just before ``until``.

    A pair keeps what the newest document that lists it said, and the quote asset of its first
    listing. ``until`` is NULL while that holds. Spans of a pair don't overlap, but may touch.
    """
    order = F.struct("doc_id", "entry_pos")
    per_time = listed.groupBy("symbol", "fetched_at").agg(
        F.min_by("quote_asset", order).alias("quote_asset"),
        F.max_by(F.struct("status", "is_spot_trading_allowed"), order).alias("last"))
    in_time = Window.partitionBy("symbol").orderBy("fetched_at")
    dated = per_time.select("symbol", "fetched_at", F.lead("fetched_at").over(in_time).alias("until"),
                            F.first("quote_asset").over(in_time).alias("quote_asset"), "last.*")
    return dated.where(C.eligible()).select("symbol", F.col("fetched_at").alias("since"), "until")


def in_universe(rows: DataFrame, spans: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` (``symbol, arrival``) that arrived while their pair was in the universe; with
    ``left_anti`` the others."""
    at, span = F.timestamp_millis(rows["arrival"]), broadcast_if_small(spans.withColumnRenamed("symbol", "_pair"))
    return rows.join(span, (rows["symbol"] == F.col("_pair")) & (at >= F.col("since"))
                     & (F.col("until").isNull() | (at < F.col("until"))), how)
