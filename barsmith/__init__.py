"""barsmith: market candle (OHLCV) analytics on Apache Spark.

The package turns exchange catalogue documents and raw kline pages into typed,
deduplicated tables, computes technical indicators for every series at once,
and derives signals, screens, rankings, correlations and data-quality reports.
Every operator is a DataFrame -> DataFrame function; jobs in ``barsmith.plans``
wire them to Parquet tables, and ``barsmith.streaming`` runs the incremental
variants with Structured Streaming.
"""

SERIES_KEY = ["symbol", "interval_type"]
"""A series is one symbol at one bar width; every per-bar window partitions on it."""

__all__ = ["SERIES_KEY"]
