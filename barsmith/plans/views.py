"""Tables and reports as temporary views, so that analysts can query them with
``spark.sql``.

Every view is lazy: registering one plans nothing and reads nothing until a query
uses it, and each query is optimized as a whole (filters on a view reach the
Parquet scan under it).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from barsmith.operators import quality as Q
from barsmith.operators import windows as W
from barsmith.plans.catalog_jobs import active_trading_tokens, active_usdt_tokens, current_tokens, imported_coins
from barsmith.plans.catalog_jobs import tokens_stats
from barsmith.plans.market_jobs import basic_indicators_job
from barsmith.sources.tables import candles, catalog_docs, collection_control, collection_logs, kline_pages

STORED_TABLES = ["candles", "kline_pages", "catalog_docs", "collection_control", "collection_logs"]
DERIVED_TABLES = ["coins", "tokens"]
REPORT_VIEWS = ["active_usdt_tokens", "active_trading_tokens", "tokens_stats", "latest_candles",
                "collection_stats", "basic_indicators", "data_gaps"]


def register_views(spark: SparkSession, data_dir: str, as_of: int | None = None) -> list[str]:
    """Register the stored tables, the imported ``coins`` and ``tokens``, and the
    report views over them; returns the names registered."""
    stored = {"candles": candles(spark, data_dir), "kline_pages": kline_pages(spark, data_dir),
              "catalog_docs": catalog_docs(spark, data_dir),
              "collection_control": collection_control(spark, data_dir),
              "collection_logs": collection_logs(spark, data_dir)}
    tokens = current_tokens(spark, data_dir)
    bars = stored["candles"]
    control = stored["collection_control"]
    views = dict(stored)
    views.update({
        "coins": imported_coins(spark, data_dir),
        "tokens": tokens,
        "active_usdt_tokens": active_usdt_tokens(tokens),
        "active_trading_tokens": active_trading_tokens(tokens),
        "tokens_stats": tokens_stats(tokens),
        "latest_candles": W.latest_candles(bars),
        "collection_stats": Q.collection_stats(bars, control),
        "basic_indicators": basic_indicators_job(spark, data_dir, as_of),
        "data_gaps": Q.data_gaps(bars),
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
