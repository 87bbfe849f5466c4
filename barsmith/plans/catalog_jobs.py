"""Catalogue jobs: import, token refresh and sync, and the catalogue reports.

The catalogue is small next to the candle store (one entry per listed pair per
snapshot), but every job here is still a distributed plan: documents are parsed
with ``from_json`` per entry and folded with grouped aggregates keyed by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import catalog as C
from barsmith.session import new_run_dir
from barsmith.sources.tables import catalog_docs


def imported_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coins table after importing every catalogue document (not written)."""
    return C.import_coins(catalog_docs(spark, data_dir))


def current_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token list rebuilt from the imported coins (not written)."""
    return C.refresh_tokens(imported_coins(spark, data_dir))


def catalog_import_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import every document in fetch order and upsert coins by symbol. Writes the coins table as a
    new snapshot (``coins``) and the counts of :func:`import_report` (``report``); returns the snapshot."""
    out = out_dir or new_run_dir(spark, "catalog")
    imported_coins(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/coins")
    import_report(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/coins")


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents seen, applied and skipped, and coins upserted, in one row."""
    docs = catalog_docs(spark, data_dir)
    valid = C.valid_documents(docs)
    entries = C.flatten_entries(valid)
    counts = docs.agg(F.count(F.lit(1)).alias("documents_seen"))
    applied = valid.agg(F.count(F.lit(1)).alias("documents_applied"))
    upserted = entries.agg(F.count(F.lit(1)).alias("entries_applied"),
                           F.count_distinct("symbol").alias("coins_upserted"))
    return counts.crossJoin(applied).crossJoin(upserted).select(
        "documents_seen", "documents_applied", (F.col("documents_seen") - F.col("documents_applied")).alias("documents_skipped"),
        "entries_applied", "coins_upserted")


def token_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the token list with the eligible coins and return it (its row count is
    the reported token count). Stored candles, cursors and indicators are untouched."""
    out = out_dir or new_run_dir(spark, "tokens")
    current_tokens(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def token_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens kept current from each document's coin changes; equals a full refresh."""
    return C.sync_tokens(catalog_docs(spark, data_dir))


def token_sync_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the token inserts, updates and deletes its coin changes cause."""
    return C.token_sync_events(catalog_docs(spark, data_dir))


def active_usdt_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading tokens with their main trading rules and flags, by symbol."""
    return active_usdt_tokens(current_tokens(spark, data_dir)).orderBy("symbol")


def active_usdt_tokens(tokens: DataFrame) -> DataFrame:
    """Trading tokens with their main trading rules and flags."""
    return (tokens.where(F.col("status") == C.STATUS_TRADING)
            .select("symbol", "base_asset", "min_price", "max_price", "tick_size", "min_qty", "max_qty",
                    "step_size", "min_notional", "iceberg_allowed", "oco_allowed", "allow_trailing_stop",
                    "is_margin_trading_allowed", "updated_at"))


def active_trading_tokens(tokens: DataFrame) -> DataFrame:
    """The collection universe: tokens that trade and allow spot trading."""
    return (tokens.where((F.col("status") == C.STATUS_TRADING) & F.col("is_spot_trading_allowed"))
            .select("symbol", "base_asset", "quote_asset", "status", "is_spot_trading_allowed",
                    "is_margin_trading_allowed", "min_price", "max_price", "tick_size", "min_qty", "max_qty",
                    "step_size", "min_notional"))


def active_trading_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection universe, by symbol."""
    return active_trading_tokens(current_tokens(spark, data_dir)).orderBy("symbol")


def tokens_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of trading tokens."""
    return tokens_stats(current_tokens(spark, data_dir))


def tokens_stats(tokens: DataFrame) -> DataFrame:
    """Totals, feature counts and minimum-notional statistics of the trading tokens."""
    trading = tokens.where(F.col("status") == C.STATUS_TRADING)
    return trading.agg(
        F.count(F.lit(1)).alias("total_tokens"),
        F.count_if(F.col("is_margin_trading_allowed")).alias("margin_enabled"),
        F.count_if(F.col("iceberg_allowed")).alias("iceberg_enabled"),
        F.count_if(F.col("oco_allowed")).alias("oco_enabled"),
        F.count_if(F.col("allow_trailing_stop")).alias("trailing_stop_enabled"),
        F.avg(F.col("min_notional").cast("double")).alias("avg_min_notional"),
        F.min("min_notional").alias("min_notional_value"),
        F.max("min_notional").alias("max_notional_value"))


def import_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All coins, eligible USDT coins and synced tokens; the last two match on a
    consistent import."""
    coins = imported_coins(spark, data_dir)
    tokens = C.refresh_tokens(coins)
    coin_counts = coins.agg(F.count(F.lit(1)).alias("total_coins"), F.count_if(C.eligible()).alias("usdt_active"))
    return coin_counts.crossJoin(tokens.agg(F.count(F.lit(1)).alias("tokens_synced")))


def table_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest update time and row count of the coins and the tokens tables."""
    coins = imported_coins(spark, data_dir)
    tokens = C.refresh_tokens(coins)
    def summary(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.max("updated_at").alias("last_update"), F.count(F.lit(1)).alias("total")).select(
            F.lit(name).alias("table_name"), "last_update", "total")
    return summary(coins, "coins").unionByName(summary(tokens, "tokens"))


def quote_asset_summary_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top quote assets by listed pairs, with trading and spot-enabled counts."""
    return (imported_coins(spark, data_dir).groupBy("quote_asset").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == C.STATUS_TRADING).alias("trading"),
        F.count_if(F.col("is_spot_trading_allowed")).alias("spot_allowed"))
        .orderBy(F.desc("total"), "quote_asset").limit(k))


def usdt_pairs_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first trading USDT coins by base asset; spot trading is not required."""
    return (imported_coins(spark, data_dir)
            .where((F.col("quote_asset") == C.QUOTE_USDT) & (F.col("status") == C.STATUS_TRADING))
            .orderBy("base_asset", "symbol").limit(k)
            .select("symbol", "base_asset", "is_spot_trading_allowed", "is_margin_trading_allowed"))


def health_counts(control: DataFrame, tokens: DataFrame, sample: int = 5) -> DataFrame:
    """Series in error, trading tokens and the first ``sample`` token symbols, in one row.

    The sample is a bounded top-k (``array_sort`` of at most ``sample`` symbols after a
    ``limit``), so it never gathers the whole token list.
    """
    errors = control.agg(F.count_if(F.col("status") == F.lit("error")).alias("error_series"))
    trading = tokens.where(F.col("status") == C.STATUS_TRADING)
    count = trading.agg(F.count(F.lit(1)).alias("trading_tokens"))
    first = (trading.select("symbol").orderBy("symbol").limit(sample)
             .agg(F.array_sort(F.collect_list("symbol")).alias("sample_symbols")))
    return errors.crossJoin(count).crossJoin(first)
