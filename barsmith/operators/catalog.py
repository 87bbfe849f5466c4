"""Catalogue import: documents -> coins -> tradable tokens, in batch or incrementally.

Documents apply in (fetched_at, doc_id) order and entries within a document in list
order. Sequential upserts by symbol collapse into one grouped aggregate: a coin's
``base_asset``, ``quote_asset`` and ``created_at`` come from its first occurrence and
every other value from its last, so ``min_by``/``max_by`` over the occurrence order
give the same table as applying documents one by one, in a single shuffle on symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.schemas import CATALOG_DOC_DDL, CATALOG_ENTRY_DDL

ZERO_TEXT = "0.00000000"

# Trading-rule columns: (column, filter type, field, storage type).
RULE_COLUMNS = [
    ("min_price", "PRICE_FILTER", "minPrice", "decimal(20,8)"),
    ("max_price", "PRICE_FILTER", "maxPrice", "decimal(20,8)"),
    ("tick_size", "PRICE_FILTER", "tickSize", "decimal(20,8)"),
    ("multiplier_up", "PERCENT_PRICE", "multiplierUp", "decimal(10,4)"),
    ("multiplier_down", "PERCENT_PRICE", "multiplierDown", "decimal(10,4)"),
    ("min_qty", "LOT_SIZE", "minQty", "decimal(20,8)"),
    ("max_qty", "LOT_SIZE", "maxQty", "decimal(20,8)"),
    ("step_size", "LOT_SIZE", "stepSize", "decimal(20,8)"),
]

COIN_COLUMNS = [
    "symbol", "status", "base_asset", "base_asset_precision", "quote_asset", "quote_precision",
    "quote_asset_precision", "base_commission_precision", "quote_commission_precision", "order_types",
    "iceberg_allowed", "oco_allowed", "quote_order_qty_market_allowed", "allow_trailing_stop",
    "cancel_replace_allowed", "is_spot_trading_allowed", "is_margin_trading_allowed", "filters", "permissions",
    "default_self_trade_prevention_mode", "allowed_self_trade_prevention_modes", "min_price", "max_price",
    "tick_size", "multiplier_up", "multiplier_down", "min_qty", "max_qty", "step_size", "min_notional",
    "apply_to_market", "max_num_orders", "max_num_algo_orders", "created_at", "updated_at",
]

FIRST_WRITE_COLUMNS = ["base_asset", "quote_asset"]
"""Kept from a coin's first listing; an upsert never changes them."""

TOKEN_COLUMNS = [
    "symbol", "base_asset", "status", "is_spot_trading_allowed", "is_margin_trading_allowed", "quote_asset",
    "min_price", "max_price", "tick_size", "min_qty", "max_qty", "step_size", "min_notional",
    "iceberg_allowed", "oco_allowed", "allow_trailing_stop", "cancel_replace_allowed", "order_types",
    "permissions", "filters", "imported_at", "updated_at",
]

TOKEN_VALUE_COLUMNS = [c for c in TOKEN_COLUMNS if c not in ("imported_at", "updated_at")]
"""Token columns whose change makes a sync 'update'."""

QUOTE_USDT, STATUS_TRADING = "USDT", "TRADING"


def eligible(quote: Column | None = None, status: Column | None = None, spot: Column | None = None) -> Column:
    """A coin becomes a token when quoted in USDT, trading, and spot-enabled."""
    quote = F.col("quote_asset") if quote is None else quote
    status = F.col("status") if status is None else status
    spot = F.col("is_spot_trading_allowed") if spot is None else spot
    return (quote == F.lit(QUOTE_USDT)) & (status == F.lit(STATUS_TRADING)) & F.coalesce(spot, F.lit(False))


def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents that parse and list at least one entry, with ``entries`` (raw JSON each).

    Text after the document makes it invalid: wrapped in brackets it is no list of one."""
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{CATALOG_DOC_DDL}>>")
    parsed = docs.select("doc_id", "fetched_at", F.when(F.size(bodies) == 1, F.get(bodies, 0)["symbols"]).alias("entries"))
    return parsed.where(F.size("entries") > 0)


def _usable_value(filters: Column, filter_type: str, field: str) -> Column:
    """Text of ``field`` in the first ``filter_type`` filter where it is present, numeric
    and not the literal zero text; NULL when there is none."""
    of_type = F.filter(filters, lambda f: F.try_element_at(f, F.lit("filterType")) == F.lit(filter_type))
    values = F.transform(of_type, lambda f: F.try_element_at(f, F.lit(field)))
    usable = F.filter(values, lambda v: v.isNotNull() & (v != F.lit(ZERO_TEXT))
                      & v.try_cast("decimal(38,18)").isNotNull())
    return F.get(usable, 0)


def _first_filter_value(filters: Column, filter_type: str, field: str) -> Column:
    of_type = F.filter(filters, lambda f: F.try_element_at(f, F.lit("filterType")) == F.lit(filter_type))
    return F.try_element_at(F.get(of_type, 0), F.lit(field))


def _positive_int(text: Column) -> Column:
    value = text.try_cast("decimal(38,18)").try_cast("int")
    return F.when(value != 0, value)


def flatten_entries(valid_docs: DataFrame) -> DataFrame:
    """One row per listing entry: snake_case coin columns, defaults for missing flags and
    lists, and the trading-rule columns pulled out of ``filters``.

    Adds the occurrence order ``doc_id, fetched_at, entry_pos`` and leaves timestamps to
    the upsert.
    """
    entries = valid_docs.select("doc_id", "fetched_at", F.posexplode("entries").alias("entry_pos", "_raw"))
    e = entries.select("doc_id", "fetched_at", "entry_pos", F.from_json("_raw", CATALOG_ENTRY_DDL).alias("e"))
    e = e.where(F.col("e.symbol").isNotNull())
    empty = F.array().cast("array<string>")
    filters = F.coalesce(F.col("e.filters"), F.array().cast("array<map<string,string>>"))

    def flag(name: str) -> Column:
        return F.coalesce(F.col(f"e.{name}"), F.lit(False))

    notional = _usable_value(filters, "MIN_NOTIONAL", "minNotional").try_cast("decimal(20,8)")
    fallback = _usable_value(filters, "NOTIONAL", "minNotional").try_cast("decimal(20,8)")
    cols = [
        F.col("e.symbol").alias("symbol"), F.col("e.status").alias("status"),
        F.col("e.baseAsset").alias("base_asset"), F.col("e.baseAssetPrecision").alias("base_asset_precision"),
        F.col("e.quoteAsset").alias("quote_asset"), F.col("e.quotePrecision").alias("quote_precision"),
        F.col("e.quoteAssetPrecision").alias("quote_asset_precision"),
        F.col("e.baseCommissionPrecision").alias("base_commission_precision"),
        F.col("e.quoteCommissionPrecision").alias("quote_commission_precision"),
        F.coalesce(F.col("e.orderTypes"), empty).alias("order_types"),
        flag("icebergAllowed").alias("iceberg_allowed"), flag("ocoAllowed").alias("oco_allowed"),
        flag("quoteOrderQtyMarketAllowed").alias("quote_order_qty_market_allowed"),
        flag("allowTrailingStop").alias("allow_trailing_stop"),
        flag("cancelReplaceAllowed").alias("cancel_replace_allowed"),
        flag("isSpotTradingAllowed").alias("is_spot_trading_allowed"),
        flag("isMarginTradingAllowed").alias("is_margin_trading_allowed"),
        filters.alias("filters"), F.coalesce(F.col("e.permissions"), empty).alias("permissions"),
        F.col("e.defaultSelfTradePreventionMode").alias("default_self_trade_prevention_mode"),
        F.coalesce(F.col("e.allowedSelfTradePreventionModes"), empty).alias("allowed_self_trade_prevention_modes"),
    ]
    cols += [_usable_value(filters, ftype, field).try_cast(dtype).alias(name) for name, ftype, field, dtype in RULE_COLUMNS]
    cols += [
        F.when(notional.isNull() | (notional == 0), fallback).otherwise(notional).alias("min_notional"),
        F.coalesce(F.lower(_first_filter_value(filters, "MIN_NOTIONAL", "applyToMarket")) == F.lit("true"),
                   F.lit(False)).alias("apply_to_market"),
        _positive_int(_usable_value(filters, "MAX_NUM_ORDERS", "maxNumOrders")).alias("max_num_orders"),
        _positive_int(_usable_value(filters, "MAX_NUM_ALGO_ORDERS", "maxNumAlgoOrders")).alias("max_num_algo_orders"),
    ]
    return e.select("doc_id", "fetched_at", "entry_pos", *cols)


def _order() -> Column:
    return F.struct("fetched_at", "doc_id", "entry_pos")


def upsert_fold(entries: DataFrame) -> DataFrame:
    """Coins after applying ``entries`` in order to an empty table: one row per symbol."""
    later = [c for c in COIN_COLUMNS if c not in FIRST_WRITE_COLUMNS + ["symbol", "created_at", "updated_at"]]
    agg = entries.groupBy("symbol").agg(
        F.min_by(F.struct(*FIRST_WRITE_COLUMNS, F.col("fetched_at").alias("created_at")), _order()).alias("_first"),
        F.max_by(F.struct(*later, F.col("fetched_at").alias("updated_at")), _order()).alias("_last"))
    return agg.select("symbol", "_first.*", "_last.*").select(*COIN_COLUMNS)


def import_coins(docs: DataFrame) -> DataFrame:
    """The coins table after importing every document of ``docs`` into an empty table."""
    return upsert_fold(flatten_entries(valid_documents(docs)))


def merge_coins(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the coins of a later batch into ``previous``.

    A matched coin keeps its old base asset, quote asset and creation time and takes
    every other value of the batch, NULLs included; coins absent from the batch stay.
    """
    p, b = previous.alias("p"), batch.alias("b")
    joined = p.join(b, F.col("p.symbol") == F.col("b.symbol"), "full")
    cols = []
    for c in COIN_COLUMNS:
        if c == "symbol":
            cols.append(F.coalesce(F.col("p.symbol"), F.col("b.symbol")).alias(c))
        elif c in FIRST_WRITE_COLUMNS or c == "created_at":
            cols.append(F.when(F.col("p.symbol").isNotNull(), F.col(f"p.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("b.symbol").isNotNull(), F.col(f"b.{c}")).otherwise(F.col(f"p.{c}")).alias(c))
    return joined.select(*cols)


def token_image(coins: DataFrame) -> DataFrame:
    """Token rows of eligible coins; the token's import and update times are the coin's."""
    return coins.where(eligible()).select(
        *[c for c in TOKEN_COLUMNS if c not in ("imported_at", "updated_at")],
        F.col("created_at").alias("imported_at"), "updated_at").select(*TOKEN_COLUMNS)


def refresh_tokens(coins: DataFrame) -> DataFrame:
    """The full token list rebuilt from ``coins``. Touches nothing but the token list."""
    return token_image(coins)


def coin_history(docs: DataFrame) -> DataFrame:
    """Per (symbol, applied document) the coin image after that document.

    Within a document the last entry for the symbol wins; base and quote assets and
    the creation time are those of the symbol's first listing ever.
    """
    entries = flatten_entries(valid_documents(docs))
    later = [c for c in COIN_COLUMNS if c not in FIRST_WRITE_COLUMNS + ["symbol", "created_at", "updated_at"]]
    per_doc = entries.groupBy("symbol", "doc_id", "fetched_at").agg(
        F.min_by(F.struct(*FIRST_WRITE_COLUMNS), F.col("entry_pos")).alias("_firstv"),
        F.max_by(F.struct(*later), F.col("entry_pos")).alias("_lastv"))
    w = Window.partitionBy("symbol").orderBy("fetched_at", "doc_id")
    first_ever = F.first(F.struct("_firstv", F.col("fetched_at").alias("_created"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = per_doc.select("symbol", "doc_id", "fetched_at", "_lastv", first_ever.alias("_origin"))
    return staged.select(
        "symbol", "doc_id", "fetched_at", "_origin._firstv.*", "_lastv.*",
        F.col("_origin._created").alias("created_at"), F.col("fetched_at").alias("updated_at"))


def _comparable(c: str) -> Column:
    if c == "filters":
        return F.transform(F.col(c), lambda m: F.array_sort(F.map_entries(m)))
    return F.col(c)


def token_sync_events(docs: DataFrame) -> DataFrame:
    """Token inserts, updates and deletes caused by each document's coin changes."""
    hist = coin_history(docs)
    w = Window.partitionBy("symbol").orderBy("fetched_at", "doc_id")
    staged = hist.select(
        "symbol", "doc_id", "fetched_at", eligible().alias("_now"),
        F.lag(eligible()).over(w).alias("_before"),
        F.struct(*[_comparable(c).alias(c) for c in TOKEN_VALUE_COLUMNS]).alias("_values"))
    staged = staged.withColumn("_prev_values", F.lag("_values").over(w))
    was = F.coalesce(F.col("_before"), F.lit(False))
    action = (F.when(~was & F.col("_now"), F.lit("insert"))
               .when(was & F.col("_now") & ~F.col("_values").eqNullSafe(F.col("_prev_values")), F.lit("update"))
               .when(was & ~F.col("_now"), F.lit("delete")))
    return (staged.select("doc_id", "fetched_at", "symbol", action.alias("action"))
            .where(F.col("action").isNotNull()))


def apply_coin_changes(tokens: DataFrame, changed_coins: DataFrame) -> DataFrame:
    """Tokens after re-checking ``changed_coins`` (one after-image per symbol): an eligible
    coin is upserted whatever it was, a no-longer-eligible one removed, others untouched."""
    kept = tokens.join(changed_coins.select("symbol"), "symbol", "left_anti")
    return kept.unionByName(token_image(changed_coins))


def sync_tokens(docs: DataFrame, coins: DataFrame | None = None) -> DataFrame:
    """Tokens kept current document by document, on top of the ``coins`` that earlier documents left.

    Each document re-checks every coin it lists and replaces that coin's token row
    whole (or removes it), so the fold over documents keeps, per symbol, the image
    from the last document that listed it: one ``max_by`` instead of one join per
    document.
    """
    hist = coin_history(docs)
    last = hist.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in hist.columns if c != "symbol"]),
                                               F.struct("fetched_at", "doc_id")).alias("_s"))
    changed = last.select("symbol", "_s.*").select(*COIN_COLUMNS)
    if coins is None:
        return token_image(changed)
    listed_before = coins.join(changed.select("symbol"), "symbol", "left_semi").select(COIN_COLUMNS)
    return apply_coin_changes(token_image(coins), merge_coins(listed_before, changed))
