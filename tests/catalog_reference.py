"""Brute-force catalogue import: documents applied one by one, entries one by one,
exactly as the upsert rules read. Used only to check the Spark jobs."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

ZERO = "0.00000000"


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _numeric(s):
    try:
        d = Decimal(s)
    except (InvalidOperation, TypeError, ValueError):
        return None
    return d if d.is_finite() else None


def _usable(filters, ftype, field):
    for f in filters:
        if f.get("filterType") != ftype:
            continue
        v = f.get(field)
        if v is None or isinstance(v, bool):
            continue
        s = _text(v)
        if s == ZERO or _numeric(s) is None:
            continue
        return s
    return None


def _dec(s, precision, scale):
    if s is None:
        return None
    d = _numeric(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if len(d.as_tuple().digits) - (-d.as_tuple().exponent) > precision - scale and abs(d) >= Decimal(10) ** (precision - scale):
        return None
    return d


def _int_rule(s):
    if s is None:
        return None
    v = int(_numeric(s))
    return v if v != 0 else None


def flatten(e):
    filters = e.get("filters") or []
    mn = _dec(_usable(filters, "MIN_NOTIONAL", "minNotional"), 20, 8)
    if mn is None or mn == 0:
        mn = _dec(_usable(filters, "NOTIONAL", "minNotional"), 20, 8)
    first_mn = next((f for f in filters if f.get("filterType") == "MIN_NOTIONAL"), None)
    atm = first_mn.get("applyToMarket") if first_mn else None
    return {
        "symbol": e.get("symbol"), "status": e.get("status"), "base_asset": e.get("baseAsset"),
        "base_asset_precision": e.get("baseAssetPrecision"), "quote_asset": e.get("quoteAsset"),
        "quote_precision": e.get("quotePrecision"), "quote_asset_precision": e.get("quoteAssetPrecision"),
        "base_commission_precision": e.get("baseCommissionPrecision"),
        "quote_commission_precision": e.get("quoteCommissionPrecision"),
        "order_types": e.get("orderTypes") or [],
        "iceberg_allowed": bool(e.get("icebergAllowed", False)), "oco_allowed": bool(e.get("ocoAllowed", False)),
        "quote_order_qty_market_allowed": bool(e.get("quoteOrderQtyMarketAllowed", False)),
        "allow_trailing_stop": bool(e.get("allowTrailingStop", False)),
        "cancel_replace_allowed": bool(e.get("cancelReplaceAllowed", False)),
        "is_spot_trading_allowed": bool(e.get("isSpotTradingAllowed", False)),
        "is_margin_trading_allowed": bool(e.get("isMarginTradingAllowed", False)),
        "filters": [{k: _text(v) for k, v in f.items()} for f in filters],
        "permissions": e.get("permissions") or [],
        "default_self_trade_prevention_mode": e.get("defaultSelfTradePreventionMode"),
        "allowed_self_trade_prevention_modes": e.get("allowedSelfTradePreventionModes") or [],
        "min_price": _dec(_usable(filters, "PRICE_FILTER", "minPrice"), 20, 8),
        "max_price": _dec(_usable(filters, "PRICE_FILTER", "maxPrice"), 20, 8),
        "tick_size": _dec(_usable(filters, "PRICE_FILTER", "tickSize"), 20, 8),
        "multiplier_up": _dec(_usable(filters, "PERCENT_PRICE", "multiplierUp"), 10, 4),
        "multiplier_down": _dec(_usable(filters, "PERCENT_PRICE", "multiplierDown"), 10, 4),
        "min_qty": _dec(_usable(filters, "LOT_SIZE", "minQty"), 20, 8),
        "max_qty": _dec(_usable(filters, "LOT_SIZE", "maxQty"), 20, 8),
        "step_size": _dec(_usable(filters, "LOT_SIZE", "stepSize"), 20, 8),
        "min_notional": mn,
        "apply_to_market": atm is True or (isinstance(atm, str) and atm.lower() == "true"),
        "max_num_orders": _int_rule(_usable(filters, "MAX_NUM_ORDERS", "maxNumOrders")),
        "max_num_algo_orders": _int_rule(_usable(filters, "MAX_NUM_ALGO_ORDERS", "maxNumAlgoOrders")),
    }


def documents(data_dir):
    return duckdb.sql(
        f"SELECT doc_id, fetched_at, body FROM read_parquet('{data_dir}/catalog_docs.parquet') "
        "ORDER BY fetched_at, doc_id").fetchall()


def parse(body):
    try:
        j = json.loads(body)
    except (ValueError, TypeError):
        return None
    s = j.get("symbols") if isinstance(j, dict) else None
    return s if isinstance(s, list) and s else None


def eligible(c):
    return c["quote_asset"] == "USDT" and c["status"] == "TRADING" and c["is_spot_trading_allowed"]


TOKEN_VALUES = ["symbol", "base_asset", "status", "is_spot_trading_allowed", "is_margin_trading_allowed",
                "quote_asset", "min_price", "max_price", "tick_size", "min_qty", "max_qty", "step_size",
                "min_notional", "iceberg_allowed", "oco_allowed", "allow_trailing_stop", "cancel_replace_allowed",
                "order_types", "permissions", "filters"]


def replay(data_dir):
    """Returns (coins by symbol, events list)."""
    coins, events = {}, []
    for doc_id, fetched_at, body in documents(data_dir):
        entries = parse(body)
        if entries is None:
            continue
        listed = []
        before = {}
        for e in entries:
            if not isinstance(e, dict) or e.get("symbol") is None:
                continue
            row = flatten(e)
            sym = row["symbol"]
            if sym not in before:
                before[sym] = dict(coins[sym]) if sym in coins else None
                listed.append(sym)
            if sym in coins:
                old = coins[sym]
                row["base_asset"], row["quote_asset"], row["created_at"] = old["base_asset"], old["quote_asset"], old["created_at"]
            else:
                row["created_at"] = fetched_at
            row["updated_at"] = fetched_at
            coins[sym] = row
        for sym in listed:
            b, a = before[sym], coins[sym]
            was = b is not None and eligible(b)
            now = eligible(a)
            if not was and now:
                events.append((doc_id, fetched_at, sym, "insert"))
            elif was and now and any(b[c] != a[c] for c in TOKEN_VALUES):
                events.append((doc_id, fetched_at, sym, "update"))
            elif was and not now:
                events.append((doc_id, fetched_at, sym, "delete"))
    return coins, events


def tokens(coins):
    out = {}
    for sym, c in coins.items():
        if eligible(c):
            t = {k: c[k] for k in TOKEN_VALUES}
            t["imported_at"], t["updated_at"] = c["created_at"], c["updated_at"]
            out[sym] = t
    return out
