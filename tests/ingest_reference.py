"""Brute-force kline ingest: pages read one by one with ``json``, bars checked field
by field, first writes kept in a dict. Used only to check the Spark jobs."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from tests import catalog_reference as R

INT_FIELDS = {0: "open_time", 6: "close_time", 8: "number_of_trades"}
DEC_FIELDS = {1: "open_price", 2: "high_price", 3: "low_price", 4: "close_price", 5: "volume",
              7: "quote_asset_volume", 9: "taker_buy_base_asset_volume", 10: "taker_buy_quote_asset_volume"}
VALUE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume", "quote_asset_volume",
                 "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume"]
_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EIGHT = Decimal("0.00000001")


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v)


def _int(text, bits):
    t = text.strip()
    if not _INT.match(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _dec(text):
    t = text.strip()
    if not _DEC.match(t):
        return None
    try:
        d = Decimal(t).quantize(EIGHT, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 12 else None


def parse_bar(element):
    """Typed fields of a valid bar, else None."""
    if not isinstance(element, list) or len(element) < 11:
        return None
    bar = {}
    for pos in range(11):
        v = element[pos]
        if v is None:
            return None
        text = _text(v)
        if text.strip() == "":
            return None
        if pos in INT_FIELDS:
            value = _int(text, 32 if pos == 8 else 64)
            name = INT_FIELDS[pos]
        else:
            value = _dec(text)
            name = DEC_FIELDS[pos]
        if value is None or value < 0:
            return None
        bar[name] = value
    return bar


def fetches(data_dir):
    """Distinct fetches (a copy of a fetch counts once) with normalised symbols."""
    rows = pq.read_table(f"{data_dir}/kline_pages.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["fetch_id"], r)
    out = []
    for r in seen.values():
        r = dict(r)
        r["symbol"] = r["symbol"].strip().upper()
        out.append(r)
    return out


def elements(page):
    """The parsed payload when it is a JSON array, else None."""
    if page["payload"] is None:
        return None
    try:
        value = json.loads(page["payload"])
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def parsed(data_dir):
    out = []
    for page in fetches(data_dir):
        for pos, el in enumerate(elements(page) or []):
            bar = parse_bar(el)
            if bar is not None:
                out.append({"fetch_id": page["fetch_id"], "arrival": page["arrival"], "position": pos,
                            "symbol": page["symbol"], "interval_type": page["interval_type"], **bar,
                            "closed": bar["close_time"] <= page["arrival"]})
    return out


def known_symbols(data_dir):
    coins, _ = R.replay(data_dir)
    return set(coins)


def quarantine(data_dir):
    known = known_symbols(data_dir)
    out = []
    for page in fetches(data_dir):
        els = elements(page)
        base = (page["fetch_id"], page["arrival"], page["symbol"], page["interval_type"])
        if els is None:
            out.append(base + (None, "bad_payload"))
            continue
        for pos, el in enumerate(els):
            bar = parse_bar(el)
            if bar is None:
                out.append(base + (pos, "bad_bar"))
            elif bar["close_time"] <= page["arrival"] and page["symbol"] not in known:
                out.append(base + (pos, "unknown_symbol"))
    return out


def stored(data_dir):
    rows = pq.read_table(f"{data_dir}/candles.parquet").to_pylist()
    return {(r["symbol"], r["interval_type"], r["open_time"]): r for r in rows}


def ingest(data_dir, as_of):
    known = known_symbols(data_dir)
    store = stored(data_dir)
    firsts = {}
    for b in parsed(data_dir):
        if not b["closed"] or b["close_time"] > as_of or b["symbol"] not in known:
            continue
        key = (b["symbol"], b["interval_type"], b["open_time"])
        order = (b["arrival"], b["fetch_id"], b["position"])
        if key not in firsts or order < firsts[key][0]:
            firsts[key] = (order, b)
    return [b for key, (_, b) in firsts.items() if key not in store]


def revisions(data_dir):
    store = stored(data_dir)
    closed = [b for b in parsed(data_dir) if b["closed"]]
    first = {}
    for b in closed:
        key = (b["symbol"], b["interval_type"], b["open_time"])
        order = (b["arrival"], b["fetch_id"], b["position"])
        if key not in first or order < first[key][0]:
            first[key] = (order, b)
    out = []
    for b in closed:
        key = (b["symbol"], b["interval_type"], b["open_time"])
        if key in store:
            ref, ref_order = store[key], None
        else:
            ref_order, ref = first[key]
        if ref_order == (b["arrival"], b["fetch_id"], b["position"]):
            continue
        changed = [c for c in VALUE_COLUMNS if ref[c] != b[c]]
        if changed:
            out.append((b["symbol"], b["interval_type"], b["open_time"], b["fetch_id"], b["position"], b["arrival"],
                        changed, ref["close_price"], b["close_price"]))
    return out
