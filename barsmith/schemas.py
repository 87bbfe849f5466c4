"""Explicit schemas of the payloads the jobs parse; nothing is inferred."""

from __future__ import annotations

CATALOG_ENTRY_DDL = (
    "symbol string, status string, baseAsset string, baseAssetPrecision int, quoteAsset string, "
    "quotePrecision int, quoteAssetPrecision int, baseCommissionPrecision int, quoteCommissionPrecision int, "
    "orderTypes array<string>, icebergAllowed boolean, ocoAllowed boolean, quoteOrderQtyMarketAllowed boolean, "
    "allowTrailingStop boolean, cancelReplaceAllowed boolean, isSpotTradingAllowed boolean, "
    "isMarginTradingAllowed boolean, filters array<map<string,string>>, permissions array<string>, "
    "defaultSelfTradePreventionMode string, allowedSelfTradePreventionModes array<string>"
)
"""One listing entry of a catalogue document. Filters keep every value as text."""

CATALOG_DOC_DDL = "symbols array<string>"
"""A catalogue document, with each entry kept as raw JSON so a bad entry stays isolated."""

KLINE_PAGE_DDL = "array<string>"
"""A kline page: a JSON array whose elements (bars) are kept as raw JSON text."""

KLINE_BAR_DDL = "array<string>"
"""A bar: a positional JSON array; numbers and strings both arrive as text."""

KLINE_PAGES_SCHEMA = (
    "fetch_id bigint, symbol string, interval_type string, start_time bigint, end_time bigint, "
    "req_limit int, arrival bigint, payload string"
)
"""A landed kline page (one fetch), as file streams read it."""

CATALOG_DOCS_SCHEMA = "doc_id bigint, fetched_at timestamp, body string"
"""A landed catalogue document, as file streams read it."""
