"""Kline ingest: landed pages -> typed bars -> first-write-wins append to the store.

Pages are parsed with ``from_json`` in two levels (page, then bar) so that one
malformed bar never loses its page. Everything that ingest refuses is listed with a
reason instead of being dropped silently.

First write wins per bar key ``(symbol, interval_type, open_time)``, ordered by
``(arrival, fetch_id, position)``. The winner is a grouped ``min_by``; its partial
aggregation collapses repeated deliveries on the map side, so a bar fetched many
times costs one shuffled row per task, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import intervals as IV
from barsmith.schemas import KLINE_BAR_DDL, KLINE_PAGE_DDL
from barsmith.sources.tables import BAR_VALUE_COLUMNS, store_partition_predicate

BAR_KEY = ["symbol", "interval_type", "open_time"]

WHITE_SPACE = " \t\n\r\f\v"
"""Characters trimmed from both ends of a symbol."""

# Positions of a bar's fields in the exchange's positional array.
BAR_FIELDS = [
    (0, "open_time", "bigint"), (1, "open_price", "decimal(20,8)"), (2, "high_price", "decimal(20,8)"),
    (3, "low_price", "decimal(20,8)"), (4, "close_price", "decimal(20,8)"), (5, "volume", "decimal(20,8)"),
    (6, "close_time", "bigint"), (7, "quote_asset_volume", "decimal(20,8)"), (8, "number_of_trades", "int"),
    (9, "taker_buy_base_asset_volume", "decimal(20,8)"), (10, "taker_buy_quote_asset_volume", "decimal(20,8)"),
]
BAR_WIDTH = len(BAR_FIELDS)

PARSED_COLUMNS = [
    "fetch_id", "arrival", "position", "symbol", "interval_type", "open_time", "close_time", "open_price",
    "high_price", "low_price", "close_price", "volume", "quote_asset_volume", "number_of_trades",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "closed",
]

STORE_COLUMNS = [
    "symbol", "interval_type", "open_time", "close_time", "open_price", "high_price", "low_price", "close_price",
    "volume", "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
]


def normalize_symbol(c: Column) -> Column:
    """Symbols as sent may be lower case or padded; the store keys them trimmed of white
    space (blank, tab, line breaks), upper case."""
    return F.upper(F.trim(c, F.lit(WHITE_SPACE)))


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch: a page delivered twice repeats its whole row."""
    return pages.dropDuplicates(["fetch_id"])


def page_elements(payload: Column) -> Column:
    """The elements of a payload as texts, or NULL if it is not one JSON array with nothing behind it.

    Wrapped in brackets, a sound payload is a list of one. Bars are arrays; a string that only
    holds the text of an array gets a mark in front, so it is not taken for one.
    """
    marked = F.regexp_replace(payload, r'"\s*\[', '"?[')
    pages = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), f"array<{KLINE_PAGE_DDL}>")
    return F.when(F.size(pages) == 1, F.get(pages, 0))


def _typed_fields(fields: Column) -> Column:
    """A struct of one element's typed values (NULL where the text is none) and its number of fields.

    ``fields`` is the element parsed as a JSON array of texts (NULL when it is not an array).
    """
    return F.struct(F.when(fields.isNotNull(), F.size(fields)).alias("width"),
                    *[F.get(fields, pos).try_cast(dtype).alias(name) for pos, name, dtype in BAR_FIELDS])


def _checked_bar(bar: Column, position: Column) -> Column:
    """A struct of one element's typed values, its validity and a fault description.

    ``bar`` comes from ``_typed_fields`` in a ``transform`` of its own, so every check below
    reads the typed values without casting again.
    """
    typed, checks, faults = [], [], []
    for pos, name, _ in BAR_FIELDS:
        typed.append(bar[name].alias(name))
        ok = F.coalesce(bar[name] >= 0, F.lit(False))
        checks.append(ok)
        faults.append(F.when(~ok, F.lit(f"{name}@{pos}")))
    is_array = bar["width"].isNotNull()
    long_enough = F.coalesce(bar["width"] >= BAR_WIDTH, F.lit(False))
    valid = is_array & long_enough
    for c in checks:
        valid = valid & c
    detail = (F.when(~is_array, F.lit("element is not a JSON array"))
               .when(~long_enough, F.concat(F.lit("bar has "), bar["width"].cast("string"),
                                            F.lit(f" fields, needs {BAR_WIDTH}")))
               .otherwise(F.concat(F.lit("missing, non-numeric or negative: "),
                                   F.concat_ws(", ", F.array_compact(F.array(*faults))))))
    return F.struct(position.cast("int").alias("position"), *typed, valid.alias("bar_ok"),
                    F.when(~valid, detail).alias("fault"))


def classify_elements(pages: DataFrame) -> DataFrame:
    """Every element of every distinct fetch, typed, with ``bar_ok`` and ``fault``.

    Per fetch ``page_ok`` tells whether the payload is a JSON array. A page that is
    NULL, not JSON or not a JSON array keeps one row with NULL position. Each element
    is parsed once, inside ``transform``; the typed values travel as one struct
    through ``explode`` so that no later filter re-evaluates the parse.
    """
    parsed = distinct_fetches(pages).select(
        "fetch_id", "arrival", normalize_symbol(F.col("symbol")).alias("symbol"), "interval_type",
        "start_time", "end_time", "req_limit", page_elements(F.col("payload")).alias("_elements"))
    texts = F.transform("_elements", lambda raw: F.from_json(raw, KLINE_BAR_DDL))
    bars = F.transform(F.transform(texts, _typed_fields), _checked_bar)
    exploded = parsed.select(
        "fetch_id", "arrival", "symbol", "interval_type", "start_time", "end_time", "req_limit",
        F.col("_elements").isNotNull().alias("page_ok"),
        F.explode_outer(F.when(F.size("_elements") > 0, bars)).alias("_el"))
    return exploded.select(
        "fetch_id", "arrival", "symbol", "interval_type", "start_time", "end_time", "req_limit", "page_ok",
        "_el.position", *[f"_el.{name}" for _, name, _ in BAR_FIELDS],
        F.when(F.col("_el.position").isNotNull(), F.col("_el.bar_ok")).alias("bar_ok"), "_el.fault")


def parse_klines(pages: DataFrame) -> DataFrame:
    """Typed bars: one row per valid bar and fetch, flagged ``closed`` when its close
    time is not after the page's arrival."""
    return valid_bars(classify_elements(pages))


def valid_bars(elements: DataFrame) -> DataFrame:
    """The typed bars of already classified elements (see ``classify_elements``)."""
    el = elements.where(F.col("bar_ok"))
    return el.select(*[c for c in PARSED_COLUMNS if c != "closed"],
                     (F.col("close_time") <= F.col("arrival")).alias("closed"))


def quarantine(pages: DataFrame, known_symbols: DataFrame | None, elements: DataFrame | None = None) -> DataFrame:
    """Every rejected page or bar with a reason: ``bad_payload``, ``bad_bar`` or
    ``unknown_symbol`` (a closed valid bar whose symbol no accepted catalogue lists).
    Without ``known_symbols``, only bars that have no symbol are of an unknown one.
    ``elements`` passes the pages already classified (``classify_elements``)."""
    el = elements if elements is not None else classify_elements(pages)
    sound = F.coalesce("bar_ok", F.lit(False))
    judged = el.where(~F.col("page_ok") | ~F.col("bar_ok") | (F.col("close_time") <= F.col("arrival")))
    if known_symbols is None:
        rejected = judged.where(~sound | F.col("symbol").isNull())
    else:
        known = known_symbols.select(F.col("symbol").alias("_known"))
        rejected = judged.join(known, sound & (F.col("symbol") == F.col("_known")), "left_anti")
    bad_page, bad_bar = ~F.col("page_ok"), ~F.col("bar_ok")
    return rejected.select(
        "fetch_id", "arrival", "symbol", "interval_type", "position",
        F.when(bad_page, "bad_payload").when(bad_bar, "bad_bar").otherwise("unknown_symbol").alias("reason"),
        F.when(bad_page, "payload is null, not JSON or not a JSON array").when(bad_bar, F.col("fault"))
        .otherwise(F.concat(F.lit("symbol "), F.col("symbol"), F.lit(" is not listed by any catalogue document"))).alias("detail"))


def _write_order() -> Column:
    return F.struct("arrival", "fetch_id", "position")


def first_writes(bars: DataFrame) -> DataFrame:
    """The winning occurrence of every key: smallest arrival, then fetch id, then position."""
    value_cols = [c for c in STORE_COLUMNS if c not in BAR_KEY] + ["fetch_id", "arrival", "position"]
    return (bars.groupBy(*BAR_KEY)
            .agg(F.min_by(F.struct(*value_cols), _write_order()).alias("_w"))
            .select(*BAR_KEY, "_w.*"))


def ingest_candidates(parsed: DataFrame, known_symbols: DataFrame, as_of: int) -> DataFrame:
    """Closed bars, closed by ``as_of``, of symbols a catalogue lists."""
    closed = parsed.where(F.col("closed") & (F.col("close_time") <= F.lit(as_of)))
    return closed.join(known_symbols.select("symbol"), "symbol", "left_semi")


def open_time_bounds(bars: DataFrame) -> list[tuple[str | None, int, int]]:
    """Smallest and largest ``open_time`` of ``bars`` per interval code.

    At most one row per known code plus one (code ``None``) for all other codes
    together, so the driver receives a bounded handful of numbers. Meant for a
    written or cached DataFrame, since it runs a job.
    """
    code = F.when(IV.is_known_code(F.col("interval_type")), F.col("interval_type"))
    rows = (bars.groupBy(code.alias("_code"))
            .agg(F.min("open_time").alias("_lo"), F.max("open_time").alias("_hi")).collect())
    return [(r["_code"], r["_lo"], r["_hi"]) for r in rows if r["_lo"] is not None]


def keys_within(store_keys: DataFrame, bounds: list[tuple[str | None, int, int]],
                columns: tuple[str, ...] = tuple(BAR_KEY)) -> DataFrame:
    """The store keys (or other ``columns``) of bars that can collide with bars inside ``bounds``.

    The disjunction of per-interval ``open_time`` ranges is a plain predicate on
    stored columns, so it reaches the Parquet scan as pushed filters (row groups
    outside every range are skipped). When ``store_keys`` carries the store's partition
    columns, each range also names its width and dates, so whole partitions are pruned:
    an ingest reads the recent slice of the store, not all of it.
    """
    if not bounds:
        return store_keys.select(*columns).where(F.lit(False))
    known = [(c, lo, hi) for c, lo, hi in bounds if c is not None]
    cond = F.lit(False)
    for code, lo, hi in known:
        cond = cond | ((F.col("interval_type") == F.lit(code)) & F.col("open_time").between(lo, hi)
                       & store_partition_predicate(store_keys, code, lo, hi))
    for code, lo, hi in bounds:
        if code is None:
            cond = cond | (~F.col("interval_type").isin(*[c for c, _, _ in known] or [""])
                           & F.col("open_time").between(lo, hi) & store_partition_predicate(store_keys, None, lo, hi))
    return store_keys.where(cond).select(*columns)


def append_new(winners: DataFrame, store_keys: DataFrame) -> DataFrame:
    """First writes (see ``first_writes``) of keys the store does not hold yet, as store
    rows plus ``fetch_id`` and ``created_at = updated_at = arrival``."""
    fresh = winners.join(store_keys.select(*BAR_KEY), BAR_KEY, "left_anti")
    stamp = F.timestamp_millis("arrival")
    return fresh.select(*STORE_COLUMNS, "fetch_id", stamp.alias("created_at"), stamp.alias("updated_at"))


def new_bars(candidates: DataFrame, store_keys: DataFrame) -> DataFrame:
    """First writes of keys the store does not hold yet, as store rows plus ``fetch_id``
    and ``created_at = updated_at = arrival``."""
    return append_new(first_writes(candidates), store_keys)


def revised_bars(parsed: DataFrame, store: DataFrame) -> DataFrame:
    """Later closed occurrences of a key whose values differ from its first write.

    The first write is the stored row when there is one, else the earliest occurrence.
    ``changed_fields`` lists the differing value columns in storage order.
    """
    closed = parsed.where(F.col("closed"))
    firsts = first_writes(closed).select(
        *BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("_pv"), F.struct("arrival", "fetch_id", "position").alias("_po"))
    stored = store.select(*BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("_sv"))
    reference = firsts.join(stored, BAR_KEY, "left").select(
        *BAR_KEY, F.coalesce("_sv", "_pv").alias("_first"),
        F.when(F.col("_sv").isNull(), F.col("_po")).alias("_first_order"))
    occ = closed.select(*BAR_KEY, "fetch_id", "position", "arrival", *BAR_VALUE_COLUMNS)
    joined = occ.join(reference, BAR_KEY)
    later = joined.where(F.col("_first_order").isNull()
                         | (F.struct("arrival", "fetch_id", "position") != F.col("_first_order")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_first.{c}")), F.lit(c)) for c in BAR_VALUE_COLUMNS]))
    return (later.select(*BAR_KEY, "fetch_id", "position", "arrival", changed.alias("changed_fields"),
                         F.col("_first.close_price").alias("first_close"), F.col("close_price").alias("later_close"))
            .where(F.size("changed_fields") > 0))
