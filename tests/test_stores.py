"""Stores that accumulate from run to run, also after a run that broke off."""

import pytest
from pyspark.sql import functions as F

from barsmith.operators import ingest as G
from barsmith.plans import ingest_jobs as J
from barsmith.sources.stores import KeyedTable, MarketStore
from barsmith.sources.tables import catalog_docs, kline_pages


def _rows(df):
    return sorted(map(str, df.collect()))


def test_keyed_table_takes_the_newest_image(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"], "k string, v int, born int", ["born"])
    write = lambda version, *rows: table.upsert(spark.createDataFrame(rows, "k string, v int, born int"), version)
    assert table.current().count() == 0
    write(1, ("a", 1, 1), ("b", 1, 1), (None, 1, 1))
    write(2, ("a", None, 2))
    write(2, ("a", None, 2))
    assert _rows(table.current()) == _rows(spark.createDataFrame([("a", None, 1), ("b", 1, 1), (None, 1, 1)], "k string, v int, born int"))
    table.delete(spark.createDataFrame([("a",)], "k string"), 3)
    assert {r.k for r in table.current().collect()} == {"b", None}
    write(4, ("a", 7, 4))
    assert {(r.k, r.v, r.born) for r in table.current().collect()} == {("a", 7, 4), ("b", 1, 1), (None, 1, 1)}
    assert {(r.k, r.v, r.born) for r in table.current(2).collect()} == {("a", None, 1), ("b", 1, 1), (None, 1, 1)}


@pytest.fixture
def inputs(spark, sf001):
    return kline_pages(spark, sf001), J.known_symbols(catalog_docs(spark, sf001))


def test_ingest_again_changes_nothing(spark, sf001, tmp_path, inputs):
    store = MarketStore(spark, f"{tmp_path}/store", sf001)
    first = J.kline_ingest_job(spark, sf001, store.root)
    tables = [lambda: store.appended(), lambda: store.control.images(), lambda: store.logs.images(), lambda: store.quarantine.images()]
    before = [_rows(t()) for t in tables]
    assert first.count() == store.appended().count() > 0
    assert J.kline_ingest_job(spark, sf001, store.root).count() == 0
    assert [_rows(t()) for t in tables] == before


def test_runs_over_growing_pages_equal_one_run(spark, sf001, tmp_path, inputs):
    pages, known = inputs
    whole = J.kline_ingest_job(spark, sf001, f"{tmp_path}/whole")
    store = MarketStore(spark, f"{tmp_path}/parts", sf001)
    cuts = pages.select(F.percentile_approx("arrival", [0.3, 0.7]).alias("q")).first().q
    for until in (*cuts, 2**62):  # each run is given all pages landed so far
        J.ingest_pages(store, pages.where(F.col("arrival") <= until), known)
    columns = [*G.STORE_COLUMNS, "fetch_id"]
    assert _rows(store.appended().select(columns)) == _rows(whole.select(columns))
    assert _rows(store.cursors().select("symbol", "interval_type", "last_collected_time")) == _rows(
        MarketStore(spark, f"{tmp_path}/whole").cursors().select("symbol", "interval_type", "last_collected_time"))


def test_broken_off_ingest_is_completed(spark, sf001, tmp_path, inputs, monkeypatch):
    whole = MarketStore(spark, f"{tmp_path}/whole", sf001)
    J.ingest_pages(whole, *inputs)
    store = MarketStore(spark, f"{tmp_path}/broken", sf001)

    def lost(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(store.quarantine, "upsert", lost)
        with pytest.raises(RuntimeError):
            J.ingest_pages(store, *inputs)
    assert store.appended().count() > 0 and store.logs.current().count() == 0
    J.ingest_pages(store, *inputs)
    assert _rows(store.appended()) == _rows(whole.appended())
    assert _rows(store.logs.current()) == _rows(whole.logs.current())
