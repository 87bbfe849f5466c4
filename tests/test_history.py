"""Wider bars, the signal back-test, hole repair and delisting."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barsmith.operators.quality import missing_bars
from barsmith.operators.repair import filling_bars, hole_report
from barsmith.plans import collection_jobs as J
from barsmith.plans.refresh_jobs import indicator_table
from barsmith.plans import history_jobs as H
from barsmith.sources.tables import candles, collection_control
from tests.compare import check_against_sql, duck, spark_rows

HOUR = 3_600_000


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(H.candle_rollup_job, H.CANDLE_ROLLUP_SQL),
                                     (H.signal_backtest_job, H.SIGNAL_BACKTEST_SQL)], ids=["rollup", "backtest"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    check_against_sql(job(spark, data), duck(data), sql, 3)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_filled_bars_leave_exactly_the_remaining_holes(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    holes = H.gap_backfill_job(spark, data, str(tmp_path)).collect()
    assert all(0 <= h.by_backfill <= h.filled <= h.missing for h in holes)
    assert sum(h.filled for h in holes) > 0
    keys = ["symbol", "interval_type", "open_time"]
    store = candles(spark, data, keys)
    after = missing_bars(store.unionByName(spark.read.parquet(f"{tmp_path}/candles_filled").select(keys)))
    left = Counter()
    for row in after.collect():
        left[row.symbol, row.interval_type] += row.missing
    expected = Counter()
    for h in holes:
        expected[h.symbol, h.interval_type] += h.remaining
    assert +left == +expected


def test_only_bars_on_the_grid_fill_a_hole(spark):
    month = [0, 31, 59, 90]
    store = [("A", "1h", 0), ("A", "1h", 4 * HOUR), ("A", "1M", 0), ("A", "1M", month[3] * 24 * HOUR)]
    new = [("A", "1h", HOUR), ("A", "1h", HOUR + 1), ("A", "1h", 5 * HOUR), ("B", "1h", HOUR),
           ("A", "1M", month[1] * 24 * HOUR), ("A", "1M", 30 * 24 * HOUR)]
    schema = "symbol string, interval_type string, open_time long"
    holes = missing_bars(spark.createDataFrame(store, schema))
    filled = filling_bars(holes, spark.createDataFrame(new, schema)).withColumn("by_backfill", F.lit(True))
    rows = {r.interval_type: (r.missing, r.filled, r.by_backfill, r.remaining) for r in hole_report(holes, filled).collect()}
    assert rows == {"1h": (3, 1, 1, 2), "1M": (2, 1, 1, 1)}


def test_delisted_coins_go_with_all_their_rows(spark, sf01, tmp_path):
    latest, coins = None, set()
    for doc in sorted(duck(sf01).sql("select fetched_at, doc_id, body from catalog_docs").fetchall()):
        try:
            symbols = {e["symbol"] for e in json.loads(doc[2]).get("symbols") or []}
        except ValueError:
            continue
        if symbols:
            coins |= symbols
            latest = (doc[0], latest[1] | symbols if latest and latest[0] == doc[0] else symbols)
    bars = Counter(r.symbol for r in candles(spark, sf01, ["symbol"]).collect())
    cursors = Counter(r.symbol for r in collection_control(spark, sf01).collect())
    report = J.delist_coins_job(spark, sf01, str(tmp_path / "first"))
    gone = coins - latest[1]
    assert gone
    assert sorted(spark_rows(report, ["symbol", "candles_removed", "cursors_removed"])) == sorted(
        (s, bars[s], cursors[s]) for s in gone)
    for name in ("coins", "tokens", "candles", "collection_control"):
        left = {r.symbol for r in spark.read.parquet(f"{tmp_path}/first/{name}").select("symbol").distinct().collect()}
        assert left and not left & gone
    table = indicator_table(spark, f"{tmp_path}/first/store")
    assert {r.symbol for r in table.images().where("deleted").collect()} <= gone
    assert not {r.symbol for r in table.current().collect()} & gone
