"""Catalogue reports, sweep tasks, cascade prune and recent indicator rows, each
checked against the same rule applied in plain Python to the collected inputs."""

import os
import tempfile

from pyspark.sql import functions as F

from barsmith.plans import catalog_jobs as CJ
from barsmith.plans import collection_jobs as LJ
from barsmith.plans import refresh_jobs as R
from barsmith.sources.tables import candles, catalog_docs, collection_control

USDT_COLUMNS = ["symbol", "base_asset", "min_price", "max_price", "tick_size", "min_qty", "max_qty", "step_size",
                "min_notional", "iceberg_allowed", "oco_allowed", "allow_trailing_stop",
                "is_margin_trading_allowed", "updated_at"]


def _rows(df, cols=None):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def test_active_usdt_tokens(spark, odd):
    tokens = CJ.current_tokens(spark, odd).collect()
    want = sorted(tuple(t[c] for c in USDT_COLUMNS) for t in tokens if t.status == "TRADING")
    got = CJ.active_usdt_tokens_job(spark, odd)
    assert got.columns == USDT_COLUMNS
    assert _rows(got) == want


def test_collection_tasks_keep_known_codes_once(spark, sf001):
    intervals = ["1h", "1h", "4h", "1M", "1m", "2H", "1y"]
    got = _rows(LJ.collection_tasks_job(spark, sf001, intervals))
    active = [r.symbol for r in CJ.active_trading_tokens_job(spark, sf001).collect()]
    assert got == sorted((s, c) for s in active for c in ["1h", "4h", "1M", "1m"])
    assert len(got) == len(set(got))


def test_health_counts(spark, odd):
    control = collection_control(spark, odd).collect()
    trading = sorted(t.symbol for t in CJ.current_tokens(spark, odd).collect() if t.status == "TRADING")
    row = LJ.health_counts_job(spark, odd).collect()
    assert len(row) == 1
    assert row[0].error_series == sum(1 for r in control if r.status == "error")
    assert row[0].trading_tokens == len(trading)
    assert list(row[0].sample_symbols) == sorted(trading, key=lambda s: s.encode())[:5]


def test_cascade_prune_report_and_law(spark, odd):
    tokens = {t.symbol for t in CJ.current_tokens(spark, odd).collect()}
    out = tempfile.mkdtemp(prefix="run-prune-")
    report = LJ.cascade_prune_job(spark, odd, out_dir=f"{out}/first")
    want = {}
    for table, df in (("candles", candles(spark, odd)), ("collection_control", collection_control(spark, odd))):
        for r in df.select("symbol", "interval_type").collect():
            if r.symbol not in tokens:
                key = (table, r.symbol, r.interval_type)
                want[key] = want.get(key, 0) + 1
    got = {(r.table_name, r.symbol, r.interval_type): r.rows_removed for r in report.collect()}
    assert got == want
    kept_bars = spark.read.parquet(f"{out}/first/candles")
    assert kept_bars.where(~F.col("symbol").isin(*tokens)).count() == 0
    assert kept_bars.count() == candles(spark, odd).where(F.col("symbol").isin(*tokens)).count()
    second = f"{out}/pruned-data"
    os.makedirs(second)
    kept_bars.write.parquet(f"{second}/candles.parquet")
    spark.read.parquet(f"{out}/first/collection_control").write.parquet(f"{second}/collection_control.parquet")
    catalog_docs(spark, odd).write.parquet(f"{second}/catalog_docs.parquet")
    assert LJ.cascade_prune_job(spark, second, out_dir=f"{out}/second").count() == 0


def test_recent_indicators_are_the_newest_stored_rows(spark, sf01):
    got = R.recent_indicators_job(spark, sf01).collect()
    assert 0 < len(got) <= 100
    assert {r.interval_type for r in got} == {"1h"}
    keys = [(r.symbol, r.interval_type, r.timestamp) for r in got]
    assert len(keys) == len(set(keys))
    stamps = [r.created_at for r in got]
    assert stamps == sorted(stamps, reverse=True)
    one = got[0].symbol
    only = R.recent_indicators_job(spark, sf01, symbol=one).collect()
    assert only and {r.symbol for r in only} == {one}
