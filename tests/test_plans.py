"""Physical plans: no row-at-a-time Python, no window without a partition key, and
look-back predicates pushed into the Parquet scan."""

import re

import pytest

from barsmith.plans import catalog_jobs as CJ
from barsmith.plans import collection_jobs as LJ
from barsmith.plans import indicator_jobs as IJ
from barsmith.plans import market_jobs as MJ

LAZY_JOBS = [
    IJ.sma_job, IJ.ema_job, IJ.rsi_job, IJ.macd_job, IJ.bollinger_job, IJ.stochastic_job, IJ.volume_ratio_job,
    IJ.support_resistance_job, IJ.bar_indicators_job, IJ.band_breaches_job, IJ.oversold_screen_job,
    IJ.breakout_screen_job, IJ.bar_signals_job, IJ.double_bottom_job, IJ.latest_candles_job, IJ.tail_candles_job,
    MJ.basic_indicators_job, MJ.top_volume_job, MJ.top_volatility_job, MJ.price_matrix_job,
    LJ.data_gaps_job, LJ.missing_bars_job, LJ.collection_stats_job, LJ.series_health_job, LJ.stale_series_job,
    CJ.tokens_stats_job, CJ.active_trading_tokens_job, CJ.quote_asset_summary_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_row_python_and_every_window_partitioned(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert not re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC) NULLS", plan), plan


@pytest.mark.parametrize("job", [MJ.top_volume_job, MJ.top_volatility_job, MJ.basic_indicators_job])
def test_look_back_filters_reach_the_scan(spark, sf001, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("open_time" in p for p in pushed), plan
    assert any("ReadSchema" in line and "payload" not in line for line in plan.splitlines())
