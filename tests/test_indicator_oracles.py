"""Per-bar indicators agree with reference SQL over the stored candles."""

import pytest

from barsmith.plans import indicator_jobs as J
from tests.compare import check_against_sql, duck

CASES = [
    ("sma", J.sma_job, J.SMA_SQL, 3),
    ("ema", J.ema_job, J.EMA_SQL, 3),
    ("rsi", J.rsi_job, J.RSI_SQL, 3),
    ("macd", J.macd_job, J.MACD_SQL, 3),
    ("bollinger", J.bollinger_job, J.BOLLINGER_SQL, 3),
    ("stochastic", J.stochastic_job, J.STOCHASTIC_SQL, 3),
    ("volume_ratio", J.volume_ratio_job, J.VOLUME_RATIO_SQL, 3),
    ("support_resistance", J.support_resistance_job, J.SUPPORT_RESISTANCE_SQL, 3),
    ("band_breaches", J.band_breaches_job, J.BAND_BREACHES_SQL, 2),
    ("breakout_screen", J.breakout_screen_job, J.BREAKOUT_SCREEN_SQL, 3),
    ("double_bottom", J.double_bottom_job, J.DOUBLE_BOTTOM_SQL, 3),
    ("latest_candles", J.latest_candles_job, J.LATEST_CANDLES_SQL, 3),
    ("tail_candles", J.tail_candles_job, J.TAIL_CANDLES_SQL, 3),
    ("bar_indicators", J.bar_indicators_job, J.BAR_INDICATORS_SQL, 3),
    ("oversold_screen", J.oversold_screen_job, J.OVERSOLD_SCREEN_SQL, 2),
    ("bar_signals", J.bar_signals_job, J.BAR_SIGNALS_SQL, 4),
]


@pytest.mark.parametrize("name,job,sql,key_len", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, job, sql, key_len):
    check_against_sql(job(spark, sf01), duck(sf01), sql, key_len, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("name,job,sql,key_len", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql, key_len):
    check_against_sql(job(spark, odd), duck(odd), sql, key_len, rel=1e-9, abs_tol=1e-7)
