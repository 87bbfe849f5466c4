"""Market analytics agree with reference SQL."""

import pytest

from barsmith.plans import market_jobs as J
from tests.compare import check_against_sql, duck

CASES = [
    ("basic_indicators", J.basic_indicators_job, J.BASIC_INDICATORS_SQL, 2),
    ("price_matrix", J.price_matrix_job, J.PRICE_MATRIX_SQL, 1),
    ("price_correlation", J.price_correlation_job, J.PRICE_CORRELATION_SQL, 2),
    ("top_correlated", J.top_correlated_job, J.TOP_CORRELATED_SQL, 1),
    ("top_volume", J.top_volume_job, J.TOP_VOLUME_SQL, 1),
    ("top_volatility", J.top_volatility_job, J.TOP_VOLATILITY_SQL, 1),
]


@pytest.mark.parametrize("name,job,sql,key_len", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key_len):
    data = request.getfixturevalue(folder)
    check_against_sql(job(spark, data), duck(data), sql, key_len, rel=1e-8, abs_tol=1e-8)


def test_correlation_laws(spark, sf01):
    rows = J.price_correlation_job(spark, sf01).collect()
    assert rows
    by_pair = {(r.symbol_a, r.symbol_b): r for r in rows}
    for (a, b), r in by_pair.items():
        twin = by_pair[(b, a)]
        assert twin.corr == r.corr and twin.n_common == r.n_common
        if r.corr is not None:
            assert -1.0 <= r.corr <= 1.0
        if a == b and r.corr is not None:
            assert r.corr == 1.0


def test_correlation_blocks_agree_with_single_block(spark, sf01):
    from barsmith.operators import market as M
    bars = J._hourly_bars(spark, sf01, None, 30)
    one = {(r.symbol_a, r.symbol_b): r.corr for r in M.price_correlation(bars, block_budget_cells=10**9).collect()}
    many = {(r.symbol_a, r.symbol_b): r.corr for r in M.price_correlation(bars, block_budget_cells=64 * 700).collect()}
    assert one.keys() == many.keys()
    for k, v in one.items():
        assert (v is None and many[k] is None) or abs(v - many[k]) < 1e-12
