"""The blocked scan and the fold against plain loops."""

import numpy as np
import pytest

from barsmith.operators.recurrences import RecurrenceSpec, SeriesFold, affine_scan


@pytest.mark.parametrize("size", [0, 1, 5, 64, 65, 1000])
@pytest.mark.parametrize("block", [2, 7, 64])
def test_scan_equals_a_loop(size, block):
    steps, value, expected = np.random.default_rng(size).normal(size=size), 3.0, []
    for step in steps:
        value = 0.9 * value + step
        expected.append(value)
    assert np.allclose(affine_scan(steps, 0.9, 3.0, block), expected, rtol=1e-12, atol=1e-12)


def test_fold_does_not_depend_on_where_batches_end():
    rng = np.random.default_rng(1)
    closes, spec = rng.random(200) + 10, RecurrenceSpec()
    columns = {c: rng.random(200) for c in ("_seed_ema_12", "_seed_ema_26", "_gain", "_loss", "_seed_gain", "_seed_loss")}
    whole = np.array(SeriesFold(spec).advance(closes, columns))
    for cuts in ([0, 1, 2, 25, 26, 33, 34, 35, 200], [0, 13, 30, 100, 200]):
        fold = SeriesFold(spec)
        parts = [np.array(fold.advance(closes[a:b], {c: v[a:b] for c, v in columns.items()})) for a, b in zip(cuts, cuts[1:])]
        assert np.allclose(np.hstack(parts), whole, rtol=1e-12, equal_nan=True)
