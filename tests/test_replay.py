"""The recorded sweep against a sequential Python version of the same collection."""

import json

import pytest

from barsmith.functions.intervals import FIXED_WIDTH_MS
from barsmith.operators.collection import resume_points
from barsmith.plans import replay_jobs as P
from barsmith.plans.catalog_jobs import active_trading_tokens, current_tokens
from barsmith.sources.tables import candles, collection_control, read_table


def _closed_opens(payload, arrival):
    """Open times of an answer's closed valid bars, whether it failed, and whether it is empty."""
    try:
        bars = json.loads(payload)
    except (TypeError, ValueError):
        return [], True, False
    if not isinstance(bars, list):
        return [], True, False
    opens = []
    for b in bars:
        try:
            if len(b) >= 11 and all(float(b[i]) >= 0 for i in range(11)) and b[6] <= arrival:
                opens.append(b[0])
        except (TypeError, ValueError):
            pass
    return opens, False, not bars


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replay_equals_sequential_sweep(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    answers = read_table(spark, data, "exchange_responses").collect()
    as_of = max(r.arrival for r in answers)
    active = {r.symbol for r in active_trading_tokens(current_tokens(spark, data)).collect()}
    stored = {}
    for r in candles(spark, data, ["symbol", "interval_type", "open_time"]).collect():
        stored.setdefault((r.symbol, r.interval_type), set()).add(r.open_time)
    want = {}
    for s in resume_points(collection_control(spark, data), as_of).collect():
        if s.symbol not in active:
            continue
        key, cursor, logged, failed, opens = (s.symbol, s.interval_type), s.last_collected_time, 0, False, set()
        for r in answers:
            if (r.symbol, r.interval_type) == key and s.next_start is not None and r.start_time >= s.next_start:
                found, bad, empty = _closed_opens(r.payload, r.arrival)
                opens |= set(found)
                failed |= bad
                logged += not empty
        have = stored.get(key, set())
        cursor = max(have | opens, default=0) if failed else max(opens, default=cursor)
        want[(*key, 1)] = (len(opens - have), cursor, logged, failed)
        want[(*key, 2)] = (0, cursor, logged, failed)

    rows = P.sweep_replay_job(spark, data, f"{tmp_path}/out").collect()
    assert {(r.symbol, r.interval_type, r.run): (r.appended, r.last_collected_time, r.log_rows, r.failed) for r in rows} == want
    assert len(rows) == len(want) and any(r.appended for r in rows)
    first, second = (spark.read.parquet(f"{tmp_path}/out/run-{n}/collection_control").collect() for n in (1, 2))
    assert sorted(first) == sorted(second)
    assert {tuple(r[:2]) for r in first} == {tuple(r[:2]) for r in collection_control(spark, data).collect()}


def test_recorded_bars_keep_to_their_bounds(spark, sf01):
    every = P.recorded_bars_job(spark, sf01).collect()
    middle = sorted(r.open_time for r in every)[len(every) // 2]
    some = P.recorded_bars_job(spark, sf01, start=middle, end=middle + FIXED_WIDTH_MS["1h"]).collect()
    assert 0 < len(some) == sum(middle <= r.open_time <= middle + FIXED_WIDTH_MS["1h"] for r in every)
