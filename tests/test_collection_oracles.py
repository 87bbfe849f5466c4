"""Collection, quality and store jobs agree with reference SQL."""

import pytest

from barsmith.plans import collection_jobs as J
from tests.compare import check_against_sql, duck

CASES = [
    ("resume_points", J.resume_points_job, J.RESUME_POINTS_SQL, 2),
    ("backfill_ranges", J.backfill_ranges_job, J.BACKFILL_RANGES_SQL, 3),
    ("run_summary", J.run_summary_job, J.RUN_SUMMARY_SQL, 2),
    ("data_gaps", J.data_gaps_job, J.DATA_GAPS_SQL, 3),
    ("missing_bars", J.missing_bars_job, J.MISSING_BARS_SQL, 3),
    ("collection_stats", J.collection_stats_job, J.COLLECTION_STATS_SQL, 2),
    ("last_candle_time", J.last_candle_time_job, J.LAST_CANDLE_TIME_SQL, 2),
    ("stale_series", J.stale_series_job, J.STALE_SERIES_SQL, 2),
    ("recent_collections", J.recent_collections_job, J.RECENT_COLLECTIONS_SQL, 1),
    ("candle_range", J.candle_range_job, J.CANDLE_RANGE_SQL, 2),
    ("retention", J.retention_job, J.RETENTION_SQL, 2),
    ("recent_export", J.recent_export_job, J.RECENT_EXPORT_SQL, 1),
    ("control_replay", J.control_replay_job, J.CONTROL_REPLAY_SQL, 2),
    ("series_health", J.series_health_job, J.SERIES_HEALTH_SQL, 2),
]


@pytest.mark.parametrize("name,job,sql,key_len", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key_len):
    data = request.getfixturevalue(folder)
    check_against_sql(job(spark, data), duck(data), sql, key_len)
