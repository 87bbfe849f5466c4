"""The tables and report views answer ``spark.sql`` with the jobs' results."""

from barsmith.plans import catalog_jobs as CJ
from barsmith.plans import collection_jobs as LJ
from barsmith.plans.views import register_views


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_views_answer_sql(spark, sf001):
    names = register_views(spark, sf001)
    for name in names:
        spark.sql(f"SELECT * FROM {name} LIMIT 1").collect()
    assert _same(spark.sql("SELECT * FROM collection_stats"), LJ.collection_stats_job(spark, sf001))
    assert _same(spark.sql("SELECT * FROM active_trading_tokens"), CJ.active_trading_tokens_job(spark, sf001))
    assert _same(spark.sql("SELECT * FROM tokens_stats"), CJ.tokens_stats_job(spark, sf001))
    hourly = spark.sql("SELECT symbol, count(*) AS n FROM latest_candles WHERE interval_type = '1h' AND rn = 1 "
                       "GROUP BY symbol HAVING n > 1")
    assert hourly.count() == 0
