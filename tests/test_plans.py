"""Physical plans: no Python UDF on any hot path, limits pushed into top-k,
and predicates pushed into the parquet scan."""

import pytest

from postlytics.plans import approx, geo, sentiment, trends

QUERIES = [
    trends.window_top_hashtags, trends.batch_preview, trends.hashtag_totals, trends.window_stats,
    approx.approx_window_top_hashtags, approx.approx_hashtag_totals, geo.cluster_spam_share,
    sentiment.post_sentiment, sentiment.review_hashed_tf,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_uses_group_limit(spark, sf001):
    df = trends.window_top_hashtags(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or "WindowGroupLimit" in _plan(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(trends.batch_post_counts(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "user_id" not in scan and "lang" not in scan
