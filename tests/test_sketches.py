"""Approximate queries stay within their error bounds against exact counts."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from postlytics.functions import bucket_start
from postlytics.operators.text import post_measures
from postlytics.plans import approx, trends
from postlytics.plans.trends import posts_table


def test_count_min_never_under(spark, sf001):
    est = {r.tag: r.n_est for r in approx.approx_hashtag_totals(spark, sf001).collect()}
    true = {r.tag: r.n for r in trends.hashtag_totals(spark, sf001).collect()}
    total = sum(true.values())
    assert est.keys() == true.keys()
    assert all(est[t] >= n for t, n in true.items())
    over = sum(est[t] > n + 0.001 * total for t, n in true.items())
    assert over <= 0.01 * len(true)


def test_distinct_tags_within_five_percent(spark, sf001):
    exact = trends.window_hashtag_counts(spark, sf001).groupBy("window_start").agg(F.count("*").alias("c"))
    exact = {r.window_start: r.c for r in exact.collect()}
    est = {r.window_start: r.n_tags for r in approx.approx_window_distinct_tags(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[w] - c) <= 0.05 * c for w, c in exact.items())


def test_heavy_hitters_bounds(spark, sf001):
    counts = defaultdict(dict)
    for r in trends.window_hashtag_counts(spark, sf001).collect():
        counts[r.window_start][r.tag] = r.n
    got = defaultdict(dict)
    for r in approx.approx_window_top_hashtags(spark, sf001).collect():
        got[r.window_start][r.tag] = r.n_est
    for w, tags in counts.items():
        total = sum(tags.values())
        for tag, n in tags.items():
            if n >= 0.01 * total:
                assert tag in got[w]
            if n < 0.005 * total:
                assert tag not in got[w]
            if tag in got[w]:
                assert abs(got[w][tag] - n) <= 0.001 * total


def test_quantiles_are_close_in_rank(spark, sf001):
    m = post_measures(posts_table(spark, sf001)).where(F.col("ts").isNotNull())
    pane = bucket_start(F.col("ts"), 30)
    lengths = defaultdict(list)
    for r in m.select(pane.alias("p"), "n_chars").collect():
        for j in range(10):
            lengths[r.p.replace(tzinfo=dt.timezone.utc).timestamp() - 30 * j].append(r.n_chars)
    for r in approx.approx_window_char_quantiles(spark, sf001).collect():
        values = sorted(lengths[r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()])
        n = len(values)
        assert r.n_posts == n and r.p50_chars <= r.p90_chars
        for q, v in ((0.5, r.p50_chars), (0.9, r.p90_chars)):
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            assert v in values
            assert lo - (0.01 * n + 1) <= q * n <= hi + 0.01 * n + 1 or math.isclose(q * n, lo)
