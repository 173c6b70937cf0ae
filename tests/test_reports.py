"""The stored windowed report: backfills of a time range and corrections after late posts."""

from datetime import datetime, timedelta

import pytest

from postlytics.plans import trends
from postlytics.sources.posts import POSTS_SCHEMA

DAY = datetime(2024, 5, 1)


def _posts(spark, hours):
    """One made-up post at each of the given hours of a day."""
    rows = [{"post_id": i, "ts": DAY + timedelta(hours=h), "arrival_ts": DAY + timedelta(hours=h), "user_id": 1, "text": "two words"} for i, h in enumerate(hours)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in POSTS_SCHEMA.fields) for r in rows], POSTS_SCHEMA)


def _stored(spark, path):
    return {r.window_start: r.n_posts for r in trends.read_report(spark, path).collect()}


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "report")


def test_backfill_replaces_its_range_only(spark, table):
    noon = DAY + timedelta(hours=12)
    assert trends.backfill_window_stats(_posts(spark, [8, 12.5]), table, DAY, DAY + timedelta(days=1)).count() == 20
    again = trends.backfill_window_stats(_posts(spark, [8, 13, 13]), table, noon, DAY + timedelta(days=1))
    assert {r.n_posts for r in again.collect()} == {2}
    stored = _stored(spark, table)
    assert sorted(stored.values()) == [1] * 10 + [2] * 10  # 8:00 stays, 12:30 gives way to 13:00
    trends.backfill_window_stats(_posts(spark, [8, 13, 13]), table, noon, DAY + timedelta(days=1))
    assert _stored(spark, table) == stored
    trends.backfill_window_stats(_posts(spark, []), table, noon, DAY + timedelta(days=1))
    assert sorted(_stored(spark, table).values()) == [1] * 10


def test_backfill_counts_a_post_where_its_first_copy_stands(spark, table):
    first, later = _posts(spark, [8]), _posts(spark, [13])  # one post id
    found = trends.backfill_window_stats(first.union(later), table, DAY + timedelta(hours=12), DAY + timedelta(days=1))
    assert found.count() == 0
    assert trends.backfill_window_stats(first.union(later), table, DAY, DAY + timedelta(days=1)).count() == 10


def test_correction_touches_only_windows_with_missing_posts(spark, table):
    measures = trends.text_ops.post_measures
    published = trends.window_report(measures(_posts(spark, [8, 9]), ("n_chars", "n_words")))
    full = trends.window_report(measures(_posts(spark, [8, 9, 9, 10]), ("n_chars", "n_words")))
    trends.revise_report(published, table)
    changed = trends.correct_report(full, table).collect()
    assert sorted((r.n_streamed, r.n_posts) for r in changed) == [(0, 1)] * 10 + [(1, 2)] * 10
    stored = _stored(spark, table)
    assert stored == {r.window_start: r.n_posts for r in full.collect()}
    assert trends.correct_report(full, table).count() == 0
    assert _stored(spark, table) == stored
