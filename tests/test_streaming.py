"""Streaming jobs on small hand-made feeds: late rows, restarts, replayed batches.

All posts here are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postlytics.sources.posts import POSTS_SCHEMA
from postlytics.streaming import jobs
from postlytics.streaming.audit import late_posts
from postlytics.streaming.copies import first_copies_table
from postlytics.streaming.stamp import stamp_batch, stamped_table

DAY = dt.datetime(2024, 1, 1)

# One file per trigger: (ts as h:m:s, text); arrival is one second later per file.
TRIGGERS = [
    [("00:00:01", "#a"), ("00:00:40", "#a")],
    [("00:00:20", "#ontime")],
    [("00:06:10", "#a")],
    [("00:06:11", "#a")],
    [("00:00:05", "#lost"), ("00:03:00", "#partial")],
    [("01:00:00", "flush")],
]


def _ts(hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def _write_trigger(spark, folder, i, rows):
    arrival = DAY + dt.timedelta(hours=2, seconds=i)
    data = [(i * 10 + j, _ts(t), arrival, 1, "en", text) for j, (t, text) in enumerate(rows)]
    spark.createDataFrame(data, POSTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/t{i:02d}")


def _run_stamp(spark, src, run):
    posts = jobs.post_stream(spark, src, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_stamping(posts, f"{run}/feed", f"{run}/ck-stamp", jobs.REPLAY_TRIGGER))


def _run_copies(spark, run):
    jobs.run_to_end(jobs.start_first_copies(spark, f"{run}/feed", f"{run}/ck-first", jobs.REPLAY_TRIGGER))


def _run_tags(spark, run):
    _run_copies(spark, run)
    q = jobs.start_window_job(spark, f"{run}/feed", f"{run}/tags", f"{run}/ck-tags", "tags",
                              trigger=jobs.REPLAY_TRIGGER)
    jobs.run_to_end(q)
    rows = jobs.read_results(spark, f"{run}/tags").groupBy("tag").agg(F.sum("n").alias("n")).collect()
    return {r.tag: r.n for r in rows}


def test_late_rows_and_restart(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    for i, rows in enumerate(TRIGGERS[:3]):
        _write_trigger(spark, src, i, rows)
    _run_stamp(spark, src, run)
    first = _run_tags(spark, run)
    # The watermark is at 00:05:40: every window of the first two triggers is complete.
    assert first == {"a": 20, "ontime": 10}
    for i, rows in enumerate(TRIGGERS[3:], start=3):
        _write_trigger(spark, src, i, rows)
    _run_stamp(spark, src, run)  # resumes from its checkpoint
    totals = _run_tags(spark, run)
    assert totals == {"a": 40, "ontime": 10, "partial": 5}
    late = {r.post_id: r.n_missed for r in late_posts(first_copies_table(spark, f"{run}/feed")).collect()}
    assert late == {40: 10, 41: 5}


COPIES = [
    [(1, "00:00:01", 5, "#later"), (1, "00:00:21", 0, "#first"), (2, "00:00:02", 1, "#two"), (3, "00:00:02", 2, None)],
    [(2, "00:04:00", 10, "#changed"), (3, "00:00:02", 11, "#changed"), (4, "00:04:00", 12, "#four")],
    [(4, "00:04:30", 20, "#changed"), (1, "00:04:00", 21, "#changed"), (None, "02:00:00", 22, None)],
]


@pytest.mark.parametrize("at_once", [False, True])
def test_only_the_first_arriving_copy_counts(spark, tmp_path, at_once):
    """Copies that differ in time and text, within one batch and across several, taken singly or together."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    for i, batch in enumerate(COPIES):
        data = [(p, _ts(t), DAY + dt.timedelta(hours=3, seconds=s), 1, "en", text) for p, t, s, text in batch]
        spark.createDataFrame(data, POSTS_SCHEMA).coalesce(1).write.parquet(f"{src}/t{i}")
        _run_stamp(spark, src, run)
        if at_once and i < len(COPIES) - 1:
            continue
        totals = _run_tags(spark, run)
        jobs.run_to_end(jobs.start_post_measures(spark, f"{run}/feed", f"{run}/measures", f"{run}/ck-measures", jobs.REPLAY_TRIGGER))
    assert totals == {"first": 10, "two": 10, "four": 10}
    measures = spark.read.parquet(f"{run}/measures").collect()
    assert sorted((r.post_id, r.hashtags) for r in measures) == [(1, ["first"]), (2, ["two"]), (3, None), (4, ["four"])]


def test_json_posts_without_arrival_times(spark, tmp_path):
    """Each file is a delivery of its own: the third post misses the windows that the second one closed."""
    src, run = tmp_path / "src", str(tmp_path / "run")
    src.mkdir()
    for i, (ts, text) in enumerate([("00:00:01", "#a"), ("00:06:10", "#b"), ("00:03:00", "#c #c"), ("02:00:00", None)]):
        (src / f"{i}.json").write_text(json.dumps({"post_id": i if text else None, "ts": f"2024-01-01T{ts}Z", "text": text}))
        posts = spark.readStream.schema("post_id long, ts timestamp, text string").json(str(src))
        jobs.run_to_end(jobs.start_stamping(posts, f"{run}/feed", f"{run}/ck-stamp", jobs.REPLAY_TRIGGER))
    assert _run_tags(spark, run) == {"a": 10, "b": 10, "c": 2 * 5}


def test_rising_tags_across_restarts(spark, tmp_path):
    """Windows of one minute; the job stops after each delivery."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    minutes = [["#a #a #b"], ["#a #b #b #b #c", "#d"], ["#b"], []]
    for i, texts in enumerate(minutes):
        at = DAY + dt.timedelta(minutes=i)
        data = [(i * 10 + j, at, at, 1, "en", text) for j, text in enumerate(texts)] or [(None, at + dt.timedelta(days=1), at, None, None, None)]
        spark.createDataFrame(data, POSTS_SCHEMA).write.parquet(f"{src}/t{i}")
        _run_stamp(spark, src, run)
        _run_copies(spark, run)
        job = jobs.start_rising_tags(spark, f"{run}/feed", f"{run}/out", f"{run}/ck-out", length_s=60, slide_s=60, k=2, trigger=jobs.REPLAY_TRIGGER)
        jobs.run_to_end(job)
    rows = jobs.read_results(spark, f"{run}/out/rising").orderBy("window_start", "rank").collect()
    start = [(r.window_start - DAY).total_seconds() // 60 for r in rows]
    assert [(m, r.rank, r.tag, r.n, r.n_before) for m, r in zip(start, rows)] == [(0, 1, "a", 2, 0), (0, 2, "b", 1, 0), (1, 1, "b", 3, 1), (1, 2, "c", 1, 0)]


def test_preview_of_a_second_that_spans_batches(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    for i in range(3):  # eight posts in each half of the first second, then one in the next
        at = DAY + dt.timedelta(milliseconds=500 * i)
        data = [(10 * i + j, DAY - dt.timedelta(seconds=j), at, 1, "en", "x y") for j in range(8 if i < 2 else 1)]
        spark.createDataFrame(data, POSTS_SCHEMA).write.parquet(f"{src}/t{i}")
        jobs.run_to_end(jobs.start_trigger_preview(jobs.post_stream(spark, src), f"{run}/out", f"{run}/ck", jobs.REPLAY_TRIGGER))
    rows = jobs.read_results(spark, f"{run}/out/preview").orderBy("rank").collect()
    assert [(r.rank, r.post_id, r.n_words) for r in rows] == [(k + 1, 10 * (k % 2) + 7 - k // 2, 2) for k in range(10)]


def test_replayed_batch_id_overwrites(spark, tmp_path):
    out = str(tmp_path / "stamp")
    batch = spark.createDataFrame(
        [(1, _ts("00:00:01"), DAY, 1, "en", "#a")], POSTS_SCHEMA
    )
    stamp_batch(batch, 0, out)
    stamp_batch(batch, 0, out)
    assert stamped_table(spark, out).count() == 1


def test_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(TRIGGERS):
        _write_trigger(spark, src, i, rows)
        jobs.run_to_end(jobs.start_ingest(jobs.post_stream(spark, src, 1), out, ck, jobs.REPLAY_TRIGGER))
    landed = spark.read.schema(POSTS_SCHEMA).parquet(out)
    assert landed.count() == sum(len(r) for r in TRIGGERS)
    assert landed.select("post_id").distinct().count() == landed.count()
