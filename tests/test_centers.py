"""Centers that follow a stream, and geo jobs with settings of their own.  All lines are made up for the test."""

import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from postlytics.plans.geo import cluster_text_files
from postlytics.streaming import jobs
from postlytics.streaming.centers import CENTERS, follow_batches, start_following_centers


def test_centers_follow_batches(spark, tmp_path):
    draw = random.Random(4)
    batches = [[(draw.choice([0, 50]) + draw.random() + 10 * b, draw.random()) for _ in range(30)] for b in range(4)]
    batches[2] = [(500.0, 0.0)] * 2  # the other center gets no points
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for b in (0, 1, 1, 2, 3):  # the second is delivered twice
        lines = [(b * 100 + i, f"{lon},{lat},1,1,x") for i, (lon, lat) in enumerate(batches[b])] + [(b * 100 + 99, "broken")]
        spark.createDataFrame(lines, jobs.GEO_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        delivered = jobs.geo_line_stream(spark, source)
        jobs.run_to_end(start_following_centers(delivered, out, str(tmp_path / "ck"), F.floor(F.col("line_id") / 100), k=2, trigger=jobs.REPLAY_TRIGGER))
    found = {(r.batch, r.cluster): (r.lon, r.lat, r.weight) for r in jobs.read_results(spark, f"{out}/centers", CENTERS).collect()}

    groups = [[p for p in batches[0] if p[0] < 25], [p for p in batches[0] if p[0] > 25]]
    centers = [(sum(x for x, _ in g) / len(g), sum(y for _, y in g) / len(g), len(g)) for g in groups]
    expected = {(0, i): c for i, c in enumerate(centers)}
    for b in (1, 2, 3):
        groups = [[], []]
        for x, y in batches[b]:
            groups[min((0, 1), key=lambda i: (x - centers[i][0]) ** 2 + (y - centers[i][1]) ** 2)].append((x, y))
        for i, g in enumerate(groups):
            lon, lat, weight = centers[i]
            new = 0.9 * weight + len(g)
            centers[i] = ((0.9 * weight * lon + sum(x for x, _ in g)) / new, (0.9 * weight * lat + sum(y for _, y in g)) / new, new)
            expected[b, i] = centers[i]
    assert found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)


def test_text_files_with_settings_and_named_folder(spark, tmp_path):
    """Lines end in a line feed, a carriage return with one, or a carriage return alone."""
    (tmp_path / "lines.txt").write_bytes(b"0,0,1,1,a\n0,1,1,1,b\r\n50,0,1,1,c\r90,0,1,1,d, e\n\nbroken")
    found = cluster_text_files(spark, str(tmp_path / "lines.txt"), str(tmp_path / "out"), k=3, max_iter=5)
    assert [(r.cluster, r.text) for r in found.orderBy("cluster", "text").collect()] == [(0, "a"), (0, "b"), (1, "c"), (2, "d, e")]
    centers = spark.read.parquet(str(tmp_path / "out/centers")).orderBy("cluster").collect()
    assert [(c.lon, c.lat) for c in centers] == [(0.0, 0.5), (50.0, 0.0), (90.0, 0.0)]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2


def test_many_batches_take_few_passes(spark):
    """Points without gaps change clusters often; the jobs must still not grow with the number of batches."""
    draw = random.Random(5)
    batches = [[(draw.random() * 100 + b, draw.random()) for _ in range(20)] for b in range(80)]
    lines = spark.createDataFrame([(b * 100 + i, f"{lon},{lat},1,1,x") for b, own in enumerate(batches) for i, (lon, lat) in enumerate(own)], jobs.GEO_LINES_SCHEMA)
    centers = [(20.0, 0.5, 10.0), (70.0, 0.5, 10.0)]
    last = [Row(batch=-1, cluster=i, lon=lon, lat=lat, weight=weight) for i, (lon, lat, weight) in enumerate(centers)]
    spark.sparkContext.setJobGroup("centers of many batches", "")
    try:
        found = follow_batches(lines, F.floor(F.col("line_id") / 100), last)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("centers of many batches")) < 60

    expected = []
    for b, own in enumerate(batches):
        groups = [[], []]
        for x, y in own:
            groups[min((0, 1), key=lambda i: (x - centers[i][0]) ** 2 + (y - centers[i][1]) ** 2)].append((x, y))
        for i, g in enumerate(groups):
            lon, lat, weight = centers[i]
            new = 0.9 * weight + len(g)
            centers[i] = ((0.9 * weight * lon + sum(x for x, _ in g)) / new, (0.9 * weight * lat + sum(y for _, y in g)) / new, new)
            expected.append((b, i, *centers[i]))
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[2:] for r in found] == [pytest.approx(r[2:]) for r in expected]
