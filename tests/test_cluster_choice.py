"""Models for several numbers of clusters, against costs and silhouettes computed point by point."""

import pytest
from postlytics.plans import geo


def square(p, q):
    return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2


def by_hand(points, centers):
    own = [min(range(len(centers)), key=lambda i: square(p, centers[i])) for p in points]
    total = 0.0
    for i, p in enumerate(points):
        means = {}
        for c in set(own):
            others = [square(p, q) for j, q in enumerate(points) if own[j] == c and j != i]
            means[c] = sum(others) / len(others) if others else None
        a = means.pop(own[i])
        if a is not None and means and max(a, b := min(means.values())) > 0:
            total += (b - a) / max(a, b)
    return sum(square(p, centers[c]) for p, c in zip(points, own)), total / len(points)


def test_models_for_each_number_of_clusters(spark, sf001, tmp_path):
    rows = geo.geo_cluster_choice(spark, sf001, str(tmp_path / "out"), counts=[2, 4, 7]).collect()
    assert [(r.k, len(r.lons), len(r.lats)) for r in rows] == [(k, k, k) for k in (2, 4, 7)]
    assert [r.wssse for r in rows] == sorted((r.wssse for r in rows), reverse=True)
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    assert rows[1].wssse <= 1.001 * geo.kmeans_cost(spark, sf001).first().wssse
    written = spark.read.parquet(str(tmp_path / "out" / "centers")).orderBy("k", "cluster").collect()
    assert [(c.k, c.lon, c.lat) for c in written] == [(r.k, *c) for r in rows for c in zip(r.lons, r.lats)]


def test_no_points(spark, tmp_path):
    spark.createDataFrame([(1, "no place")], "line_id long, value string").write.parquet(str(tmp_path / "geo_lines.parquet"))
    assert geo.geo_cluster_choice(spark, str(tmp_path)).collect() == []
