"""K-means laws: nearest-center assignment, centers at their points' means, cost."""

import math

from pyspark.sql import functions as F

from postlytics.plans import geo


def test_kmeans_laws(spark, sf001):
    centers = geo.fitted_centers(spark, sf001)
    assert centers == sorted(centers) and len(centers) == 4
    pts = geo.load_geo_posts(spark, sf001).select("line_id", "lon", "lat").collect()
    assigned = {r.line_id: r.cluster for r in geo.kmeans_assign(spark, sf001).collect()}
    sums = [[0.0, 0.0, 0] for _ in centers]
    cost = 0.0
    for p in pts:
        d = [(p.lon - cx) ** 2 + (p.lat - cy) ** 2 for cx, cy in centers]
        best = d.index(min(d))
        assert assigned[p.line_id] == best
        sums[best][0] += p.lon
        sums[best][1] += p.lat
        sums[best][2] += 1
        cost += min(d)
    for (cx, cy), (sx, sy, n) in zip(centers, sums):
        assert n > 0
        assert abs(cx - sx / n) <= 0.05 and abs(cy - sy / n) <= 0.05
    wssse = geo.kmeans_cost(spark, sf001).first().wssse
    assert math.isclose(wssse, cost, rel_tol=1e-9)
    run = geo.geo_cluster_run(spark, sf001).agg(F.sum("n_points"), F.sum("wssse")).first()
    assert run[0] == len(pts) and math.isclose(run[1], cost, rel_tol=1e-9)


def test_cluster_report_order(spark, sf001):
    rows = geo.cluster_report(spark, sf001).collect()
    keys = [(r.cluster, r.text.encode("utf-8"), r.line_id) for r in rows]
    assert keys == sorted(keys)
