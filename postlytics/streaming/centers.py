"""Location clusters that follow a stream of geo lines.

Lines come in numbered batches.  The first batch is clustered by k-means.  Every later one moves
the centers toward its points, while older points lose weight.  Only the k
centers pass from batch to batch, and all batches of a delivery are worked on together.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators import clustering
from postlytics.sources.geo import load_geo_posts

FORGET = 0.9  # weight that a center keeps from batch to batch
CENTERS = "batch bigint, cluster int, lon double, lat double, weight double"


class Center(NamedTuple):
    lon: float
    lat: float
    weight: float


def _moved(centers: list[Center], sums: dict, forget: float) -> list[Center]:
    """The centers after a batch whose points have these ``sums`` (``n, lon, lat`` by cluster)."""
    moved = []
    for i, c in enumerate(centers):
        old = forget * c.weight
        if i in sums:
            n, lon, lat = sums[i].n, sums[i].lon, sums[i].lat
            moved.append(Center((old * c.lon + lon) / (old + n), (old * c.lat + lat) / (old + n), old + n))
        else:
            moved.append(Center(c.lon, c.lat, old))
    return moved


def _sums() -> list[Column]:
    return [F.count("*").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat")]


def move_centers(points: DataFrame, centers: list[Center], forget: float = FORGET) -> list[Center]:
    """The centers after one batch of points (``lon, lat``)."""
    placed = clustering.assign(points, [(c.lon, c.lat) for c in centers])
    return _moved(centers, {r.cluster: r for r in placed.groupBy("cluster").agg(*_sums()).collect()}, forget)


def move_through(points: DataFrame, batches: list[int], centers: list[Center], forget: float = FORGET) -> list[list[Center]]:
    """The centers after each of ``batches``, in order, for ``points`` with their ``batch``.

    All batches place their points in one pass, by the centers that they are supposed to start from.  The
    sums of the clusters then tell where the centers really go, and the points are placed again, until none changes
    its cluster.  The first open batch always starts from its true centers, so every pass settles one at
    least; as centers move little from batch to batch, a few passes settle all.
    """
    spark = points.sparkSession
    schema = "batch bigint, now array<struct<lon double, lat double>>, was array<struct<lon double, lat double>>"
    start, used, sums = [centers] * len(batches), [None] * len(batches), [{}] * len(batches)
    after, settled = [centers] * len(batches), 0

    def nearest(name: str) -> Column:
        places = [(F.col(name)[i]["lon"], F.col(name)[i]["lat"]) for i in range(len(centers))]
        return clustering.nearest_cluster(places, F.col("lon"), F.col("lat"))

    while settled < len(batches):
        table = [(batches[i], *([c[:2] for c in s] if s else None for s in (start[i], used[i]))) for i in range(settled, len(batches))]
        placed = points.join(F.broadcast(spark.createDataFrame(table, schema)), "batch").select("batch", "lon", "lat", nearest("now").alias("cluster"), nearest("was").alias("old"))
        other = F.max(~F.col("cluster").eqNullSafe(F.col("old"))).alias("other")
        found: dict[int, dict] = {}
        for r in placed.groupBy("batch", "cluster").agg(*_sums(), other).collect():
            found.setdefault(r.batch, {})[r.cluster] = r
        changed = [i for i in range(settled, len(batches)) if any(r.other for r in found[batches[i]].values())]
        for i in changed:
            sums[i] = found[batches[i]]
        used[settled:] = start[settled:]
        for i in range(settled, len(batches)):
            start[i] = after[i - 1] if i else centers
            after[i] = _moved(start[i], sums[i], forget)
        settled = changed[0] + 1 if changed else len(batches)
    return after


def first_centers(points: DataFrame, k: int) -> list[Center]:
    """K-means centers of the first batch; each weighs its number of points."""
    found = clustering.fit_centers(points, k)
    return move_centers(points, [Center(*c, 0.0) for c in found])


def follow_batches(lines: DataFrame, number: Column, last: list, k: int = 4, forget: float = FORGET) -> list[tuple]:
    """Rows of ``CENTERS`` for every batch in ``lines`` after that of the rows ``last``."""
    points = load_geo_posts(lines).select("line_id", number.alias("batch"), "lon", "lat").persist()
    centers = [Center(r.lon, r.lat, r.weight) for r in last]
    after = []
    try:
        batches = [r.batch for r in points.select("batch").distinct().orderBy("batch").collect()]
        if last:
            batches = [b for b in batches if b > last[0].batch]  # the others are delivered again
        elif batches:
            # K-means starts from points drawn by place; in line order the draw doesn't depend on how the lines were delivered.
            first = points.where(F.col("batch") == batches[0]).repartitionByRange("line_id").sortWithinPartitions("line_id")
            centers = first_centers(first, k)
            after = [centers]
        after += move_through(points, batches[len(after):], centers, forget)
    finally:
        points.unpersist()
    return [(batch, i, *c) for batch, found in zip(batches, after, strict=True) for i, c in enumerate(found)]


def start_following_centers(
    lines: DataFrame, out: str, checkpoint: str, number: Column, k: int = 4, forget: float = FORGET, trigger: dict | None = None
) -> StreamingQuery:
    """Write the centers after every batch to ``<out>/centers``.

    ``number`` tells the batch of a line; a delivery brings whole batches.  The last centers are also written by
    themselves, so a restarted job goes on from them and a repeated micro-batch replaces its own results.
    """

    def write(micro: DataFrame, micro_id: int) -> None:
        spark: SparkSession = micro.sparkSession
        last = spark.read.schema(CENTERS).parquet(f"{out}/last/batch_id={micro_id - 1}").orderBy("cluster").collect() if micro_id else []
        rows = follow_batches(micro, number, last, k, forget)
        newest = [r for r in rows if r[0] == rows[-1][0]] or [tuple(r) for r in last]
        for name, table in (("centers", rows), ("last", newest)):
            spark.createDataFrame(table, CENTERS).coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}/batch_id={micro_id}")

    return lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).foreachBatch(write).start()
