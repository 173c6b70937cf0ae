"""Places where posts crowd, found by density, with scattered posts left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.plans.geo import load_geo_posts
from postlytics.session import run_folder

CELL = 5.0  # degrees
DENSE = 0.001  # of all points

Cell = tuple[int, int]


def touching_groups(cells: set[Cell]) -> list[list[Cell]]:
    """Cells grouped so that those which touch, at a corner too, are together."""
    left, groups = set(cells), []
    while left:
        group = [left.pop()]
        for x, y in group:  # grows while it is read
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            group += near
        groups.append(sorted(group))
    return groups


def find_places(points: DataFrame, out: str, cell: float = CELL, dense: float = DENSE) -> DataFrame:
    """``place, n_points, n_cells, lon, lat`` of ``points`` (``lon, lat`` and other columns).

    Points are counted in a grid.  Cells with at least the share ``dense`` of all points are
    joined to places if they touch.  There are ``1 / dense`` such cells at most, so these alone are joined on
    the driver.  Every point is written with its place, or null, to ``<out>/points``, and the places to ``<out>/places``.
    """
    spark = points.sparkSession
    x, y = (F.floor(F.col(c) / cell).alias(name) for c, name in (("lon", "x"), ("lat", "y")))
    counted = points.groupBy(x, y).agg(F.count("*").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))
    total = points.count()
    crowded = {(r.x, r.y): r for r in counted.where(F.col("n") / F.lit(max(total, 1)) >= dense).collect()}
    groups = sorted(touching_groups({*crowded}), key=lambda g: (-sum(crowded[c].n for c in g), g[0]))
    places, homes = [], []
    for number, group in enumerate(groups, 1):
        n = sum(crowded[c].n for c in group)
        places.append((number, n, len(group), sum(crowded[c].lon for c in group) / n, sum(crowded[c].lat for c in group) / n))
        homes += [(*c, number) for c in group]
    spark.createDataFrame(places, "place int, n_points long, n_cells long, lon double, lat double").write.parquet(f"{out}/places")
    known = spark.createDataFrame(homes, "x long, y long, place int")
    kept = points.drop("place").select("*", x, y).join(F.broadcast(known), ["x", "y"], "left")
    kept.drop("x", "y").write.parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/places")


def geo_places(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return find_places(load_geo_posts(spark, base), out or run_folder(spark, "geo_places"))
