"""Places by density, against a plain search of touching cells.  All points are made up."""

from postlytics.plans.places import find_places, touching_groups


def test_places(spark, tmp_path):
    points = [(0.5, 0.5)] * 20 + [(1.5, -0.5)] * 10 + [(2.0, 0.0)] * 10 + [(9.5, 9.5)] * 40 + [(5.5, 5.5), (3.0, 3.0)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "line_id long, lon double, lat double")
    found = [tuple(r) for r in find_places(frame, str(tmp_path / "out"), cell=1.0, dense=0.1).orderBy("place").collect()]
    assert found == [(1, 40, 3, (10 + 15 + 20) / 40, (10 - 5 + 0) / 40), (2, 40, 1, 9.5, 9.5)]
    written = spark.read.parquet(str(tmp_path / "out/points"))
    assert written.count() == len(points) and written.where("place is null").count() == 2
    assert find_places(frame.limit(0), str(tmp_path / "none")).count() == 0


def test_touching_cells_share_a_group():
    cells = {(0, 0), (1, 1), (2, 0), (4, 0), (4, 2), (5, 3)}
    assert sorted(touching_groups(cells)) == [[(0, 0), (1, 1), (2, 0)], [(4, 0)], [(4, 2), (5, 3)]]
