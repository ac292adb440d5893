"""Points meet polygons in arrays, also where a coordinate is missing."""

from arborcast.operators import geo


def planned(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_points_meet_polygons_in_arrays(spark):
    square = [[{"x": x, "y": y} for x, y in ((0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0))]]
    areas = spark.createDataFrame([(7, square), (3, square)], "area_id bigint, rings array<array<struct<x: double, y: double>>>")
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.5, 0.5), (3, None, 0.5), (4, 0.5, None)], "id int, x double, y double")
    placed = geo.containing_polygon(points, areas)
    assert "lambdafunction" not in planned(placed)
    assert {r.id: r.area_id for r in placed.collect()} == {1: 3, 2: None, 3: None, 4: None}
    assert {r.id: sorted(r.inside_ids) for r in geo.containing_all(points, areas).collect()} == {1: [3, 7], 2: [], 3: [], 4: []}
