"""Points, cells and layers over small shapes whose answers follow by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborcast.operators import geo, raster
from arborcast.operators.enrich import LayerSpec, extract_covariates
from arborcast.operators.raster import Grid
from arborcast.plans import layers, spatial

SHAPES = "area_id long, country string, name_1 string, name_2 string, name_3 string, rings array<array<struct<x:double,y:double>>>"
GRIDS = "grid_id long, layer string, tile int, x0 double, y0 double, res double, nx int, ny int, nodata double"
CELLS = "grid_id long, band int, ix int, iy int, value double"


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


@pytest.fixture(scope="module")
def shapes(spark):
    """Area 1 has a hole that area 2 fills in part; area 3 overlaps the east of area 1."""
    return spark.createDataFrame([
        (1, "N", "P", "Town", None, [square(0.0, 0.0, 0.1, 0.1), square(0.04, 0.04, 0.06, 0.06)]),
        (2, "N", "P", "Inner", "East", [square(0.05, 0.04, 0.06, 0.06)]),
        (3, "N", "Q", "Coast", None, [square(0.08, 0.0, 0.2, 0.1)])], SHAPES)


def test_trees_are_placed_with_holes_and_overlaps(spark, shapes):
    trees = spark.createDataFrame([(1, 0.01, 0.01), (2, 0.045, 0.05), (3, 0.055, 0.05), (4, 0.09, 0.05), (5, 0.15, 0.05), (6, 5.0, 5.0),
                                   (7, 0.01, None), (8, 0.01, 0.01)], "record_id long, x double, y double")
    got = {r.record_id: (r.x, r.adm2, r.adm3) for r in spatial.locate_trees(trees, shapes).collect()}
    assert got == {1: (0.01, "Town", None), 2: (None, None, None), 3: (0.055, "Inner", "East"), 4: (0.09, "Town", None),
                   5: (0.15, "Coast", None), 6: (None, None, None), 7: (None, None, None)}


def test_mask_keeps_cells_within_the_margin(spark, shapes):
    area = shapes.where("area_id = 3")  # spans 0.08 to 0.2 east, cells are 0.05 wide, a degree is about 111 km
    grids = spark.createDataFrame([(7, "heat", 1, -0.121, 0.02, 0.05, 8, 1, None)], GRIDS)
    cells = spark.createDataFrame([(7, 1, i, 0, float(i)) for i in range(8)], CELLS)

    def kept(margin_m):
        return sorted(r.ix for r in layers.masked(cells, grids, area, "heat", margin_m).collect())

    assert kept(0.0) == [4, 5, 6]      # 0.079 to 0.229
    assert kept(1000.0) == [3, 4, 5, 6]  # cell 3 ends 110 m west of the area
    assert kept(5000.0) == [3, 4, 5, 6, 7]  # cell 7 starts 3.2 km east of it
    assert kept(6000.0) == [2, 3, 4, 5, 6, 7]  # cell 2 ends 5.7 km west of it


def test_nearest_regrid_over_overlapping_tiles(spark):
    grids = spark.createDataFrame([(1, "zone", 1, 0.0, 0.0, 1.0, 2, 1, None), (2, "zone", 2, 1.0, 0.0, 1.0, 2, 1, None)], GRIDS)
    cells = spark.createDataFrame([(1, 1, 0, 0, 5.0), (1, 1, 1, 0, 3.0), (2, 1, 0, 0, 8.0), (2, 1, 1, 0, 4.0)], CELLS)
    target = Grid(-0.5, 0.0, 0.5, 8, 1)  # centres at -0.25, 0.25, ... 3.25
    for combine, overlap in (("first", 3.0), ("max", 8.0)):
        got = {r.ix: r.value for r in raster.resample_nearest(cells, grids, "zone", target, combine).collect()}
        assert got == {1: 5.0, 2: 5.0, 3: overlap, 4: overlap, 5: 4.0, 6: 4.0}


def test_bilinear_regrid_reproduces_a_plane(spark):
    source = spark.createDataFrame([(i, j, 2.0 * i + 3.0 * j) for i in range(4) for j in range(4)], "ix long, iy long, value double")
    out = raster.resample_bilinear(spark, source, Grid(0.0, 0.0, 1.0, 4, 4), Grid(1.0, 1.0, 0.5, 4, 4)).collect()
    assert len(out) == 16
    for r in out:
        assert r.value == pytest.approx(2.0 * (0.5 + (r.ix + 0.5) / 2) + 3.0 * (0.5 + (r.iy + 0.5) / 2))


def test_covariates_of_two_layers_and_a_tree_outside(spark):
    grids = spark.createDataFrame([(1, "heat", 1, 0.0, 0.0, 0.01, 2, 1, None), (2, "soil", 1, 0.0, 0.0, 0.01, 2, 1, 0.0)], GRIDS)
    cells = spark.createDataFrame([(1, b, i, 0, 10.0 * b + i) for b in (1, 2) for i in (0, 1)]
                                  + [(2, 1, 0, 0, 0.0), (2, 1, 1, 0, 4.0)], CELLS)
    trees = spark.createDataFrame([(1, 0.005, 0.005), (2, 0.01, 0.005), (3, 3.0, 3.0)], "record_id long, x double, y double")
    specs = [LayerSpec("heat", ("warm", "cold")), LayerSpec("soil", ("soil",), kind="categorical", valid_codes=(4,))]
    got = {r.record_id: tuple(r)[1:] for r in extract_covariates(trees, cells, grids, [
        LayerSpec(s.layer, s.columns, s.kind, valid_codes=s.valid_codes, radius_m=250.0) for s in specs]).collect()}
    assert got == {1: (pytest.approx(10.0), pytest.approx(20.0), None), 2: (pytest.approx(10.5), pytest.approx(20.5), 4), 3: (None, None, None)}


def test_clipping_keeps_the_hole(spark, shapes):
    r = geo.clip_polygons(shapes.where("area_id = 1"), (0.0, 0.05, 0.0, 0.1)).first()
    assert r.area_deg2 == pytest.approx(0.05 * 0.1 - 0.01 * 0.02)
    assert (r.xmin, r.xmax) == (0.0, 0.05)


def clipped(spark, rings, box):
    areas = spark.createDataFrame([(1, "N", "P", "Town", None, rings), (2, "N", "P", "Far", None, [square(50.0, 50.0, 51.0, 51.0)])], SHAPES)
    return spatial.aoi_shapes(areas, ["Town", "Far"], box=box)


def test_overlapping_rings_fill_by_the_even_odd_rule(spark):
    r = clipped(spark, [square(0.0, 0.0, 2.0, 2.0), square(1.0, 1.0, 3.0, 3.0)], (-1.0, 4.0, -1.0, 4.0)).collect()
    assert [(x.area_id, x.area_deg2, x.xmin, x.xmax, x.ymin, x.ymax) for x in r] == [(1, pytest.approx(6.0), 0.0, 3.0, 0.0, 3.0)]


def test_a_shape_cut_into_arms_has_no_edge_between_them(spark):
    arms = [(0.0, 0.0), (0.3, 0.0), (0.3, 0.3), (0.2, 0.3), (0.2, 0.1), (0.1, 0.1), (0.1, 0.3), (0.0, 0.3), (0.0, 0.0)]
    shape = clipped(spark, [arms], (-1.0, 1.0, 0.2, 1.0))
    assert shape.first().area_deg2 == pytest.approx(0.02)
    trees = spark.createDataFrame([(1, 0.15, 0.2), (2, 0.05, 0.25), (3, 0.101, 0.25)], "record_id long, x double, y double")
    near = {r.record_id: r.nearest_m for r in spatial.trees_near(trees, shape, 10_000.0).collect()}
    assert near == {1: pytest.approx(5566, abs=5), 2: 0.0, 3: pytest.approx(111, abs=1)}


def test_a_slanting_shape_is_cut_on_all_sides(spark):
    diamond = [(0.0, -2.0), (2.0, 0.0), (0.0, 2.0), (-2.0, 0.0), (0.0, -2.0)]
    r = clipped(spark, [diamond], (-1.5, 1.5, -1.5, 1.5)).first()
    assert r.area_deg2 == pytest.approx(8.0 - 4 * 0.25)  # each corner cut off holds a quarter
    assert (r.xmin, r.xmax, r.ymin, r.ymax) == (-1.5, 1.5, -1.5, 1.5)


def test_rasterised_points_keep_the_last_of_a_cell(spark):
    shapes = spark.createDataFrame([("P", 0.0, 1.0, 0.0, 1.0)], "name_1 string, xmin double, xmax double, ymin double, ymax double")
    points = spark.createDataFrame([("P", 0, 0, 0.1, 0.1, 1.0), ("P", 0, 1, 0.1, 0.3, 2.0), ("P", 1, 0, 0.3, 0.1, 3.0), ("P", 9, 9, 1.5, 0.1, 4.0)],
                                   "name_1 string, ix long, iy long, cx double, cy double, v double")
    got = spatial.rasterize(points, shapes, "v", res=0.5).select("ix", "iy", F.col("value")).collect()
    assert [tuple(r) for r in got] == [(0, 0, 2.0)]
