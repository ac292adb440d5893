"""Zonal values round points inside and outside a small raster."""

from __future__ import annotations

import tracemalloc

import numpy as np

from arborcast.operators import raster
from arborcast.operators.discs import disc_means


def test_points_outside_the_raster_have_a_row_without_value(spark):
    points = spark.createDataFrame([(1, -72.68, 44.92), (2, 10.0, 10.0), (3, None, 44.9)], "record_id long, x double, y double")
    cells = spark.createDataFrame([(i, j, 5.0) for i in range(4) for j in range(4)], "ix int, iy int, value double")
    grid = raster.Grid(-72.70, 44.90, 0.01, 4, 4)
    assert {tuple(r) for r in raster.zonal_mean(points, cells, grid, 250.0).collect()} == {(1, 5.0), (2, None)}
    assert {tuple(r) for r in raster.zonal_mode(points, cells, grid, 250.0).collect()} == {(1, 5), (2, None)}


def test_cells_of_a_disc_are_not_joined_one_by_one(spark):
    points = spark.createDataFrame([(1, -72.68, 44.92)], "record_id long, x double, y double")
    cells = spark.createDataFrame([(i, j, float(i)) for i in range(400) for j in range(400)], "ix int, iy int, value double")
    values = raster.zonal_mean(points, cells, raster.Grid(-72.70, 44.90, 0.0001, 400, 400), 250.0)
    assert abs(values.first().value - 199.5) < 1
    assert "CoGroup" in values._jdf.queryExecution().toString()


def test_the_code_of_a_fine_raster_that_covers_most_of_a_disc_wins(spark):
    points = spark.createDataFrame([(1, -72.6805, 44.92)], "record_id long, x double, y double")
    cells = spark.createDataFrame([(i, j, 7 if i < 200 else 9) for i in range(400) for j in range(400)], "ix int, iy int, value int")
    codes = raster.zonal_mode(points, cells, raster.Grid(-72.70, 44.90, 0.0001, 400, 400), 250.0)
    assert codes.first().code == 7
    assert "CoGroup" in codes._jdf.queryExecution().toString()


def test_cells_of_a_disc_end_at_the_grid_and_come_without_code_for_each_cell(spark):
    points = spark.createDataFrame([(1, 0.0005, 45.0005), (2, None, 45.0), (3, 9.0, 9.0)], "record_id long, x double, y double")
    cells = raster.disc_cells(points, raster.Grid(0.0, 45.0, 0.001, 3, 2), 250.0)
    found = {(r.record_id, r.ix, r.iy): r.share for r in cells.collect()}
    assert found.keys() == {(1, i, j) for i in range(3) for j in range(2)}
    assert abs(found[1, 0, 0] - 1) < 1e-12 and 0 < found[1, 2, 1] < found[1, 1, 1] <= 1 + 1e-12
    assert "MapInArrow" in cells._jdf.queryExecution().toString()


def test_means_of_many_bands_are_summed_without_copying_the_values():
    rng = np.random.default_rng(4)
    share, values = rng.random((500, 4, 5)), rng.random((500, 4, 5, 19))
    tracemalloc.start()
    means = disc_means(share, values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(means[7, 3], np.average(values[7, :, :, 3], weights=share[7])) and peak < values.nbytes
    values[7, 1, 2, 3], values[8, :, :, 0] = np.nan, np.nan
    gaps = disc_means(share, values)
    there = ~np.isnan(values[7, :, :, 3])
    assert np.isclose(gaps[7, 3], np.average(values[7, :, :, 3][there], weights=share[7][there])) and np.isnan(gaps[8, 0])
    assert np.allclose(gaps[9], means[9])
