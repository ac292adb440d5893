"""Hand-worked cases for the forecast arithmetic, metrics, flags, name matching and zonal statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborcast.operators import  raster, stats
from arborcast.operators.raster import Grid


def test_regression_metrics_worked_case(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 3.0), ("a", 3.0, 4.0)], "g string, y double, p double")
    r = stats.regression_metrics(df, ["g"], "y", "p").first()
    assert (r.n, r.rmse, r.mae) == (3, 1.0, 1.0)
    assert r.rsq == pytest.approx(1.0)
    assert r.ccc == pytest.approx(2 / 3)


@pytest.mark.parametrize("means,expected", [([5, 9, 7], False), ([7, 9, 5], True), ([9, 5, 5], False), ([5], True)])
def test_inversion_flag_examples(spark, means, expected):
    bins = spark.createDataFrame([("a", (i + 1) * 365, float(m)) for i, m in enumerate(means)],
                                 "species string, bin long, mean_dbh double")
    assert stats.inversion_flag(bins).first().minmax_dif is expected


def test_zonal_statistics_at_a_cell_corner(spark):
    grid = Grid(0.0, 0.0, 0.01, 2, 2)
    pts = spark.createDataFrame([(1, 0.01, 0.01)], "record_id long, x double, y double")
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 0, 2.0), (0, 1, 3.0)], "ix long, iy long, value double")
    assert raster.zonal_mean(pts, cells, grid, 100.0).first().value == pytest.approx(2.0)
    assert raster.zonal_mode(pts, cells, grid, 100.0).first().code == 3


def test_disc_shares_sum_to_disc_area(spark):
    grid = Grid(0.0, 45.0, 0.001, 100, 100)
    pts = spark.createDataFrame([(1, 0.05, 45.05)], "record_id long, x double, y double")
    shares = raster.disc_cells(pts, grid, 250.0).agg(F.sum("share")).first()[0]
    import math
    m_lat = 111132.954 - 559.822 * math.cos(2 * math.radians(45.05)) + 1.175 * math.cos(4 * math.radians(45.05))
    cell_area = 0.001 * 0.001 * m_lat * (111412.84 * math.cos(math.radians(45.05)))
    assert shares == pytest.approx(math.pi * 250.0 ** 2 / cell_area, rel=2e-3)
