"""Worked cases of the name clean-up, the forecast reports and the per-species files."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from arborcast.plans import ages, replanting, species_files


def test_equally_favoured_species_share_a_rank(spark):
    points = spark.createDataFrame([("a", 1, 0.5), ("a", 1, -0.5), ("b", 1, 0.1), ("b", 1, None), ("c", 1, 0.0), ("c", 1, -0.2),
                                    ("c", 2, -1.0)], "species string, area_id long, diff double")
    got = {(r.species, r.area_id): (r.points, r.favoured, r.stressed, r.mean_diff, r["rank"])
           for r in replanting.rank_replanting(points).collect()}
    assert got == {("a", 1): (2, 1, 1, 0.0, 1), ("b", 1): (2, 1, 0, 0.1, 1), ("c", 1): (2, 0, 1, -0.1, 3), ("c", 2): (1, 0, 1, -1.0, 1)}


def test_species_files_bring_back_names_and_numbers_unchanged(spark, tmp_path):
    names = ["Acer 'Elsrijk'", "acer 'elsrijk'", "Tilia  x/europaea", "Érable à sucre", "100%=a", "S" * 400, "NA", "7"]
    df = spark.createDataFrame([(n, y, v) for i, n in enumerate(names) for y, v in ((0, 0.1 + i / 3), (1, None))],
                               "species string, year long, increment double")
    species_files.write_species_csv(df, str(tmp_path / "files"))
    assert len(list((tmp_path / "files").rglob("*.csv"))) == len(names)
    listed = df.select(species_files.partition_value("species").alias("file"), "species").distinct()
    back = species_files.read_species_csv(spark, str(tmp_path / "files"), "year long, increment double", listed)
    assert sorted(map(str, back.select("species", "year", "increment").collect())) == sorted(map(str, df.collect()))


def test_ages_are_read_off_the_curve(spark):
    day, curve = dt.date(2020, 1, 1), [(3000.0, 10.0), (4000.0, 20.0), (5000.0, 15.0), (6000.0, 30.0)]
    curves = spark.createDataFrame([("Acer", d, v, v - 5, v + 5) for d, v in curve] + [("Tilia", 3000.0, 5.0, None, None)],
                                   "species string, days double, fit double, lower double, upper double")
    rows = [(1, "Acer", 15.0, None, None), (2, "Acer", 25.0, -4.0, None), (3, "Acer", 5.0, 40_000.0, None), (4, "Acer", 99.0, None, None),
            (5, "Acer", 15.0, 100.0, None), (6, "Acer", 15.0, None, dt.date(2010, 1, 1)), (7, "Acer", 15.0, 9.0, dt.date(2021, 1, 1)),
            (8, "Quercus", 15.0, None, None), (9, "Tilia", 4.0, None, None), (10, "Acer", 600.0, None, None)]
    trees = spark.createDataFrame([(*r, day) for r in rows], "record_id long, species string, dbh_cm double, days double, planted_on date, surveyed_on date")
    got = {r.record_id: tuple(r)[3:] for r in ages.estimate_ages(trees, curves, 1000.0).collect()}
    assert got == {1: pytest.approx((2500.0, 2000.0, 3000.0)), 2: pytest.approx((4000 + 2000 / 3, 3000.0, 5000.0)), 3: pytest.approx((2000.0, 2000.0, 2000.0)),
                   4: (None, None, None), 7: pytest.approx((2500.0, 2000.0, 3000.0)), 9: (2000.0, None, None)}


def test_zones_join_cells_that_share_an_edge(spark):
    # 1 favoured, 2 stressed, . without change; the first line is the northernmost.
    plan = ["11.2", "..12", "1122", "1..."]
    rows = [("Acer", x, 3 - y, float(x), float(3 - y), 10.0, 10.0 + {"1": 1, "2": -1, ".": 0}[c]) for y, line in enumerate(plan) for x, c in enumerate(line)]
    points = spark.createDataFrame(rows, "species string, ix long, iy long, cx double, cy double, current double, future double")
    zones: dict = {}
    for r in replanting.map_zones(points).collect():
        zones.setdefault((r.effect, r.zone.ix, r.zone.iy), set()).add((r.ix, r.iy))
    assert zones == {("favoured", 0, 0): {(0, 0), (0, 1), (1, 1)}, ("favoured", 2, 2): {(2, 2)}, ("favoured", 0, 3): {(0, 3), (1, 3)},
                     ("stressed", 2, 1): {(2, 1), (3, 1), (3, 2), (3, 3)}}
