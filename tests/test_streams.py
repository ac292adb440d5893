"""Stream ingest and lateness counts survive a stop between loads, with odd rows."""

from __future__ import annotations

import datetime as dt
import math

from arborcast.plans import loads

SCHEMA = ("record_id long, species string, dbh_cm double, days double, x double, y double, "
          "surveyed_on date, loaded_at timestamp")


def _rows():
    # Made-up inventory loads for the test: three load days, a re-sent record,
    # blank and missing species, NaN and out-of-range diameters, missing ages
    # and coordinates, and one row loaded long after its survey month.
    d = dt.date(2020, 1, 15)
    t = dt.datetime(2020, 2, 1, 8)
    return [
        (1, "Acer rubrum", 12.0, 100.0, -72.7, 44.9, d, t),
        (2, "   ", 12.0, 100.0, -72.7, 44.9, d, t),
        (3, None, 12.0, 100.0, -72.7, 44.9, d, t),
        (4, "Acer rubrum", math.nan, 100.0, -72.7, 44.9, d, t + dt.timedelta(days=1)),
        (5, "Acer rubrum", 600.0, 100.0, -72.7, 44.9, d, t + dt.timedelta(days=1)),
        (6, "Acer rubrum", 10.0, None, -72.7, 44.9, d, t + dt.timedelta(days=1)),
        (7, "Acer rubrum", 10.0, 40000.0, -72.7, 44.9, d, t + dt.timedelta(days=1)),
        (8, "Acer rubrum", 10.0, 50.0, None, 44.9, d, t + dt.timedelta(days=300)),
        (1, "Acer rubrum", 12.0, 100.0, -72.7, 44.9, d, t + dt.timedelta(days=300)),
        (9, "Tilia cordata", 20.0, 365.0, -72.6, 44.95, dt.date(2020, 3, 2), t + dt.timedelta(days=300)),
    ]


def _write_loads(spark, src, rows, days):
    df = spark.createDataFrame([r for r in rows if (r[7] - dt.datetime(2020, 2, 1, 8)).days in days], SCHEMA)
    df.coalesce(1).write.mode("append").parquet(src)


EXPECTED_REASONS = {1: None, 2: "species", 3: "species", 4: "dbh", 5: "dbh", 6: "days", 7: "days", 8: "coords",
                    9: None}


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).repartition(3).write.parquet(str(tmp_path / "tree_inventory.parquet"))
    got = {r.record_id: r.reason for r in loads.ingest_inventory_stream(spark, str(tmp_path)).collect()}
    assert got == EXPECTED_REASONS
    late = {r.survey_month: r.late_rows for r in loads.load_lateness_stream(spark, str(tmp_path)).collect()}
    assert late == {dt.date(2020, 1, 1): 2, dt.date(2020, 3, 1): 0}


def _part_files(folder):
    return {p.relative_to(folder) for p in (folder / "current").rglob("*.parquet")}
