"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["tree_inventory", "dbh_readings", "admin_areas", "raster_grids", "raster_cells"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("arborcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arborcast-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir()}/{t}.parquet')")
    yield con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def assert_frames_match(spark_df, duck_rows, columns, key, digits=6):
    """Compare a Spark result with DuckDB rows on ``columns``, matched by ``key``."""
    got = {}
    for r in spark_df.select(*columns).collect():
        k = tuple(r[c] for c in key)
        assert k not in got, f"duplicate key {k}"
        got[k] = r
    want = {}
    for r in duck_rows:
        rec = dict(zip(columns, r))
        k = tuple(rec[c] for c in key)
        assert k not in want, f"duplicate oracle key {k}"
        want[k] = rec
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    for k, rec in want.items():
        g = got[k]
        for c in columns:
            a, b = _norm(g[c], digits), _norm(rec[c], digits)
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 10 ** (-digits + 1) * max(1.0, abs(b)), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)
