"""Training-table cleaning steps against DuckDB and worked cases."""

from __future__ import annotations

from conftest import assert_frames_match, sf_dir

from arborcast.operators import clean
from arborcast.plans import training


def test_training_table_matches_sql(spark, duck):
    got = training.build_training_table(spark, sf_dir())
    want = duck.execute(training.TRAINING_TABLE_SQL).fetchall()
    assert len(want) > 1000
    assert_frames_match(got, want, ["record_id", "species", "dbh_cm", "days"], ["record_id"])


def test_filter_plausible_worked_case(spark):
    df = spark.createDataFrame(
        [(1, "a", 5.1, 0.0), (2, "a", 5.0, 0.0), (3, "a", 2.94, 10.0), (4, "a", 2.96, 10.0), (5, "a", None, 3.0)],
        "record_id long, species string, dbh_cm double, days double")
    rows = sorted((r.days, r.dbh_cm) for r in clean.filter_plausible(df).collect())
    assert rows == [(2920.0, 5.0), (2930.0, 3.0)]


def test_trim_residuals_starts_at_fifty_rows(spark):
    rows = []
    for size, name in [(49, "a b"), (50, "c d")]:
        for i in range(size):
            y = 10.0 + i * 0.1 + (40.0 if i == 7 else 0.0)
            rows.append((len(rows), name, y, float(i * 100)))
    df = spark.createDataFrame(rows, "record_id long, species string, dbh_cm double, days double")
    kept = clean.trim_residuals(df).groupBy("species").count().collect()
    counts = {r.species: r["count"] for r in kept}
    assert counts["a b"] == 49
    assert counts["c d"] == 49


def test_species_names_need_two_words(spark):
    rows = [(i, "Acer" if i < 150 else "Acer  rubrum", 10.0, 100.0) for i in range(300)]
    df = spark.createDataFrame(rows, "record_id long, species string, dbh_cm double, days double")
    kept = {r.species for r in clean.filter_species_names(df).select("species").distinct().collect()}
    assert kept == {"Acer  rubrum"}


def test_dedupe_coords_nulls_compare_equal(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0), (3, None, None), (4, None, None)],
                               "record_id long, x double, y double")
    kept = sorted(r.record_id for r in clean.dedupe_coords(df).collect())
    assert kept == [1, 3]
