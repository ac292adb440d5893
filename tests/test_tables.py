"""CSV exports read whole and per group."""

from __future__ import annotations

from arborcast.sources.tables import load_trees, read_csv_table, read_keyed


def test_csv_exports_are_stacked_under_the_name_of_their_file(spark, tmp_path):
    for name, rows in {"Acer rubrum": "rmse,1.5\nmae,NA\n", "Tilia 100%+x": "rmse,2.0\n"}.items():
        (tmp_path / f"metrics_{name}.csv").write_text("metric,estimate\n" + rows)
    one = read_csv_table(spark, str(tmp_path / "metrics_Acer rubrum.csv"), "metric string, estimate double")
    assert sorted(map(tuple, one.collect())) == [("mae", None), ("rmse", 1.5)]
    rows = read_keyed(spark, f"{tmp_path}/metrics_*.csv", r"metrics_(.*)\.csv", "species").collect()
    assert {(r.species, r.metric, r.estimate) for r in rows} == {
        ("Acer rubrum", "rmse", 1.5), ("Acer rubrum", "mae", None), ("Tilia 100%+x", "rmse", 2.0)}


def test_trees_are_told_apart_without_sorting_them(spark, tmp_path):
    # Made-up trees; the first one was sent twice.
    rows = [(1, "Acer rubrum", 10.0), (1, "Acer rubrum", 10.0), (2, None, float("nan"))]
    spark.createDataFrame(rows, "record_id long, species string, dbh_cm double").write.parquet(f"{tmp_path}/tree_inventory.parquet")
    trees = load_trees(spark, str(tmp_path))
    assert sorted(map(tuple, trees.collect())) == [(1, "Acer rubrum", 10.0), (2, None, None)]
    assert "Sort" not in trees._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, load_trees(spark, str(tmp_path), ["record_id", "dbh_cm"]).collect())) == [(1, 10.0), (2, None)]
