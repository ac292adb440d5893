"""Histograms count in arrays, also where a column is constant or empty."""

from arborcast.operators import stats


def planned(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_histograms_shuffle_counts_not_values(spark):
    rows = spark.createDataFrame([(0.0, 5, None), (3.0, 5, None), (None, 5, None)], "a double, b int, c double")
    found = stats.histograms(rows, ["a", "b", "c"], bins=3)
    assert "mapinarrow" in planned(found).lower()
    assert {(r.column, r.bin): r.n for r in found.collect()} == {
        ("a", 1): 1, ("a", 2): 0, ("a", 3): 1, ("b", 1): 3, ("b", 2): 0, ("b", 3): 0}
