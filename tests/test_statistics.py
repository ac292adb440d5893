"""Statistics against plain NumPy, on made-up tables."""

from __future__ import annotations

import numpy as np

from arborcast.operators.stats import correlation_matrix


def test_correlations_equal_numpy_with_nulls_constants_and_large_values(spark):
    rng = np.random.default_rng(1)
    table = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) + [0, 5, 1e7]
    gaps = rng.random(300) < 0.1
    rows = [(float(a), None if gap else float(b), float(c), 0.1) for (a, b, c), gap in zip(table, gaps)]
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double, same double"),
                                                               ["a", "b", "c", "same"]).collect()}
    assert len(got) == 16 and all((v is None) == ("same" in k) for k, v in got.items())
    assert abs(got["a", "c"] - np.corrcoef(table.T)[0, 2]) < 1e-9
    b = np.cov(table[~gaps].T)[0, 1] / np.sqrt(table[:, 0].var(ddof=1) * table[~gaps, 1].var(ddof=1))
    assert got["b", "b"] == 1 and abs(got["a", "b"] - b) < 1e-12
