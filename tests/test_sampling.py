"""Draws by seeded hash against a plain sort, with groups cut into many small cells."""

from __future__ import annotations

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from arborcast.operators import sampling


@pytest.mark.parametrize("cell_rows", [3, 4000])
def test_first_rows_and_ranks_by_hash_equal_a_plain_sort(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(sampling, "CELL_ROWS", cell_rows)
    keys = {"a": [*range(100), 7, 7, 7], "b": [200, 201], "c": list(range(300, 317))}
    rows = spark.createDataFrame([(g, k) for g, ks in keys.items() for k in ks], "g string, k long")
    order = {g: sorted(ks, key=lambda k: (md5(f"42|{k}".encode()).hexdigest(), k)) for g, ks in keys.items()}
    for take in (0, 1, 16, 50, 1000):
        found = sampling.first_by_hash(rows, ["g"], ["k"], F.lit(take)).collect()
        assert sorted((r.g, r.k) for r in found if r["first"]) == sorted((g, k) for g, ks in order.items() for k in ks[:take])
        assert len(found) == rows.count()
    ranked = sampling.hash_rank(rows, ["g"], ["k"]).orderBy("g", "rank").collect()
    assert [(r.g, r.k, r["rank"], r.group_n) for r in ranked] == [
        (g, k, n, len(ks)) for g, ks in order.items() for n, k in enumerate(ks, 1)]
