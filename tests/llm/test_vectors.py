"""Vector clusters and neighbour search against plain versions, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from arborcast.llm import proximity_graph
from arborcast.llm.neighbours import build_index, find_neighbours
from arborcast.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance string, id string"


def vectors(n: int, size: int, seed: int) -> list[list[float]]:
    rng = random.Random(seed)
    return [[rng.choice([-1, 0, 1]) * rng.random() for _ in range(size)] for _ in range(n)]


def plain_clusters(rows: dict[int, list[float]], k: int, rounds: int) -> dict[int, tuple[int, int]]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            own = [whole[i] for i, (_, c) in found.items() if c == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (c, d) for i, (d, c) in assign().items()}


def test_clusters_equal_a_plain_version(spark):
    values = [[float(np.float32(x)) for x in v] for v in vectors(120, 4, 1)]
    values[7] = values[8] = values[9]  # ties
    rows = dict(enumerate(values))
    odd = [(500, None), (501, []), (502, [0.0] * 3), (503, [0.0, None, 0.0, 0.0]), (504, [float("nan")] * 4),
           (505, [float("inf"), 0.0, 0.0, 0.0]), (506, [3e38, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "x", "y", "z") for i, v in [*rows.items(), *odd]], SCHEMA).repartition(5)
    got = cluster_vectors(table, dimensions=4, clusters=6, rounds=3, pivots=3).collect()
    want = plain_clusters(rows, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)


def test_clusters_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 1, "", "", ""), (1, [0.5, 0.5], 1, "", "", ""), (None, [0.0, 1.0], 1, "", "", "")], SCHEMA)
    got = cluster_vectors(table, dimensions=2)
    assert sorted(r.distance for r in got.collect()) == [0, 0, 0]
    assert cluster_vectors(table.limit(0), dimensions=2).collect() == []


def plain_neighbours(rows: list[tuple[int, list[float]]], most: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for i, v in rows:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i)
        out[i] = [(j, -s) for s, j in scores[:most]]
    return out


def test_neighbours_equal_a_plain_search(spark, tmp_path):
    rows = [(i, [float(np.float32(x)) or 0.5 for x in v]) for i, v in enumerate(vectors(300, 6, 2))]
    rows += [(i, rows[0][1]) for i in range(300, 340)]  # copies
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (None, [1.0] * 6), (904, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1, "x", "y", "z") for i, v in [*rows, *odd, rows[5]]], SCHEMA).repartition(4)
    index = build_index(table, str(tmp_path / "index"), most=5, shard_rows=100)
    assert index.select("shard").distinct().count() > 2
    got: dict = {}
    for r in find_neighbours(index, table, most=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    want = {i: [(j, round(s, 9)) for j, s in found] for i, found in plain_neighbours(rows, 5).items()}
    assert got == want


def test_neighbours_of_few_and_no_vectors(spark, tmp_path):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1, "", "", ""), (2, [1.0, 0.0], 1, "", "", "")], SCHEMA)
    found = find_neighbours(build_index(table, str(tmp_path / "two")), table).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    empty = table.limit(0)
    assert find_neighbours(build_index(empty, str(tmp_path / "none")), empty).collect() == []


def test_searches_leave_a_cluster_of_near_copies():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:800] = x[0] + rng.normal(size=(800, 32)).astype(np.float32) * 0.01
    links, start = proximity_graph.build(x, 24, 48, 1.2)
    queries = np.arange(0, 3000, 20)
    found = proximity_graph.search(x, links, start, x[queries], 100)[:, :10]
    near = np.argsort(((x[queries, None] - x[None]) ** 2).sum(2), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, near)]) > 0.95
