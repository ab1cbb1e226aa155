"""The vector index on clustered, equal and odd vectors made up for the tests."""

import numpy as np
import pytest

from netscope.llm import nearest

RANDOM = np.random.default_rng(5)


def clustered(n, clusters=40, width=32):
    centres = RANDOM.normal(size=(clusters, width))
    return centres[np.arange(n) % clusters] + 0.2 * RANDOM.normal(size=(n, width))


def table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def best(vectors, q, k):
    scores = (vectors * vectors[q]).sum(axis=1)
    scores[q] = -np.inf
    return np.lexsort([np.arange(len(vectors)), -scores])[:k].tolist()


def test_few_vectors_of_clustered_data_are_verified():
    vectors = clustered(8000)
    vectors /= np.sqrt((vectors ** 2).sum(axis=1))[:, None]
    directions = np.random.default_rng(1).normal(size=(33, nearest.DIMENSIONS))
    index = nearest.ProjectedIndex(np.arange(8000), vectors, nearest.Projection(directions, 1.0, nearest.chi_square_quantile(0.9)))
    hits = sum(len(set(index.search(vectors[q], 10, but=q)[0]) & set(best(vectors, q, 10))) for q in range(0, 8000, 80))
    assert hits >= 0.9 * 1000
    assert index.verified < 0.2 * 100 * 8000


@pytest.mark.parametrize("queries", [4096, 7])
def test_cells_and_tasks_lose_no_neighbour(spark, monkeypatch, queries):
    monkeypatch.setattr(nearest, "CELL_VECTORS", 300)
    monkeypatch.setattr(nearest, "TASK_QUERIES", queries)
    vectors = clustered(2000)
    rows = table(spark, vectors)
    got = {}
    for r in nearest.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=10, certainty=0.95).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert all([rank for rank, _ in sorted(rows)] == list(range(1, 11)) for rows in got.values())
    assert sum(len({v for _, v in rows} & set(best(vectors, q, 10))) for q, rows in got.items()) >= 0.9 * 1000


def test_equal_vectors_come_by_id(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_VECTORS", 100)
    vectors = np.concatenate([np.tile(RANDOM.normal(size=(1, 24)), (600, 1)), RANDOM.normal(size=(50, 24)) / 9])
    rows = table(spark, vectors)
    got = nearest.nearest_vectors(rows, rows.where("vec_id in (3, 599)"), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 4, 5, 0, 1, 2, 3, 4]


def test_fewer_vectors_than_asked_for(spark):
    rows = table(spark, np.eye(3))
    got = nearest.nearest_vectors(rows, rows.unionByName(rows), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
