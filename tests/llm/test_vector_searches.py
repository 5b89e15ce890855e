"""Exact vector searches against plain versions, with small blocks and groups so that work is split."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, vector_search, voronoi_join

SCHEMA = "vec_id long, label int, embedding array<{}>, score string, cell string"


def made_up_vectors(seed, clustered, large):
    """Vectors with ties, repeats, zeros and unusable rows."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(260, 6)) * 0.1 + (rng.integers(0, 4, (260, 1)) * np.eye(6)[rng.integers(0, 6, 260)] if clustered else 0)
    points[40:80] = points[0]
    points[100:110] = 0
    rows = [(i, int(rng.integers(0, 3)), (p * large).tolist(), "own", "own") for i, p in enumerate(points)]
    rows[3] = (3, 1, None, "own", "own")
    rows[4] = (4, 1, [float("nan")] * 6, "own", "own")
    rows[6] = (6, None, *rows[6][2:])
    rows[7] = (7, 1, [1.0, 2.0], "own", "own")
    rows[8] = (8, 1, [None] * 6, "own", "own")
    return rows + rows[20:25]


def plain_rows(rows):
    usable = {r[0]: r for r in rows if r[2] and len(r[2]) == 6 and None not in r[2] and np.isfinite(r[2]).all()}
    return {i: (r[1], [int(np.floor(256 * x)) for x in r[2]]) for i, r in usable.items()}


def ranked(rows, query):
    score = {i: sum(a * b for a, b in zip(rows[query][1], v)) for i, (_, v) in rows.items() if i != query}
    return sorted(score.items(), key=lambda s: (-s[1], s[0]))


@pytest.fixture()
def small_tasks(monkeypatch):
    for name, value in (("BLOCK_VALUES", 400), ("TILE_ROWS", 16), ("TILE_QUERIES", 3)):
        monkeypatch.setattr(vector_search, name, value)


@pytest.mark.parametrize("clustered, kind, large", [(False, "float", 1.0), (True, "double", 1.0), (True, "double", 1e5)])
def test_voronoi_join_equals_a_plain_search(spark, small_tasks, clustered, kind, large):
    rows = [(i, lab, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *r) for i, lab, v, *r in made_up_vectors(1, clustered, large)]
    out = voronoi_join.best_rows(
        spark.createDataFrame(rows, SCHEMA.format(kind)), F.col("vec_id") % 9 == 0, k=4, group_queries=5, cell_queries=3
    )
    plain = plain_rows(rows)
    want = {(q, n, i, s) for q in plain if q % 9 == 0 for n, (i, s) in enumerate(ranked(plain, q)[:4], 1)}
    assert sorted(map(tuple, out.collect())) == sorted(want)


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_equal_a_plain_search(spark, small_tasks, clustered):
    rows = made_up_vectors(2, clustered, 1.0)
    table = spark.createDataFrame(rows, SCHEMA.format("double"))
    out = hard_negatives.hard_negatives(table, F.col("vec_id") % 7 == 0, 3, 4, group_queries=5, cell_queries=3)
    plain = {i: r for i, r in plain_rows(rows).items() if r[0] is not None}
    want = []
    for anchor in (i for i in plain if i % 7 == 0):
        order = ranked(plain, anchor)
        for positive, high in [r for r in order if plain[r[0]][0] == plain[anchor][0]][:3]:
            below = [r for r in order if plain[r[0]][0] != plain[anchor][0] and 80 * high <= 100 * r[1] <= 100 * high]
            want += [(anchor, positive, n, i, high, s) for n, (i, s) in enumerate(below[:4], 1)]
    assert want and sorted(map(tuple, out.collect())) == sorted(want)


def test_tables_without_usable_rows_give_no_rows(spark):
    table = spark.createDataFrame([(1, 1, None, "", ""), (2, 1, [float("inf")], "", "")], SCHEMA.format("double"))
    for vectors in (table, table.limit(0)):
        assert voronoi_join.best_rows(vectors, F.lit(True)).collect() == []
        assert hard_negatives.hard_negatives(vectors, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, 1, [1.0], "", "")], SCHEMA.format("double"))
    assert voronoi_join.best_rows(alone, F.lit(True)).collect() == []


def test_scores_beyond_a_long_count_as_its_limit():
    big = np.array([[2.0**40, 2.0**40], [1.0, 0.0]])
    assert vector_search.products(big, big).tolist() == [[2**63 - 1, 2**40], [2**40, 1]]


def test_cells_are_dealt_into_bounded_groups():
    counts = np.array([25, 3, 4, 0, 6, 10])
    parts, first, groups = vector_search.deal_cells(counts, np.abs(np.subtract.outer(np.arange(6), np.arange(6))), 10)
    assert parts.tolist() == [3, 1, 1, 1, 1, 1] and groups == 6
    held = np.bincount(first[[1, 2, 4, 5]], weights=counts[[1, 2, 4, 5]], minlength=groups)
    assert held.max() <= 10 and first[[1, 2, 4, 5]].min() >= 3
