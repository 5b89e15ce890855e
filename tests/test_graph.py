"""Graph jobs and the classifier against brute-force versions."""

import math
import random

import numpy as np
import pytest

from tessera.operators import graph, regression


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def closure_brute_force(edges):
    nodes = {n for e in edges for n in e}
    reach = {n: set() for n in nodes}
    for s, d in set(edges):
        reach[s].add(d)
    changed = True
    while changed:
        changed = False
        for n in nodes:
            new = set().union(*(reach[m] for m in reach[n])) - reach[n] if reach[n] else set()
            if new:
                reach[n] |= new
                changed = True
    return sorted((s, d) for s in reach for d in reach[s])


def pagerank_brute_force(edges, iterations):
    e = sorted(set(edges))
    out = {}
    for s, _ in e:
        out[s] = out.get(s, 0) + 1
    ranks = {s: 1.0 for s in out}
    for _ in range(iterations):
        recv = {}
        for s, d in e:
            if s in ranks:
                recv[d] = recv.get(d, 0.0) + ranks[s] / out[s]
        ranks = {n: 0.15 + 0.85 * v for n, v in recv.items()}
    return ranks


GRAPHS = [
    [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b")],
    [("x", "x"), ("x", "y"), ("y", "z"), ("q", "z")],
    [("h1", "h2"), ("h2", "h1")] + [(f"p{i}", "h1") for i in range(12)] + [("p3", "p4"), ("p4", "p5")],
]


@pytest.mark.parametrize("edges", GRAPHS)
def test_closure_matches_brute_force(spark, edges):
    got = sorted(tuple(r) for r in graph.transitive_closure(edges_df(spark, edges)).collect())
    assert got == closure_brute_force(edges)


def test_closure_cap_is_an_error(spark):
    chain = [(str(i), str(i + 1)) for i in range(6)]
    with pytest.raises(graph.FixpointNotReached):
        graph.transitive_closure(edges_df(spark, chain), max_iterations=2)


@pytest.mark.parametrize("edges", GRAPHS)
def test_pagerank_matches_brute_force(spark, edges):
    got = {r.node: r.rank for r in graph.pagerank(edges_df(spark, edges), 7).collect()}
    want = pagerank_brute_force(edges, 7)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_degree_report(spark):
    edges = [("a", "b"), ("a", "b"), ("a", "a"), ("b", "c")]
    got = {r.page: (r.out_deg, r.in_deg, r.self_link, r.repeats, r.dangling) for r in graph.degree_report(edges_df(spark, edges)).collect()}
    assert got == {"a": (2, 1, True, 1, False), "b": (1, 1, False, 0, False), "c": (0, 1, False, 0, True)}


def test_top_linked_ties_by_page(spark):
    edges = [("a", "x"), ("b", "x"), ("a", "y"), ("b", "y"), ("a", "z"), ("a", "x")]
    got = [(r.pos, r.page, r.in_links) for r in graph.top_linked(edges_df(spark, edges), 2).orderBy("pos").collect()]
    assert got == [(1, "x", 2), (2, "y", 2)]


def test_java_random_start_weights():
    # First doubles of java.util.Random(42), a published sequence of the JDK generator.
    assert regression.java_random_doubles(42, 2)[0] == pytest.approx(0.7275636800328681, abs=1e-15)
    assert regression.java_random_doubles(42, 2)[1] == pytest.approx(0.6832234717598454, abs=1e-15)


def test_logistic_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 10))
    y = np.where(x[:, 0] + 0.5 * x[:, 3] > 0, 1.0, -1.0)
    rows = [(i, float(y[i]), [float(v) for v in x[i]]) for i in range(200)]
    pts = spark.createDataFrame(rows, "point_id long, label double, features array<double>")
    w = np.array(regression.default_start_weights())
    for _ in range(4):
        w = w - ((1 / (1 + np.exp(-y * (x @ w))) - 1) * y) @ x
    got = regression.fit(pts, 4)
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9)
    scored = regression.classify(pts, got).collect()
    acc = np.mean([r.correct for r in scored])
    assert acc > 0.8
    r0 = [r for r in scored if r.point_id == 0][0]
    assert r0.predicted == (1.0 if x[0] @ w >= 0 else -1.0)


@pytest.mark.parametrize("nodes, links", [(12, 14), (25, 30), (25, 60)])
def test_closure_and_components_of_random_graphs(spark, nodes, links):
    rng = random.Random(nodes + links)
    edges = [(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(links)]
    edges += [(f"c{i}", f"c{(i + 1) % 9}") for i in range(9)] + [("c3", "n0")]
    got = sorted(tuple(r) for r in graph.transitive_closure(edges_df(spark, edges)).collect())
    assert got == closure_brute_force(edges)
    both = closure_brute_force(edges + [(b, a) for a, b in edges])
    groups = {}
    for a, b in both:
        groups.setdefault(a, {a}).add(b)
    got = sorted(tuple(r) for r in graph.link_components(edges_df(spark, edges)).collect())
    assert got == sorted((page, min(group), len(group)) for page, group in groups.items())


def test_closure_through_a_hub(spark):
    edges = [(f"in{i}", "hub") for i in range(30)] + [("hub", f"out{i}") for i in range(30)]
    got = sorted(tuple(r) for r in graph.transitive_closure(edges_df(spark, edges)).collect())
    assert got == closure_brute_force(edges)


def test_pagerank_deals_the_links_of_a_hub_into_parts(spark):
    edges = [("hub", f"p{i}") for i in range(40)] + [(f"p{i}", "hub") for i in range(40)] + [("p1", "p2")]
    got = {r.node: r.rank for r in graph.pagerank(edges_df(spark, edges), 5, hub_links=3).collect()}
    want = pagerank_brute_force(edges, 5)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
