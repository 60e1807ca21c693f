import numpy as np
import pytest
from pyspark.sql import functions as F

from healthreg.operators import graph
from healthreg.plans import graph as G
from tests.oracle import assert_same_bag


def _edges(spark, rows):
    return spark.createDataFrame(rows, "CO_UNIDADE string, CO_PROFISSIONAL_SUS string")


def test_components_on_a_chain(spark):
    # a chain A-B-C-D through shared staff, plus an isolated facility E
    rows = [("D", "p3"), ("C", "p3"), ("C", "p2"), ("B", "p2"), ("B", "p1"), ("A", "p1"), ("E", "p9"), ("A", "p1")]
    got = {r.CO_UNIDADE: (r.COMPONENT, r.COMPONENT_SIZE) for r in graph.components(graph.staff_edges(_edges(spark, rows))).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 1)}


@pytest.mark.parametrize("root_name", ["sf0001", "sf001"])
def test_components_match_recursive_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(G.shared_staff_components(spark, root), root, G.SHARED_STAFF_COMPONENTS_SQL)


def _dense_pagerank(edge_rows, d=0.85):
    """Brute force: build the weighted facility matrix and solve exactly."""
    staff = {}
    for f, p in set(edge_rows):
        staff.setdefault(p, set()).add(f)
    w = {}
    for fs in staff.values():
        for a in fs:
            for b in fs:
                if a != b:
                    w[(a, b)] = w.get((a, b), 0) + 1
    nodes = sorted({a for a, _ in w})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (b, a), v in w.items():
        m[idx[a], idx[b]] = v
    m = m / m.sum(axis=0, keepdims=True)
    x = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, x))


def test_pagerank_matches_dense_solution(spark, sf001):
    wa = spark.read.parquet(f"{sf001}/work_assignments.parquet")
    p = wa.agg(F.max("PERIODO")).first()[0]
    rows = [tuple(r) for r in graph.staff_edges(wa.where(F.col("PERIODO") == p)).collect()]
    want = _dense_pagerank(rows)
    got = {r.CO_UNIDADE: r.SCORE for r in G.facility_staff_pagerank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)


def test_pagerank_small_graph(spark):
    # made-up staff network: a triangle with a pendant facility
    rows = [("A", "x"), ("B", "x"), ("B", "y"), ("C", "y"), ("C", "z"), ("A", "z"), ("D", "z"), ("D", "solo")]
    want = _dense_pagerank(rows)
    got = {r.CO_UNIDADE: r.SCORE for r in graph.pagerank(_edges(spark, rows)).collect()}
    assert all(abs(got[k] - want[k]) <= 1e-6 * want[k] for k in want)


def _exact_pairs(edge_rows, min_staff=5):
    staff = {}
    for f, p in set(edge_rows):
        staff.setdefault(f, set()).add(p)
    big = {f: s for f, s in staff.items() if len(s) >= min_staff}
    out = {}
    names = sorted(big)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            j = len(big[a] & big[b]) / len(big[a] | big[b])
            if j > 0:
                out[(a, b)] = j
    return out


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_similar_pairs_against_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    wa = spark.read.parquet(f"{root}/work_assignments.parquet")
    p = wa.agg(F.max("PERIODO")).first()[0]
    rows = [tuple(r) for r in graph.staff_edges(wa.where(F.col("PERIODO") == p)).collect()]
    exact = _exact_pairs(rows)
    got = {(r.UNIDADE_A, r.UNIDADE_B): r.JACCARD_EST for r in G.similar_facility_pairs(spark, root).collect()}
    assert all(k in got for k, j in exact.items() if j >= 0.6)
    assert all(exact.get(k, 0) >= 0.4 and abs(v - exact[k]) <= 0.1 for k, v in got.items())
    assert all(a < b for a, b in got)


def test_similar_pairs_made_up(spark):
    # made-up staff sets: F1 and F2 share 5 of 6 people, F3 shares 1
    rows = [("F1", f"p{i}") for i in range(6)] + [("F2", f"p{i}") for i in range(1, 7)] + [("F3", f"q{i}") for i in range(5)] + [("F3", "p0")]
    got = {(r.UNIDADE_A, r.UNIDADE_B): r.JACCARD_EST for r in graph.similar_pairs(_edges(spark, rows)).collect()}
    assert got == {("F1", "F2"): 5 / 7}
