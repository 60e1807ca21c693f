from collections import defaultdict

import pytest

from healthreg.operators import movement, regions
from healthreg.plans import planning
from tests.oracle import assert_same_bag, duck, spark_rows

ROOTS = pytest.mark.parametrize("root_name", ["sf001", "odd"])

LINKS_SQL = """
WITH m AS (SELECT DISTINCT PERIODO, CO_PROFISSIONAL_SUS AS p, substr(CO_UNIDADE, 1, 6) AS m FROM work_assignments
           WHERE CO_UNIDADE IS NOT NULL AND CO_PROFISSIONAL_SUS IS NOT NULL)
SELECT a.m, b.m, count(*) FROM m a JOIN m b ON a.PERIODO = b.PERIODO AND a.p = b.p AND a.m <> b.m GROUP BY 1, 2
"""


@ROOTS
def test_retention_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_bag(planning.retention_curves(spark, root), root, planning.RETENTION_CURVES_SQL)


def test_running_spells_are_at_risk_but_never_end(spark):
    # made-up assignments: p1 stays two months and leaves, p2 stays to the end
    # and changes occupation, p0 was there before the table begins
    rows = [("202401", "p0", "1"), ("202402", "p0", "1"), ("202402", "p1", "2"), ("202403", "p1", "2"), ("202403", "p2", "2")]
    rows += [("202404", "p2", "2"), ("202404", "p2", None), ("202405", "p2", "1"), ("202405", None, "1")]
    table = spark.createDataFrame([(*r, "u") for r in 2 * rows], "PERIODO string, CO_PROFISSIONAL_SUS string, CO_CBO string, CO_UNIDADE string")
    assert spark_rows(movement.retention(table)) == [("2", 1, 2, 0, 1.0), ("2", 2, 2, 1, 0.5), ("2", 3, 1, 0, 0.5)]
    assert movement.retention(table.limit(0)).count() == 0


@ROOTS
def test_change_causes_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = planning.workforce_change_causes(spark, root)
    assert_same_bag(got, root, planning.WORKFORCE_CHANGE_CAUSES_SQL)


def test_each_cause_is_told_apart(spark):
    # made-up registry: everybody works in the first month, and each one's
    # second month breaks at another check
    second = {"gone": [], "closed": [("x", "1")], "moved": [("rj", "1")], "typo": [("sp", "1")], "town": [("lost", "1")],
              "code": [("rj", "1"), ("ok", "9")], "name": [("ok", "1")], "stays": [("ok", "1")]}
    work = [("202401", p, "ok", "1") for p in second] + [("202402", p, u, c) for p, at in second.items() for u, c in at]
    places = [(m, u, s, t) for m in ("202401", "202402") for u, s, t in
              [("ok", "035", "a"), ("rj", "33", "a"), ("sp", "SP", "a"), ("sp", "33", "a"), ("lost", "35", "b"), ("lost", "SP", "a")]]
    names = [("202401", p) for p in second] + [("202402", p) for p in second if p != "name"]
    got = movement.change_causes(
        spark.createDataFrame(work, "PERIODO string, CO_PROFISSIONAL_SUS string, CO_UNIDADE string, CO_CBO string"),
        spark.createDataFrame(places, "PERIODO string, CO_UNIDADE string, CO_ESTADO_GESTOR string, CO_MUNICIPIO_GESTOR string"),
        spark.createDataFrame([("a",), ("a",)], "CO_MUNICIPIO string"),
        spark.createDataFrame([("1",)], "CO_CBO string"),
        spark.createDataFrame(names, "PERIODO string, CO_PROFISSIONAL_SUS string"),
    )
    causes = dict(zip(("gone", "closed", "moved", "typo", "town", "code", "name"), movement.CAUSES))
    assert spark_rows(got) == sorted(("202402", p, "left", cause) for p, cause in causes.items())


def _check_regions(rows, links):
    """No move and no merger raises the modularity by more than 0.0001."""
    region, share = {r[0]: r[2] for r in rows}, defaultdict(int)
    weight = defaultdict(int)
    for a, b, n in links:
        share[a] += n
        weight[a, region[b]] += n
    assert {r[0]: r[1] for r in rows} == {m: share[m] for m in region}
    members, size, between = defaultdict(set), defaultdict(int), defaultdict(int)
    for m, r in region.items():
        members[r].add(m)
        size[r] += share[m]
    for (m, r), n in weight.items():
        between[region[m], r] += n
    assert all(r == min(ms) for r, ms in members.items())
    assert all(len(members[region[m]]) == 1 for m in region if not share[m])
    total = sum(share.values()) / 2
    for m, home in region.items():
        for r in [*members, None]:
            if r != home and share[m]:
                links_gained = weight[m, r] - weight[m, home]
                assert links_gained / total - 2 * share[m] * (size.get(r, 0) - size[home] + share[m]) / (2 * total) ** 2 <= 1e-4
    for a in members:
        for b in members:
            if a < b and total:
                assert between[a, b] / total - 2 * size[a] * size[b] / (2 * total) ** 2 <= 1e-4


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_no_change_improves_the_regions(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = [tuple(r) for r in planning.labour_market_regions(spark, root).collect()]
    _check_regions(rows, duck(root).execute(LINKS_SQL).fetchall())


def test_two_groups_and_a_lonely_place(spark):
    # made-up assignments: three towns share people, so do three others, and one
    # person links both groups; town 7 shares nobody
    pairs = [(a, b) for g in ("123", "456") for a in g for b in g if a < b for _ in range(3)] + [("3", "4"), ("7", "7")]
    rows = [("202401", f"p{i}", f"35000{m}9") for i, pair in enumerate(pairs) for m in pair] + [("202401", None, "3500089")]
    table = spark.createDataFrame(2 * rows, "PERIODO string, CO_PROFISSIONAL_SUS string, CO_UNIDADE string")
    got = {r[0][-1]: (r[1], r[2][-1]) for r in regions.labour_regions(table).collect()}
    assert got == {"1": (6, "1"), "2": (6, "1"), "3": (7, "1"), "4": (7, "4"), "5": (6, "4"), "6": (6, "4"), "7": (0, "7")}
    assert regions.labour_regions(table.limit(0)).count() == 0
