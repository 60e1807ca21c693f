"""Shared-staff network jobs for one month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthreg.operators import graph
from healthreg.plans._params import resolve_period
from healthreg.session import checkpoint_root
from healthreg.sources.tables import read_month


def _edges(spark: SparkSession, root: str, period: str | None) -> DataFrame:
    checkpoint_root(spark)  # iterations checkpoint into the shared folder
    period = resolve_period(spark, root, "work_assignments", period)
    return graph.staff_edges(read_month(spark, root, "work_assignments", period))


def shared_staff_components(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Groups of facilities connected through shared professionals."""
    return graph.components(_edges(spark, root, period))


def facility_staff_pagerank(spark: SparkSession, root: str, period: str | None = None, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of facilities in the shared-staff network."""
    return graph.pagerank(_edges(spark, root, period), damping)


def similar_facility_pairs(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """Facility pairs whose staff largely overlap."""
    return graph.similar_pairs(_edges(spark, root, period))


SHARED_STAFF_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CO_UNIDADE AS f, CO_PROFISSIONAL_SUS AS p FROM work_assignments
  WHERE PERIODO = (SELECT max(PERIODO) FROM work_assignments) AND CO_UNIDADE IS NOT NULL AND CO_PROFISSIONAL_SUS IS NOT NULL
),
links AS (SELECT DISTINCT a.f AS x, b.f AS y FROM e a JOIN e b ON a.p = b.p),
reach(x, y) AS (
  SELECT x, y FROM links
  UNION
  SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y
),
comp AS (SELECT x AS CO_UNIDADE, min(y) AS COMPONENT FROM reach GROUP BY x)
SELECT CO_UNIDADE, COMPONENT, count(*) OVER (PARTITION BY COMPONENT) AS COMPONENT_SIZE FROM comp
"""
