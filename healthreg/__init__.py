"""Spark jobs that turn monthly snapshots of a health-facility registry into
curated workforce and service tables, typed serving tables and quality reports.

Layout:

* ``functions``  -- column expressions (code parsing, periods, name keys).
* ``operators``  -- DataFrame-to-DataFrame building blocks (joins, reports).
* ``sources``    -- readers for registry tables, delimited files and archives.
* ``sinks``      -- curated CSV output, typed catalog tables and JDBC refresh.
* ``plans``      -- one job per published query, taking ``(spark, root, ...)``.
* ``streaming``  -- Structured Streaming versions of the arrival-driven jobs.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
