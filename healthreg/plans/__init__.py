"""Jobs: each published query as a function of ``(spark, root, ...)``.

``root`` is the folder holding the registry tables. Parameters have defaults
so every job also runs as ``job(spark, root)``: the month defaults to the
latest month of the job's main table and the ingestion date to today.
Constants ending in ``_SQL`` state the same result in plain SQL over views
named after the tables, with the same defaults; the test suite checks each
job against its SQL.
"""
