"""Sinks: curated CSV files, typed serving tables and JDBC refresh."""
