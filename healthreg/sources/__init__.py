"""Readers: registry tables, delimited files and snapshot archives."""

from healthreg.sources.tables import MONTHLY_TABLES, LOOKUP_TABLES, read_table

__all__ = ["MONTHLY_TABLES", "LOOKUP_TABLES", "read_table"]
