"""Readers for the inputs the jobs consume."""

from tripyard.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
