"""Readers of the flight data: stored tables, raw CSV text, ZIP archives and
the flight topic."""

from tarmac.sources.tables import read_table

__all__ = ["read_table"]
