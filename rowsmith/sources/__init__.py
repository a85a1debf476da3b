"""Readers for the jobs' input tables."""

from rowsmith.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
