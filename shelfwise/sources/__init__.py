"""Readers for the source tables, feed files and relational databases."""

from shelfwise.sources.tables import SOURCE_SCHEMAS, SourceTables, read_table

__all__ = ["SOURCE_SCHEMAS", "SourceTables", "read_table"]
