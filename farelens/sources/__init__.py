"""Readers and writers for the raw tables and the tables the library builds."""

from farelens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
