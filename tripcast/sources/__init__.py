"""Table schemas, readers and writers."""

from tripcast.sources.tables import SCHEMAS, read_table, table_path, Tables

__all__ = ["SCHEMAS", "read_table", "table_path", "Tables"]
