"""Table readers (batch and streaming) with declared schemas."""

from eolake.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
