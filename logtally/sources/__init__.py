"""Sources and sinks: declared-schema scans of the landed tables and result writers."""

from logtally.sources.tables import read_delimited, read_delimited_table, read_log, read_table, read_table_stream, read_telemetry, table_path, write_table

__all__ = ["read_delimited", "read_delimited_table", "read_log", "read_table", "read_table_stream", "read_telemetry", "table_path", "write_table"]
