"""Sources and sinks: Parquet stage tables, CSV files, and raw CSV/zip drops."""

from loanwright.sources.drops import archive_members, drop_column_types, list_drops, read_drops
from loanwright.sources.tables import read_csv, read_table, write_table

__all__ = ["archive_members", "drop_column_types", "list_drops", "read_csv", "read_drops", "read_table", "write_table"]
