"""Sources and sinks: Parquet tables, CSV, JDBC databases and replaceable tables."""

from quarry.sources.delimited import read_csv, write_csv
from quarry.sources.staging import current_table, publish_view, replace_table, retire_versions, stage_table
from quarry.sources.tables import STUDY_TABLES, load_table, load_tables, table_path

__all__ = [
    "STUDY_TABLES",
    "current_table",
    "load_table",
    "load_tables",
    "publish_view",
    "read_csv",
    "replace_table",
    "retire_versions",
    "stage_table",
    "table_path",
    "write_csv",
]
