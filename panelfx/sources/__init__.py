"""Readers and writers: named Parquet tables, CSV and wide CSV files, the wide
monthly value table read with an explicit schema, and stored tables."""

from panelfx.sources.tables import read_table, table_path
from panelfx.sources.wide import month_columns, read_wide_values, wide_schema
from panelfx.sources.text import csv_scan, wide_csv_scan
from panelfx.sources.sinks import PartitionedTable, save_bucketed, save_table

__all__ = [
    "read_table",
    "table_path",
    "month_columns",
    "read_wide_values",
    "wide_schema",
    "csv_scan",
    "wide_csv_scan",
    "save_table",
    "save_bucketed",
    "PartitionedTable",
]
