"""Table sources and sinks: Parquet and CSV scans, declared schemas, columnar caches, writers."""

from foldwise.sources.tables import read_table, read_declared, CREDIT_SCHEMAS, CREDIT_KEYS
from foldwise.sources.csv import read_csv
from foldwise.sources.cache import cached_table

__all__ = [
    "read_table", "read_declared", "read_csv", "CREDIT_SCHEMAS", "CREDIT_KEYS",
    "cached_table",
]
