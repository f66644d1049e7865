"""Source tables: declared schemas and enforced Parquet readers."""

from .readers import LazySources, SchemaMismatchError, Sources, check_files, check_schema, load_sources, read_catalog_table, read_table, table_path
from .schemas import SCHEMAS, TABLES

__all__ = [
    "LazySources",
    "SCHEMAS",
    "SchemaMismatchError",
    "Sources",
    "TABLES",
    "check_files",
    "check_schema",
    "load_sources",
    "read_catalog_table",
    "read_table",
    "table_path",
]
