"""Readers for the source tables.

Each table is a folder or file of Parquet named `<table>.parquet` under a source root.
A read checks the files' schema against the declared one and fails, naming the
column, when a column is missing or typed differently; nothing is cast or dropped
silently. Spark still prunes columns and pushes filters into the Parquet scan.

Every file's footer is checked, in Spark tasks, the first time a session meets the file;
reads then use the declared schema, so extra columns in the files are ignored.
Sources may also be tables of Spark's catalog, by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """A source file does not carry a declared column with its declared type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, table: str) -> None:
    """Raise SchemaMismatchError for the first declared column that is missing or mistyped."""
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            raise SchemaMismatchError(f"{table}: column {field.name!r} is missing")
        if found_types[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"{table}: column {field.name!r} has type {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


_CHECKED: set[tuple[str, str]] = set()
_FOOTERS_PER_TASK = 64


def check_files(spark: SparkSession, files: list[str], declared: StructType, table: str) -> None:
    """Raise SchemaMismatchError if any of `files` lacks a declared column or types it differently.

    Spark itself reads a missing column as NULL and widens an int to a bigint. The footers
    are read in Spark tasks; files this session has checked before are passed over. A file
    that can't be opened there fails the check, too.
    """
    application = spark.sparkContext.applicationId
    new = [f for f in files if (application, f) not in _CHECKED]
    if not new:
        return
    types = {field.name: field.dataType.simpleString() for field in declared.fields}

    def mismatches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        import pyarrow.fs
        import pyarrow.parquet
        from pyspark.sql.pandas.types import from_arrow_type

        for batch in batches:
            found = []
            for file in batch["file"]:
                try:
                    # Spark calls S3 by its connectors' names.
                    store, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
                    schema = pyarrow.parquet.read_schema(path, filesystem=store)
                except (OSError, ValueError, ImportError) as error:
                    found.append((file, None, str(error)))
                    continue
                for name, expected in types.items():
                    at = schema.get_field_index(name)
                    held = from_arrow_type(schema.field(at).type, True).simpleString() if at >= 0 else None
                    if held != expected:
                        found.append((file, name, held))
            yield pandas.DataFrame(found, columns=["file", "name", "held"], dtype=object)

    listed = spark.createDataFrame([(f,) for f in new], "file string").coalesce(-(-len(new) // _FOOTERS_PER_TASK))
    wrong = listed.mapInPandas(mismatches, "file string, name string, held string").first()
    if wrong is not None and wrong.name is None:
        raise SchemaMismatchError(f"{table}: the schema of {wrong.file} can't be checked: {wrong.held}")
    if wrong is not None:
        fault = "is missing" if wrong.held is None else f"has type {wrong.held}, declared {types[wrong.name]}"
        raise SchemaMismatchError(f"{table}: column {wrong.name!r} {fault} in {wrong.file}")
    _CHECKED.update((application, f) for f in new)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, enforced.

    The schema Spark infers is checked the first time a session reads a path, and the
    footer of every file the first time it is listed, so files that land later count too.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path)
    if key not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED.add(key)
    table = spark.read.schema(declared).parquet(path)
    check_files(spark, table.inputFiles(), declared, name)
    return table


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read the source table `name` from a table of Spark's catalog, its declared schema enforced."""
    found = spark.table(table)
    check_schema(found.schema, SCHEMAS[name], name)
    return found.select(*SCHEMAS[name].names)


@dataclass(frozen=True)
class Sources:
    """The twelve inputs of a shrinkage run, as lazy DataFrames."""

    stock_moves: DataFrame
    sales_ledger: DataFrame
    products: DataFrame
    categories: DataFrame
    store_roster: DataFrame
    store_security: DataFrame
    receipts: DataFrame
    receipt_lines: DataFrame
    product_zones: DataFrame
    zones: DataFrame
    product_slots: DataFrame
    slots: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Sources":
        return replace(self, **tables)

    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in fields(self))


def load_sources(spark: SparkSession, root: str) -> Sources:
    """Read all twelve source tables under `root`."""
    return Sources(**{name: read_table(spark, root, name) for name in SCHEMAS})


class LazySources:
    """Sources read on first use, so a query touches only the tables it needs.

    `tables` names the catalog tables that hold some or all sources, e.g.
    {"stock_moves": "lake.ledger.moves"}; the others are read from files under `root`.
    """

    def __init__(self, spark: SparkSession, root: str = "", tables: dict[str, str] | None = None):
        self._spark = spark
        self._root = root
        self._tables = tables or {}
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if name in self._tables:
                self._cache[name] = read_catalog_table(self._spark, self._tables[name], name)
            else:
                self._cache[name] = read_table(self._spark, self._root, name)
        return self._cache[name]

    def materialize(self) -> Sources:
        return Sources(**{name: getattr(self, name) for name in SCHEMAS})
