"""Publish marts and roll-ups in Spark's catalog, where any later session finds them by name.

The inputs are catalog tables of one schema, the results go to another one. Four relations are
tables. Their rows are written into new folders first, and only then are the tables pointed
there, so a run that fails leaves what was published before. The four roll-ups are views over the
ledgers and the stored calendar and flags: rows that reach the ledger later show in them at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.rollups import segment_predicate
from ..rules import DEFAULT_AS_OF, LOSS_SEGMENTS, PERIODS, RULES, SALES_SEGMENTS, Rules, as_date, lookback_start
from ..sources import SCHEMAS, LazySources
from .run import ShrinkageRun
from .tables import COUNT_CALENDAR, PRODUCT_FLAGS, PRODUCT_MART, STORE_MART, write_parquet

TABLES = (COUNT_CALENDAR, PRODUCT_FLAGS, STORE_MART, PRODUCT_MART)
VIEWS = ("loss_by_store", "sales_by_store", "loss_by_product", "sales_by_product")
_PERIOD_ENDS = {"cur": ("d2", "d1"), "prev": ("d3", "d2")}


def publish_catalog(
    spark: SparkSession, source_schema: str, target_schema: str, as_of=DEFAULT_AS_OF, rules: Rules = RULES
) -> tuple[str, ...]:
    """Build the marts of `as_of` from the tables of one schema and publish them in another; returns their names.

    All twelve inputs are checked before anything is written. The schemas have to exist.
    """
    sources = LazySources(spark, tables={name: f"{source_schema}.{name}" for name in SCHEMAS}).materialize()
    run = ShrinkageRun(sources, as_of, rules=rules)
    base = spark.catalog.getDatabase(target_schema).locationUri.rstrip("/")
    written = {}
    for name in TABLES:
        written[name] = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
        keys = ("store_id",) if name in (STORE_MART, PRODUCT_MART) else ()
        write_parquet(getattr(run, name), written[name], cluster_by=keys)
    statements = {name: _view_statement(getattr(run, name), name, source_schema, target_schema, as_of, rules) for name in VIEWS}
    for name, folder in written.items():
        point_table(spark, f"{target_schema}.{name}", folder)
    for name, statement in statements.items():
        spark.sql(f"create or replace view {target_schema}.{name} as {statement}")
    return TABLES + VIEWS


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Make `folder` the content of a catalog table, in one step if the table has the same columns already."""
    found = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(table):
        held = spark.table(table).schema
        if [(f.name, f.dataType) for f in held] == [(f.name, f.dataType) for f in found]:
            spark.sql(f"alter table {table} set location '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"drop table {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found)
    spark.sql(f"create table {table} ({columns}) using parquet location '{folder}'")


def relation_counts(spark: SparkSession, schema: str) -> DataFrame:
    """One row per published relation: relation, kind ('table' or 'view') and row_count."""
    counted = [
        f"select '{name}' as relation, '{kind}' as kind, count(*) as row_count from {schema}.{name}"
        for kind, names in (("table", TABLES), ("view", VIEWS))
        for name in names
    ]
    return spark.sql(" union all ".join(counted))


def _view_statement(frame: DataFrame, name: str, source: str, target: str, as_of, rules: Rules) -> str:
    """The roll-up `name` as a statement over catalog tables, with the columns and types of `frame`."""
    measure, grain = name.split("_by_")
    keys = ["store_id", "product_id"] if grain == "product" else ["store_id"]
    if name == "loss_by_store":
        keys += ["d1", "d2", "d3"]
    segments = LOSS_SEGMENTS if measure == "loss" else SALES_SEGMENTS
    sums = {}
    for period in PERIODS:
        start, end = _PERIOD_ENDS[period]
        within = f"day > {start} and day <= {end}"
        sums[f"{measure}_{period}"] = f"sum(case when {within} then value end)"
        for segment in segments:
            sums[f"{measure}_{period}_{segment}"] = f"sum(case when {within} and {segment_predicate(segment, rules)} then value end)"
    types = {f.name: f.dataType.simpleString() for f in frame.schema}
    columns = [f"cast({sums[c]} as {types[c]}) as {c}" if c in sums else c for c in frame.columns]
    rows = _loss_rows(source, rules) if measure == "loss" else f"select *, amount as value from {source}.sales_ledger"
    excluded = " or ".join(f"startswith(category_code, '{prefix}')" for prefix in rules.excluded_category_prefixes)
    return f"""
        select {", ".join(columns)}
        from (select *, to_date(occurred_at) as day from ({rows})
              where occurred_at >= timestamp_ntz '{lookback_start(as_date(as_of), rules)} 00:00:00')
        join {target}.{COUNT_CALENDAR} using (store_id)
        join {target}.{PRODUCT_FLAGS} using (product_id)
        where product_id in (select product_id from {source}.products where category_code is not null and not ({excluded}))
        group by {", ".join(keys)}"""


def _loss_rows(source: str, rules: Rules) -> str:
    """Unknown-loss movements with their signed value."""
    kinds = ", ".join(f"'{c}'" for c in rules.loss_type_second_chars)
    return f"""
        select *, if(startswith(move_type, 'E'), -(quantity * unit_cost), quantity * unit_cost) as value
        from {source}.stock_moves
        where length(move_type) = 2 and substring(move_type, 2, 1) in ({kinds})
          and not contains(document, '{rules.opening_stock_document}') and loss_reason is null"""
