"""Declared schemas of the twelve source tables.

The source systems extract these tables as Parquet; the shrinkage jobs rely on these
names and types and nothing else, so every read checks the files against them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOCK_MOVES = _schema(
    ("move_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("occurred_at", TimestampNTZType()),
    ("move_type", StringType()),
    ("document", StringType()),
    ("loss_reason", StringType()),
    ("quantity", IntegerType()),
    ("unit_cost", DecimalType(18, 4)),
    ("loaded_at", TimestampNTZType()),
)

SALES_LEDGER = _schema(
    ("sale_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("occurred_at", TimestampNTZType()),
    ("move_type", StringType()),
    ("quantity", IntegerType()),
    ("amount", DecimalType(18, 2)),
    ("loaded_at", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("category_code", StringType()),
    ("controlled_class", StringType()),
    ("own_brand_code", StringType()),
    ("product_name", StringType()),
)

CATEGORIES = _schema(("category_code", StringType()), ("category_name", StringType()))

STORE_ROSTER = _schema(
    ("store_id", LongType()),
    ("state", StringType()),
    ("city", StringType()),
    ("director", StringType()),
    ("regional_group", StringType()),
    ("supervisor", StringType()),
    ("coordinator", StringType()),
)

STORE_SECURITY = _schema(
    ("store_id", LongType()),
    ("antitheft_gates", StringType()),
    ("prevention_agent", StringType()),
    ("roving_guard", StringType()),
    ("prevention_inspector", StringType()),
)

RECEIPTS = _schema(
    ("receipt_id", LongType()),
    ("store_id", LongType()),
    ("warehouse_id", LongType()),
    ("issued_at", TimestampNTZType()),
    ("invoice_number", StringType()),
)

RECEIPT_LINES = _schema(
    ("receipt_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
)

PRODUCT_ZONES = _schema(("product_id", LongType()), ("warehouse_id", LongType()), ("zone_id", LongType()))

ZONES = _schema(("zone_id", LongType()), ("description", StringType()))

PRODUCT_SLOTS = _schema(("product_id", LongType()), ("slot_id", LongType()))

SLOTS = _schema(
    ("slot_id", LongType()),
    ("level_id", LongType()),
    ("rack_id", LongType()),
    ("station_id", LongType()),
    ("zone_id", LongType()),
    ("label", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "stock_moves": STOCK_MOVES,
    "sales_ledger": SALES_LEDGER,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "store_roster": STORE_ROSTER,
    "store_security": STORE_SECURITY,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "product_zones": PRODUCT_ZONES,
    "zones": ZONES,
    "product_slots": PRODUCT_SLOTS,
    "slots": SLOTS,
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
