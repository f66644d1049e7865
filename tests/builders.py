"""Small in-memory source tables for tests, written as rows in declared column order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shrinklens.sources import SCHEMAS, Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def frame(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def sources(spark, **tables: list[tuple]) -> Sources:
    """Sources with the given rows; every other table is empty."""
    return Sources(**{name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})


def move(move_id, store, product, at, move_type, document, quantity, cost, reason=None, loaded=None):
    return (move_id, store, product, ts(at), move_type, document, reason, quantity, dec(cost), ts(loaded or at))


def sale(sale_id, store, product, at, amount, move_type="SV", quantity=1, loaded=None):
    return (sale_id, store, product, ts(at), move_type, quantity, dec(amount), ts(loaded or at))


CODE_TAIL = ".00.00.00.00.00"

# The hand-worked case: four products, three roster stores, security for store 1 only.
GOLDEN_PRODUCTS = [
    (10, "1.101.001" + CODE_TAIL, "B1", "N", "product ten"),
    (20, "1.102.001" + CODE_TAIL, None, " s ", "product twenty"),
    (30, "3.301.001" + CODE_TAIL, None, "N", "product thirty"),
    (40, "2.999.001" + CODE_TAIL, None, None, "product forty"),
]
GOLDEN_CATEGORIES = [
    ("1.101.000.00.00.00.00.00", " rx "),
    ("1.102.000.00.00.00.00.00", "OTC"),
    ("2.501.000.00.00.00.00.00", "Dermo"),
    ("2.502.000.00.00.00.00.00", "HIGIENE"),
    ("2.503.000.00.00.00.00.00", "BELEZA"),
    ("2.504.000.00.00.00.00.00", "OUTROS"),
]
GOLDEN_RECEIPTS = [
    (1, 1, None, ts("2024-01-02 08:00:00"), "NF-1"),
    (2, None, 31, ts("2024-01-03 08:00:00"), "NF-2"),
]
GOLDEN_RECEIPT_LINES = [(1, 1, 10, 5), (1, 2, 20, 5), (2, 1, 10, 5)]
GOLDEN_ZONES = [(1, "SECO 10"), (2, "geladeira")]
GOLDEN_PRODUCT_ZONES = [(40, 31, 2), (10, 31, 1)]
GOLDEN_ROSTER = [
    (1, "S1", "C1", "DIR1", "REG1", "SUP1", "COO1"),
    (2, "S1", "C2", "DIR1", "REG1", "SUP2", "COO1"),
    (3, "S2", "C3", "DIR2", "REG2", "SUP3", "COO2"),
]
GOLDEN_SECURITY = [(1, "Y", " y ", "N", None)]

GOLDEN_MOVES = [
    move(1, 1, 10, "2024-01-31 10:00:00", "SA", "1/1", 1, 10),
    move(2, 1, 10, "2024-03-05 10:00:00", "SA", "2/1", 2, 10),
    move(3, 1, 20, "2024-03-31 23:59:59", "S9", "3/1", 8, 5),
    move(4, 1, 20, "2024-04-01 00:00:00", "SO", "X", 4, 5),
    move(5, 1, 10, "2024-05-10 10:00:00", "EA", "X", 1, 10),
    move(6, 1, 10, "2024-05-11 10:00:00", "SA", "INVT.INI.EF", 9, 10),
    move(7, 1, 10, "2024-05-12 10:00:00", "SA", None, 9, 10),
    move(8, 1, 10, "2024-05-13 10:00:00", "SA", "X", 9, 10, reason="V"),
    move(9, 1, 30, "2024-05-14 10:00:00", "SA", "X", 9, 10),
    move(10, 1, 10, "2024-05-15 10:00:00", "SV", "X", 9, 10),
    move(11, 1, 10, "2024-07-09 10:00:00", "SA", "4/1", 4, 10),
    move(12, 1, 40, "2024-07-10 10:00:00", "S6", "X", 1, 7),
    move(13, 2, 30, "2023-12-15 10:00:00", "SA", "5/1", 1, 1),
    move(14, 2, 30, "2024-07-02 10:00:00", "SA", "6/1", 1, 1),
    move(15, 3, 10, "2024-02-10 10:00:00", "SA", "7/1", 1, 10),
    move(16, 4, 10, "2024-06-20 10:00:00", "SA", "8/1", 1, 10),
]
GOLDEN_SALES = [
    sale(1, 1, 10, "2024-02-15 12:00:00", 30000),
    sale(2, 1, 10, "2024-05-01 12:00:00", 6000),
    sale(3, 1, 20, "2024-06-01 12:00:00", 4000),
    sale(4, 2, 10, "2024-01-10 12:00:00", 100),
    sale(5, 2, 10, "2024-05-01 12:00:00", 200),
]
GOLDEN_AS_OF = dt.date(2024, 7, 10)


def golden(spark, moves=None, sales=None) -> Sources:
    return sources(
        spark,
        stock_moves=GOLDEN_MOVES if moves is None else moves,
        sales_ledger=GOLDEN_SALES if sales is None else sales,
        products=GOLDEN_PRODUCTS,
        categories=GOLDEN_CATEGORIES,
        store_roster=GOLDEN_ROSTER,
        store_security=GOLDEN_SECURITY,
        receipts=GOLDEN_RECEIPTS,
        receipt_lines=GOLDEN_RECEIPT_LINES,
        product_zones=GOLDEN_PRODUCT_ZONES,
        zones=GOLDEN_ZONES,
    )
