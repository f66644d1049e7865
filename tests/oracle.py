"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from shrinklens.sources import TABLES, table_path


def connect(source_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(source_dir, name)}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Multiset differences between two row lists, doubles compared within 1e-9."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    problems = []
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def assert_matches(df, con, sql: str) -> None:
    duck = con.execute(sql)
    duck_names = [d[0] for d in duck.description]
    assert list(df.columns) == duck_names, f"columns differ: {df.columns} vs {duck_names}"
    problems = differences(spark_rows(df), [tuple(_norm(v) for v in r) for r in duck.fetchall()])
    assert not problems, "\n".join(problems)
