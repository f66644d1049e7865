"""The hand-worked case and the edge cases of the business rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

import builders as b
from shrinklens.functions import safe_divide, severity_band
from shrinklens.plans.run import ShrinkageRun
from shrinklens.rules import active_start

D = dt.date


def by_key(df, key="store_id"):
    return {row[key]: row.asDict() for row in df.collect()}


@pytest.fixture(scope="module")
def run(spark):
    return ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF)


def test_calendar(run):
    cal = by_key(run.count_calendar)
    assert (cal[1]["d1"], cal[1]["d2"], cal[1]["d3"]) == (D(2024, 7, 9), D(2024, 3, 31), D(2024, 1, 31))
    assert (cal[2]["d1"], cal[2]["d2"], cal[2]["d3"]) == (D(2024, 7, 2), D(2023, 12, 15), None)
    assert (cal[3]["d1"], cal[3]["d2"]) == (D(2024, 2, 10), None)
    assert cal[4]["d1"] == D(2024, 6, 20)


def test_flags(run):
    flags = by_key(run.product_flags, "product_id")

    def pick(product):
        return {k for k, v in flags[product].items() if k != "product_id" and v == 1}

    assert set(pick(10)) == {"rx", "controlled_cold"}
    assert set(pick(20)) == {"floor", "direct", "own_brand"}
    assert set(pick(30)) == set()
    assert set(pick(40)) == {"controlled_cold"}


def test_store_mart_store_one(run):
    mart = by_key(run.store_mart_full)
    s1 = mart[1]
    expected = {
        "loss_cur": 50, "loss_cur_rx": 30, "loss_cur_floor": 20, "loss_cur_controlled_cold": 30,
        "loss_cur_direct": 20, "loss_cur_grt": 20, "loss_cur_own_brand": 20,
        "loss_prev": 60, "loss_prev_rx": 20, "loss_prev_floor": 40, "loss_prev_controlled_cold": 20,
        "loss_prev_direct": 40, "loss_prev_grt": None, "loss_prev_own_brand": 40,
        "sales_cur": 10000, "sales_cur_rx": 6000, "sales_cur_floor": 4000, "sales_cur_controlled_cold": 6000,
        "sales_cur_direct": 4000, "sales_cur_own_brand": 4000,
        "sales_prev": 30000, "sales_prev_rx": 30000, "sales_prev_floor": None,
    }
    for column, value in expected.items():
        assert s1[column] == (None if value is None else Decimal(value)), column
    assert s1["severity"] == "Alta"
    assert s1["daily_loss_cur"] == pytest.approx(0.5)
    assert s1["daily_loss_prev"] == pytest.approx(1.0)
    assert s1["share_cur_rx"] == pytest.approx(0.6)
    assert s1["share_prev_rx"] == pytest.approx(1 / 3)
    assert s1["share_prev_grt"] is None
    assert s1["index_cur"] == pytest.approx(0.005)
    assert s1["index_prev_floor"] == pytest.approx(1 / 750)
    assert (s1["antitheft_gates"], s1["prevention_agent"]) == ("Y", " y ")


def test_store_mart_other_stores(run):
    mart = by_key(run.store_mart_full)
    assert set(mart) == {1, 2, 3}
    assert mart[2]["sales_cur"] == Decimal(300)
    assert mart[2]["d1"] is None and mart[2]["loss_cur"] is None
    assert mart[2]["antitheft_gates"] is None
    assert mart[3]["d1"] == D(2024, 2, 10)
    assert all(mart[3][c] is None for c in ("loss_cur", "loss_prev", "sales_cur", "severity"))


def test_product_mart_rows(run):
    rows = {(r.store_id, r.product_id): r for r in run.product_mart.collect()}
    assert set(rows) == {(1, 10), (1, 20), (1, 40), (2, 10), (3, 10)}
    for key in ((1, 40), (3, 10)):
        assert all(v is None for k, v in rows[key].asDict().items() if k not in ("store_id", "product_id"))


def test_product_mart_adds_up_to_store_mart(run):
    sums = run.product_mart.groupBy("store_id").agg(F.sum("loss_cur").alias("l"), F.sum("sales_cur").alias("s"))
    stores = by_key(run.store_mart_full)
    for row in sums.collect():
        assert row.l == stores[row.store_id]["loss_cur"]
        assert row.s == stores[row.store_id]["sales_cur"]


def test_severity_edges(spark):
    schema = StructType([StructField("loss", DecimalType(38, 4)), StructField("sales", DecimalType(38, 2))])
    losses = [8, 7, 4, 3, 2, -1, None]
    rows = [(None if v is None else Decimal(v), Decimal(1000)) for v in losses]
    bands = [r.band for r in spark.createDataFrame(rows, schema).select(severity_band("loss", "sales").alias("band")).collect()]
    assert bands == ["Extrema", "Alta", "Media", None, "Baixa", "Baixa", None]


def test_negative_sales_turn_the_comparison(spark):
    schema = StructType([StructField("loss", DecimalType(38, 4)), StructField("sales", DecimalType(38, 2))])
    df = spark.createDataFrame([(Decimal(-8), Decimal(-1000)), (Decimal(8), Decimal(-1000))], schema)
    assert [r.band for r in df.select(severity_band("loss", "sales").alias("band")).collect()] == ["Extrema", "Baixa"]


def test_zero_denominators_give_null(spark):
    schema = StructType([StructField("loss", DecimalType(38, 4)), StructField("sales", DecimalType(38, 2))])
    df = spark.createDataFrame([(Decimal(0), Decimal(0))], schema)
    row = df.select(safe_divide("loss", "sales").alias("r"), severity_band("loss", "sales").alias("s")).first()
    assert row.r is None and row.s is None


def test_grace_days():
    assert active_start(D(2024, 7, 5)) == D(2024, 6, 1)
    assert active_start(D(2024, 7, 6)) == D(2024, 7, 1)
    assert active_start(D(2024, 1, 3)) == D(2023, 12, 1)


def test_null_third_count_bound(spark):
    src = b.golden(spark)
    scope = spark.createDataFrame([(2,)], "store_id bigint")
    narrow = ShrinkageRun(src, b.GOLDEN_AS_OF, scope=scope, bound="third_count")
    safe = ShrinkageRun(src, b.GOLDEN_AS_OF, scope=scope, bound="safe")
    assert narrow.scan_since == (None, True)
    assert narrow.sales_base.count() == 0
    assert safe.scan_since == (D(2023, 12, 15), False)
    assert by_key(safe.store_mart)[2]["sales_cur"] == Decimal(300)
