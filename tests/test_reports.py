"""Ledger reports: a hand-worked case each, and how they must agree with the roll-ups."""

from __future__ import annotations

import datetime as dt

import builders as b
import pytest

from shrinklens import jobs
from shrinklens.operators import reports
from shrinklens.plans.run import ShrinkageRun

D = dt.date


@pytest.fixture(scope="module")
def run(spark):
    return ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF)


def plain(df) -> set[tuple]:
    """Rows with whole decimals as ints."""
    return {tuple(int(v) if type(v).__name__ == "Decimal" else v for v in row) for row in df.collect()}


def test_loss_by_move_type(run):
    found = reports.loss_by_move_type(run.loss_base).where("store_id = 1")
    assert plain(found.select("move_type", "products", "loss_cur", "loss_prev")) == {
        ("SA", 1, 40, 20), ("S9", 1, None, 40), ("SO", 1, 20, None), ("EA", 1, -10, None), ("S6", 1, None, None),
    }


def test_period_loss_all_counts(run):
    found = reports.period_loss_all_counts(run.recent_moves, run.sources.sales_ledger, run.eligible_for_join, run.monthly_counts)
    assert plain(found) == {
        (1, D(2024, 1, 31), D(2024, 3, 31), 60, 60, 30000),
        (1, D(2024, 3, 31), D(2024, 7, 9), 100, 50, 10000),
        (2, D(2023, 12, 15), D(2024, 7, 2), 200, None, 300),
    }


def test_count_adjustment_summary(run):
    found = reports.count_adjustment_summary(run.recent_moves, run.monthly_counts).where("store_id in (1, 2)")
    assert plain(found) == {
        (1, D(2024, 1, 31), 1, 1, 10, 10), (1, D(2024, 3, 31), 1, 1, 40, 40), (1, D(2024, 7, 9), 1, 1, 40, 40),
        (2, D(2023, 12, 15), 1, 1, 1, 1), (2, D(2024, 7, 2), 1, 1, 1, 1),
    }


def test_monthly_loss_and_sales(run):
    s = run.sources
    found = reports.monthly_loss_and_sales(s.stock_moves, s.sales_ledger, run.eligible_for_join, run.as_of).where("store_id = 1")
    assert plain(found.select("month", "loss", "sales")) == {
        (D(2024, 1, 1), 10, None), (D(2024, 2, 1), None, 30000), (D(2024, 3, 1), 60, None), (D(2024, 4, 1), 20, None),
        (D(2024, 5, 1), -10, 6000), (D(2024, 6, 1), None, 4000), (D(2024, 7, 1), 47, None),
    }


def test_top_loss_products_and_stores(run):
    top = reports.top_loss_products_per_store(run.product_mart, 1)
    assert plain(top.select("store_id", "rank", "product_id", "loss_cur")) == {(1, 1, 10, 30)}
    assert plain(reports.top_loss_stores(run.store_mart_full).select("rank", "store_id", "loss_cur")) == {(1, 1, 50)}


def test_trend_of_daily_loss(run):
    found = {r.store_id: r for r in reports.loss_trend_by_store(run.store_mart_full).collect()}
    assert found[1].trend == "down" and found[1].daily_change == pytest.approx(-0.5)
    assert found[3].trend is None


def test_the_last_two_periods_equal_the_store_roll_ups(spark, sf001):
    calendar = jobs.count_calendar(spark, sf001).toPandas().set_index("store_id")
    loss = {r.store_id: r for r in jobs.loss_by_store(spark, sf001).collect()}
    sales = {r.store_id: r for r in jobs.sales_by_store(spark, sf001).collect()}
    compared = 0
    for row in jobs.period_loss_all_counts(spark, sf001).collect():
        for end, name in (("d1", "cur"), ("d2", "prev")):
            if calendar.loc[row.store_id, end] == row.period_end:
                assert row.loss == (loss[row.store_id][f"loss_{name}"] if row.store_id in loss else None)
                assert row.sales == (sales[row.store_id][f"sales_{name}"] if row.store_id in sales else None)
                compared += 1
    assert compared > 1


def test_move_types_add_up_to_the_store(spark, sf001):
    parts = jobs.loss_by_move_type(spark, sf001).groupBy("store_id").agg({"loss_cur": "sum", "loss_prev": "sum"})
    summed = {r.store_id: (r["sum(loss_cur)"], r["sum(loss_prev)"]) for r in parts.collect()}
    whole = {r.store_id: (r.loss_cur, r.loss_prev) for r in jobs.loss_by_store(spark, sf001).collect()}
    assert whole and summed == whole
