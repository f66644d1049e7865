"""Costs of movements that lack one: which movement they come from, and what they add to the loss."""

from __future__ import annotations

import builders as b
from shrinklens import jobs
from shrinklens.operators.costs import last_known_costs


def test_the_latest_cost_up_to_the_time_counts(spark):
    moves = b.frame(spark, "stock_moves", [
        b.move(1, 1, 10, "2020-01-01 10:00:00", "SV", None, 1, 5),
        b.move(2, 2, 10, "2024-05-02 09:00:00", "SV", None, 1, 6),
        b.move(4, 2, 10, "2024-05-02 12:00:00", None, None, None, 8),
        b.move(3, 3, 10, "2024-05-02 12:00:00", "SV", None, 1, 7),
        b.move(3, 3, 10, "2024-05-02 12:00:00", "SV", None, 1, 7),
        b.move(5, 1, 10, "2024-05-02 12:00:00.001", "SV", None, 1, 9),
        b.move(6, 1, 10, "2024-05-02 11:00:00", "SV", None, 1, None),
        b.move(7, 1, 20, "2024-05-03 00:00:00", "SV", None, 1, 3),
    ])
    asked = [
        (10, "2019-12-31 23:59:59"), (10, "2024-05-02 08:59:59"), (10, "2024-05-02 11:00:00"), (10, "2024-05-02 12:00:00"),
        (10, "2024-05-02 12:00:00"), (10, "2024-07-01 00:00:00"), (20, "2024-05-02 23:00:00"), (20, "2024-05-03 00:00:00"), (30, "2024-05-03 00:00:00"),
    ]
    times = spark.createDataFrame([(p, b.ts(t)) for p, t in asked], "product_id bigint, occurred_at timestamp_ntz")
    found = {(r.product_id, str(r.occurred_at)): (int(r.unit_cost), r.cost_move_id) for r in last_known_costs(moves, times).collect()}
    assert found == {
        (10, "2024-05-02 08:59:59"): (5, 1),
        (10, "2024-05-02 11:00:00"): (6, 2),
        (10, "2024-05-02 12:00:00"): (8, 4),
        (10, "2024-07-01 00:00:00"): (9, 5),
        (20, "2024-05-03 00:00:00"): (3, 7),
    }
    assert last_known_costs(moves.where("false"), times).count() == 0
    assert last_known_costs(moves, times.where("false")).count() == 0


def test_every_cost_found_is_recorded(spark, odd, workdir):
    found = jobs.missing_cost_restatement(spark, odd, path=f"{workdir}/costs").collect()
    records = spark.read.parquet(f"{workdir}/costs")
    assert records.count() == sum(r.found_rows for r in found) > 0
    assert records.where("cost_at > occurred_at or unit_cost is null or cost_move_id is null").count() == 0
    assert all((r.full_loss_cur, r.full_loss_prev) == (r.loss_cur, r.loss_prev) for r in found if not r.found_rows)
