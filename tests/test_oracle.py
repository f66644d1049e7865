"""Each job against a DuckDB statement of what it returns, over the sf0.01 tables."""

from __future__ import annotations

import pytest

import oracle
from shrinklens import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, oracle.connect(root)


def test_scans_return_every_row(spark, tables):
    root, con = tables
    oracle.assert_matches(jobs.scan_stock_moves(spark, root), con, "select * from stock_moves")
    oracle.assert_matches(jobs.scan_sales_ledger(spark, root), con, "select * from sales_ledger")
