"""One shrinkage run: every relation derived from the sources at a run date, built once.

A run is either full (all stores, two-year look-back) or scoped (the daily refresh:
only the stores counted this month, ledgers read from an incremental bound). The
relations are lazy DataFrames, but for the small tables that the ledgers join (calendar,
monthly counts, eligible products, flags). Those are written when first asked for, so that
their size is known before a join is planned.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from ..operators import counts, marts, metrics, periods, products, rollups
from ..rules import DEFAULT_AS_OF, RULES, Rules, as_date
from ..sources import Sources
from .sizing import DEFAULT_BROADCAST_MAX_ROWS, PRODUCT_BROADCAST_MAX_ROWS, broadcast_if_bounded, kept_table

BOUNDS = ("safe", "third_count")


class ShrinkageRun:
    """Relations of one run.

    Parameters
    ----------
    sources: the twelve inputs (any object with the table names as attributes).
    as_of: the run date; it sets lower time bounds only.
    scope: optional DataFrame of store_id; limits the calendar (and so everything) to
        those stores and switches the ledger scan from the look-back to `bound`.
    bound: 'safe' (earliest of coalesce(d3, d2, d1)) or 'third_count' (earliest d3).
    markers: optional count markers to take the count dates from, in place of all movements.
    """

    def __init__(
        self,
        sources: Sources,
        as_of=DEFAULT_AS_OF,
        *,
        scope: DataFrame | None = None,
        bound: str = "safe",
        markers: DataFrame | None = None,
        rules: Rules = RULES,
        broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
        product_broadcast_max_rows: int = PRODUCT_BROADCAST_MAX_ROWS,
    ):
        if bound not in BOUNDS:
            raise ValueError(f"bound must be one of {BOUNDS}, got {bound!r}")
        self.sources = sources
        self.as_of = as_date(as_of)
        self.scope = scope
        self.bound = bound
        self.markers = markers
        self.rules = rules
        self.broadcast_max_rows = broadcast_max_rows
        self.product_broadcast_max_rows = product_broadcast_max_rows

    @property
    def incremental(self) -> bool:
        return self.scope is not None

    @cached_property
    def recent_moves(self) -> DataFrame:
        """The stock movements within the look-back, before which no count period starts."""
        return periods.lookback_moves(self.sources.stock_moves, self.as_of, self.rules)

    # Count calendar -------------------------------------------------------------
    @cached_property
    def monthly_counts(self) -> DataFrame:
        moves = self.sources.stock_moves if self.markers is None else self.markers
        return counts.monthly_counts(moves, self.as_of, self.scope, self.rules)

    @cached_property
    def written_counts(self) -> DataFrame:
        """The monthly counts as a written table: read in several places, and broadcast by Spark while small."""
        return kept_table(self.monthly_counts, "monthly_counts")

    @cached_property
    def count_calendar(self) -> DataFrame:
        return counts.latest_counts(self.monthly_counts, self.rules.counts_kept)

    @cached_property
    def calendar_for_join(self) -> DataFrame:
        return broadcast_if_bounded(self.count_calendar, self.broadcast_max_rows, "count_calendar")

    @cached_property
    def scan_since(self) -> tuple[dt.date | None, bool]:
        """(first date the ledgers are read from, whether nothing is read at all)."""
        if not self.incremental:
            return None, False
        value = counts.bound_value(self.calendar_for_join, self.bound)
        return value, value is None

    # Products -------------------------------------------------------------------
    @cached_property
    def eligible_products(self) -> DataFrame:
        return products.eligible_products(self.sources.products, self.rules)

    @cached_property
    def category_level2(self) -> DataFrame:
        return products.category_level2(self.sources.products, self.sources.categories, self.rules)

    @cached_property
    def direct_delivery_products(self) -> DataFrame:
        return products.direct_delivery_products(self.sources.receipts, self.sources.receipt_lines)

    @cached_property
    def cold_chain_products(self) -> DataFrame:
        s = self.sources
        return products.cold_chain_products(s.product_zones, s.product_slots, s.slots, s.zones, self.rules)

    @cached_property
    def product_flags(self) -> DataFrame:
        return products.product_flags(
            self.sources.products,
            self.category_level2,
            self.direct_delivery_products,
            self.cold_chain_products,
            self.rules,
        )

    @cached_property
    def eligible_for_join(self) -> DataFrame:
        """Eligible product ids, broadcast to the reduced ledgers when measured small."""
        ids = periods.eligible_ids(self.eligible_products)
        return broadcast_if_bounded(ids, self.product_broadcast_max_rows, "eligible_products")

    @cached_property
    def flags_for_join(self) -> DataFrame:
        """Product flags, built once per run and broadcast when measured small."""
        return broadcast_if_bounded(self.product_flags, self.product_broadcast_max_rows, "product_flags")

    # Period bases ---------------------------------------------------------------
    def _base_window(self) -> dict:
        if self.incremental:
            since, empty = self.scan_since
            return {"since": since, "empty": empty}
        return {"as_of": self.as_of}

    @cached_property
    def loss_base(self) -> DataFrame:
        return periods.loss_base(
            self.sources.stock_moves, self.calendar_for_join, self.eligible_for_join,
            rules=self.rules, **self._base_window(),
        )

    @cached_property
    def sales_base(self) -> DataFrame:
        return periods.sales_base(
            self.sources.sales_ledger, self.calendar_for_join, self.eligible_for_join,
            rules=self.rules, **self._base_window(),
        )

    # Roll-ups -------------------------------------------------------------------
    @cached_property
    def loss_by_store(self) -> DataFrame:
        return rollups.loss_by_store(self.loss_base, self.flags_for_join, self.rules)

    @cached_property
    def sales_by_store(self) -> DataFrame:
        return rollups.sales_by_store(self.sales_base, self.flags_for_join, self.rules)

    @cached_property
    def loss_by_product(self) -> DataFrame:
        return rollups.loss_by_product(self.loss_base, self.flags_for_join, self.rules)

    @cached_property
    def sales_by_product(self) -> DataFrame:
        return rollups.sales_by_product(self.sales_base, self.flags_for_join, self.rules)

    def publish_views(self) -> None:
        """Expose the four roll-ups to SQL users as temporary views."""
        for name in ("loss_by_store", "sales_by_store", "loss_by_product", "sales_by_product"):
            getattr(self, name).createOrReplaceTempView(name)

    # Store ratios and marts --------------------------------------------------------
    @cached_property
    def store_segment_shares(self) -> DataFrame:
        return metrics.store_segment_shares(self.loss_by_store)

    @cached_property
    def store_loss_index(self) -> DataFrame:
        return metrics.store_loss_index(self.loss_by_store, self.sales_by_store)

    @cached_property
    def store_severity(self) -> DataFrame:
        return metrics.store_severity(self.loss_by_store, self.sales_by_store, self.rules)

    @cached_property
    def store_daily_loss(self) -> DataFrame:
        return metrics.store_daily_loss(self.loss_by_store)

    @cached_property
    def store_mart_full(self) -> DataFrame:
        s = self.sources
        return marts.store_mart_full(self.loss_by_store, self.sales_by_store, s.store_roster, s.store_security, self.rules)

    @cached_property
    def store_mart(self) -> DataFrame:
        return marts.narrow_store_mart(self.store_mart_full)

    @cached_property
    def product_mart(self) -> DataFrame:
        return marts.product_mart(self.loss_by_product, self.sales_by_product, self.sources.store_roster)
