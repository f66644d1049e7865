"""Published jobs: one function per report, each reading the source tables under a folder.

Every job takes `(spark, source_dir)` plus optional parameters and returns a DataFrame.
Building one may already write small tables, such as the count calendar; the result itself
is lazy and never collected. Jobs of one run date share their derived relations through
`ShrinkageRun`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import approx, checks, cleaning, costs, counts, history, marts, models, periods, products, reports
from .plans import refresh
from .plans.run import ShrinkageRun
from .plans.sizing import kept_table
from .plans.tables import BUCKET_COLUMNS, COUNT_CALENDAR, PRODUCT_FLAGS, MartStore, with_buckets, work_root, write_parquet
from .rules import DEFAULT_AS_OF
from .sources import LazySources, read_table


def full_run(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> ShrinkageRun:
    """A full-mode run over every store with the two-year look-back."""
    return ShrinkageRun(LazySources(spark, source_dir), as_of)


# Scans ---------------------------------------------------------------------------------
def scan_stock_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock-movement ledger exactly as delivered, with its declared schema enforced."""
    return read_table(spark, source_dir, "stock_moves")


def scan_sales_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales ledger exactly as delivered, with its declared schema enforced."""
    return read_table(spark, source_dir, "sales_ledger")


# Counts --------------------------------------------------------------------------------
def count_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock movements that mark a physical count."""
    return counts.count_markers(read_table(spark, source_dir, "stock_moves"))


def active_stores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores counted this month (or last month during the grace days)."""
    return counts.active_stores(read_table(spark, source_dir, "stock_moves"), as_of)


def monthly_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One count date per store and calendar month inside the look-back."""
    return full_run(spark, source_dir, as_of).monthly_counts


def _replaced(spark: SparkSession, table: str, rows: DataFrame, root: str | None) -> DataFrame:
    """Replace a table under `root` (default: a new folder in the shared checkpoint folder) and read it back."""
    store = MartStore(spark, root or work_root(spark, table))
    return store.read(table, store.replace_table(table, rows))


def count_calendar(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Each store's three latest count dates, d1 > d2 > d3; replaces the published table under `root`."""
    return _replaced(spark, COUNT_CALENDAR, full_run(spark, source_dir, as_of).count_calendar, root)


def incremental_bound(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Earliest date a daily refresh must read (safe) and the narrower third-count bound."""
    moves = read_table(spark, source_dir, "stock_moves")
    scope = counts.active_stores(moves, as_of)
    return counts.incremental_bound(counts.count_calendar(moves, as_of, scope))


# Ledger filters ------------------------------------------------------------------------
def unknown_loss_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements that count as unknown loss."""
    return periods.unknown_loss_moves(read_table(spark, source_dir, "stock_moves"))


def lookback_moves(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Movements inside the two-year look-back."""
    return periods.lookback_moves(read_table(spark, source_dir, "stock_moves"), as_of)


def signed_move_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed cost value of every movement."""
    return periods.signed_move_values(read_table(spark, source_dir, "stock_moves"))


# Products ------------------------------------------------------------------------------
def eligible_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose category counts towards loss and sales."""
    return products.eligible_products(read_table(spark, source_dir, "products"))


def category_level2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's normalised level-2 category."""
    return full_run(spark, source_dir).category_level2


def direct_delivery_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products delivered straight to stores and never to a warehouse."""
    return full_run(spark, source_dir).direct_delivery_products


def cold_chain_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products kept in a cold zone, by warehouse zone or by shelf slot."""
    return full_run(spark, source_dir).cold_chain_products


def slot_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelf slots resolved to their picking zone."""
    return products.slot_zones(read_table(spark, source_dir, "slots"), read_table(spark, source_dir, "zones"))


def product_flags(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Five 0/1 segment flags per product; replaces the published table under `root`."""
    return _replaced(spark, PRODUCT_FLAGS, full_run(spark, source_dir).product_flags, root)


# Bases, roll-ups, ratios and marts -----------------------------------------------------
def loss_base(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net unknown loss per store, product and movement type for both periods."""
    return full_run(spark, source_dir, as_of).loss_base


def sales_base(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales per store and product for both periods."""
    return full_run(spark, source_dir, as_of).sales_base


def _published(spark: SparkSession, source_dir: str, as_of, name: str) -> DataFrame:
    run = full_run(spark, source_dir, as_of)
    run.publish_views()
    return getattr(run, name)


def loss_by_store(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segmented loss per store, published as the view `loss_by_store`."""
    return _published(spark, source_dir, as_of, "loss_by_store")


def sales_by_store(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segmented sales per store, published as the view `sales_by_store`."""
    return _published(spark, source_dir, as_of, "sales_by_store")


def loss_by_product(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segmented loss per store and product, published as the view `loss_by_product`."""
    return _published(spark, source_dir, as_of, "loss_by_product")


def sales_by_product(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segmented sales per store and product, published as the view `sales_by_product`."""
    return _published(spark, source_dir, as_of, "sales_by_product")


def store_segment_shares(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each segment's share of a store's loss."""
    return full_run(spark, source_dir, as_of).store_segment_shares


def store_loss_index(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss-to-sales indices per store."""
    return full_run(spark, source_dir, as_of).store_loss_index


def store_severity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Severity band per store."""
    return full_run(spark, source_dir, as_of).store_severity


def store_daily_loss(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss per day of each count period."""
    return full_run(spark, source_dir, as_of).store_daily_loss


def store_mart(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-store report (published columns)."""
    return full_run(spark, source_dir, as_of).store_mart


def product_mart(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-store, per-product report."""
    return full_run(spark, source_dir, as_of).product_mart



# Reports -------------------------------------------------------------------------------
def loss_by_move_type(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss per store and movement type for both periods."""
    return reports.loss_by_move_type(full_run(spark, source_dir, as_of).loss_base)


def loss_by_category_level2(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss and sales per store and level-2 category for both periods."""
    run = full_run(spark, source_dir, as_of)
    return reports.loss_by_category_level2(run.loss_base, run.sales_base, run.category_level2)


def regional_loss_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store-mart loss and sales rolled up supervisor -> regional group -> director -> chain."""
    return reports.regional_loss_rollup(full_run(spark, source_dir, as_of).store_mart_full)


def severity_by_region(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores per regional group and severity band."""
    return reports.severity_by_region(full_run(spark, source_dir, as_of).store_mart)


def top_loss_products_per_store(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k products with the largest current loss per store."""
    return reports.top_loss_products_per_store(full_run(spark, source_dir, as_of).product_mart, k)


def top_loss_stores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The k stores with the highest current loss-to-sales index."""
    return reports.top_loss_stores(full_run(spark, source_dir, as_of).store_mart_full, k)


def loss_trend_by_store(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each store's daily loss rose or fell between its two periods."""
    return reports.loss_trend_by_store(full_run(spark, source_dir, as_of).store_mart_full)


def period_loss_all_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss and sales for every period between consecutive counts in the look-back."""
    run = full_run(spark, source_dir, as_of)
    moves, sales = run.recent_moves, periods.lookback_moves(run.sources.sales_ledger, run.as_of)
    return reports.period_loss_all_counts(moves, sales, run.eligible_for_join, run.written_counts)


def count_adjustment_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Marker rows, products and net value of each monthly count."""
    run = full_run(spark, source_dir, as_of)
    return reports.count_adjustment_summary(run.recent_moves, run.monthly_counts)


def security_profile_loss(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current loss and sales per combination of store security measures."""
    return reports.security_profile_loss(full_run(spark, source_dir, as_of).store_mart)


def category_rollup_all_levels(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chain-wide loss and sales at category levels one to three."""
    run = full_run(spark, source_dir, as_of)
    s = run.sources
    return reports.category_rollup_all_levels(run.loss_base, run.sales_base, s.products, s.categories)


def monthly_loss_and_sales(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss and sales per store and calendar month over the look-back."""
    run = full_run(spark, source_dir, as_of)
    s = run.sources
    return reports.monthly_loss_and_sales(s.stock_moves, s.sales_ledger, run.eligible_for_join, as_of)


# Checks --------------------------------------------------------------------------------
def validate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys held by more than one row."""
    s = LazySources(spark, source_dir)
    return checks.validate_dimension_keys(s.store_roster, s.store_security, s.products, s.categories)


def orphan_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows whose product or store has no master or roster row."""
    s = LazySources(spark, source_dir)
    return checks.orphan_moves(s.stock_moves, s.sales_ledger, s.products, s.store_roster)


def duplicate_ledger_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger line ids delivered more than once."""
    s = LazySources(spark, source_dir)
    return checks.duplicate_ledger_rows(s.stock_moves, s.sales_ledger)


def late_moves_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loss rows that reached the ledger after the count closing their period."""
    run = full_run(spark, source_dir, as_of)
    return checks.late_moves_report(run.sources.stock_moves, run.calendar_for_join, run.eligible_for_join, as_of)


def stores_without_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Roster stores with fewer than three counts in the look-back."""
    run = full_run(spark, source_dir, as_of)
    return checks.stores_without_counts(run.sources.store_roster, run.monthly_counts)


def sales_without_loss_stores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mart stores with sales but no count dates."""
    run = full_run(spark, source_dir, as_of)
    return checks.sales_without_loss_stores(run.store_mart, run.count_calendar)


def mart_consistency_check(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store and measure pairs where the product mart does not add up to the store mart."""
    run = full_run(spark, source_dir, as_of)
    return checks.mart_consistency_check(run.store_mart_full, run.product_mart)


# Writers -------------------------------------------------------------------------------
def refresh_full(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """First load of both marts under `root` (default: a new folder in the shared
    checkpoint folder); returns the published store mart read back."""
    root = root or work_root(spark, "marts")
    return refresh.refresh(spark, LazySources(spark, source_dir), root, as_of, mode="full").store_mart()


def refresh_auto(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF, mode: str = "auto") -> DataFrame:
    """Full load when the marts under `root` are missing, daily refresh otherwise."""
    return refresh.refresh(spark, LazySources(spark, source_dir), root, as_of, mode=mode).store_mart()


def write_hash_buckets(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Write the product mart in 10 store x 16 product hash buckets; return it read back."""
    path = path or work_root(spark, "product_mart_buckets")
    mart = full_run(spark, source_dir, as_of).product_mart
    write_parquet(with_buckets(mart), path, bucketed=True)
    return spark.read.parquet(path).select(*marts.PRODUCT_MART_COLUMNS, *BUCKET_COLUMNS)


def clean_ledger_restatement(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Each store's current loss, sales and severity from the ledgers as delivered and from clean ones.

    Every correction is recorded in the table written to `path` (default: a new folder in
    the shared checkpoint folder).
    """
    run = full_run(spark, source_dir, as_of)
    moves, sales = run.sources.stock_moves, run.sources.sales_ledger
    records = cleaning.corrections(moves, "move_id", "stock_moves").unionByName(cleaning.corrections(sales, "sale_id", "sales_ledger"))
    write_parquet(records, path or work_root(spark, "ledger_corrections"))
    clean_sources = run.sources.materialize().with_tables(
        stock_moves=cleaning.clean_ledger(run.recent_moves, "move_id"),
        sales_ledger=cleaning.clean_ledger(periods.lookback_moves(sales, run.as_of), "sale_id"),
    )
    clean = ShrinkageRun(clean_sources, as_of)
    return cleaning.restatement(
        cleaning.severity_with_date(run.store_severity, run.calendar_for_join),
        cleaning.severity_with_date(clean.store_severity, clean.calendar_for_join),
    )


def missing_cost_restatement(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Each store's loss with the movements that lack a unit cost valued at the product's last known one.

    Every cost found is kept in the table written to `path` (default: a new folder in the
    shared checkpoint folder), with the movement it came from.
    """
    run = full_run(spark, source_dir, as_of)
    moves = run.sources.stock_moves
    gaps = costs.losses_without_cost(moves, run.calendar_for_join, run.eligible_for_join, run.as_of, run.rules)
    missing = kept_table(gaps, "losses_without_cost")
    found = missing.join(costs.last_known_costs(moves, missing), ["product_id", "occurred_at"])
    path = path or work_root(spark, "costs_found")
    write_parquet(found, path)
    return costs.restated_loss(run.loss_base, missing, spark.read.schema(found.schema).parquet(path))


def store_mart_history(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, months: int = 24, root: str | None = None
) -> DataFrame:
    """The store mart as each past month end would have published it, kept as a table under `root`.

    Months that the table holds already are replaced, never added to. The default root is a
    new folder in the shared checkpoint folder.
    """
    run = full_run(spark, source_dir, as_of)
    s = run.sources
    run_dates = history.month_ends(as_of, months)
    # Both hold a row per store and day, and are used several times.
    loss_days = kept_table(history.known_loss(s.stock_moves, run.eligible_for_join, run_dates), "known_loss")
    sales_days = kept_table(history.known_sales(s.sales_ledger, run.eligible_for_join, run_dates), "known_sales")
    filled = history.store_mart_history(loss_days, sales_days, s.store_roster, run_dates)
    return refresh.refill_history(MartStore(spark, root or work_root(spark, "history")), filled)


# Approximate summaries and samples -----------------------------------------------------
def approx_loss_index_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quantiles of the stores' current loss-to-sales index."""
    return approx.approx_loss_index_quantiles(full_run(spark, source_dir, as_of).store_mart_full)


def approx_distinct_products_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products moved per store over the whole ledger."""
    return approx.approx_distinct_products_by_store(read_table(spark, source_dir, "stock_moves"))


def approx_top_loss_products(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Chain-wide products carrying the most unknown loss over the look-back."""
    run = full_run(spark, source_dir, as_of)
    s = run.sources
    return approx.top_loss_products(s.stock_moves, run.eligible_for_join, s.products, as_of, k)


def sample_loss_moves(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of the unknown-loss movements."""
    return approx.sample_loss_moves(read_table(spark, source_dir, "stock_moves"), fraction, seed)


# Loss profiles -------------------------------------------------------------------------
def store_loss_clusters(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Stores grouped by how their current loss is made up of segments (k-means)."""
    return models.store_loss_clusters(full_run(spark, source_dir, as_of).store_mart_full, k)


def product_period_loss(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unknown loss per store, product and consecutive count period in the look-back."""
    run = full_run(spark, source_dir, as_of)
    return models.product_period_loss(run.recent_moves, run.eligible_for_join, run.written_counts)


def loss_anomaly_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store x product current loss per unit of store sales, scored against its history and its peers."""
    run = full_run(spark, source_dir, as_of)
    sales = periods.lookback_moves(run.sources.sales_ledger, run.as_of)
    period_loss = models.product_period_loss(run.recent_moves, run.eligible_for_join, run.written_counts)
    store_sales = reports.period_loss_all_counts(run.recent_moves, sales, run.eligible_for_join, run.written_counts)
    return models.loss_anomaly_scores(period_loss, store_sales, run.written_counts)


def severity_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each store's predicted severity band for its next count period; hardly better than its last band."""
    run = full_run(spark, source_dir, as_of)
    history = models.store_period_history(period_loss_all_counts(spark, source_dir, as_of), run.sources.store_security)
    return models.severity_forecast(history)
