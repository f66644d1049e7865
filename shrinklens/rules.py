"""Business rules of the shrinkage report.

Every value that decides which ledger rows count, how products are segmented and how
stores are banded lives in one frozen dataclass, so a caller can run the same jobs
under other rules without touching the code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2025, 1, 3)


@dataclass(frozen=True)
class Rules:
    # A physical count leaves adjustment movements of these types whose document has a '/'.
    marker_types: tuple[str, ...] = ("EA", "SA", "E9", "S9")
    marker_document_mark: str = "/"
    # Unknown-loss movement types: exactly two characters, the second one of these.
    loss_type_second_chars: tuple[str, ...] = ("A", "O", "9", "6")
    # Documents holding this text are opening-stock loads, never loss.
    opening_stock_document: str = "INVT.INI.EF"
    # Category subtrees left out of loss and sales (literal prefixes of the dotted code).
    excluded_category_prefixes: tuple[str, ...] = ("3", "1.101.009", "1.102.009", "2.504.001")
    # The level-2 node of a category code: its first five characters plus this suffix.
    level2_prefix_length: int = 5
    level2_suffix: str = ".000.00.00.00.00.00"
    # Level-1 and level-3 keys used by the category roll-up.
    level1_prefix_length: int = 1
    level1_suffix: str = ".000.000.00.00.00.00.00"
    level3_prefix_length: int = 9
    level3_suffix: str = ".00.00.00.00.00"
    # Normalised level-2 names of the prescription and sales-floor segments.
    rx_level2_names: tuple[str, ...] = ("RX",)
    floor_level2_names: tuple[str, ...] = ("OTC", "DERMO", "HIGIENE", "BELEZA")
    # Cold-storage zones: upper-cased (not trimmed) description starts with one of these.
    cold_zone_prefixes: tuple[str, ...] = ("TERMO", "GELA")
    # Own-brand products carry this code once trimmed and upper-cased.
    own_brand_code: str = "S"
    # Movement types of the grt segment, which belongs to the movement, not the product.
    grt_move_types: tuple[str, ...] = ("EO", "SO")
    # History: two calendar years back from the run date, three counts kept.
    lookback_years: int = 2
    counts_kept: int = 3
    # A store stays in the daily scope for this many days into the next month.
    grace_days: int = 5
    # Severity bands on the current loss as a percentage of current sales, highest first.
    # Below the lowest cut the band is `low_band`; exactly on the lowest cut it is NULL.
    severity_cuts: tuple[tuple[str, str], ...] = (("Extrema", "0.70"), ("Alta", "0.40"), ("Media", "0.30"))
    low_band: str = "Baixa"


RULES = Rules()

# Product segments in their published order. grt is a movement segment: it has loss
# columns and shares but no sales columns and no index.
PRODUCT_SEGMENTS: tuple[str, ...] = ("rx", "floor", "controlled_cold", "direct", "own_brand")
LOSS_SEGMENTS: tuple[str, ...] = ("rx", "floor", "controlled_cold", "direct", "grt", "own_brand")
SALES_SEGMENTS: tuple[str, ...] = PRODUCT_SEGMENTS
PERIODS: tuple[str, ...] = ("cur", "prev")


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_years(day: dt.date, years: int) -> dt.date:
    """Calendar-year shift where 29 February lands on 28 February."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def lookback_start(as_of, rules: Rules = RULES) -> dt.date:
    """First day inside the look-back: as_of minus the look-back years."""
    return shift_years(as_date(as_of), -rules.lookback_years)


def active_start(as_of, rules: Rules = RULES) -> dt.date:
    """First day of the month, or of the previous month within the grace days."""
    day = as_date(as_of)
    first = day.replace(day=1)
    if day.day <= rules.grace_days:
        first = (first - dt.timedelta(days=1)).replace(day=1)
    return first
