"""Column expressions: signed values, period tests, ratios, bands and text normalisation."""

from .columns import (
    at_or_after,
    daily_rate,
    days_between,
    derived_category_key,
    event_date,
    in_period,
    month_start,
    ntz_midnight,
    period_sum,
    safe_divide,
    severity_band,
    signed_move_value,
    starts_with_any,
    upper_trim,
    upper_trim_ws,
)

__all__ = [
    "at_or_after",
    "daily_rate",
    "days_between",
    "derived_category_key",
    "event_date",
    "in_period",
    "month_start",
    "ntz_midnight",
    "period_sum",
    "safe_divide",
    "severity_band",
    "signed_move_value",
    "starts_with_any",
    "upper_trim",
    "upper_trim_ws",
]
