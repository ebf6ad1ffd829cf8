"""Shared column expressions: exact money and ratios, calendar buckets."""

from martsmith.functions.calendar import (MICROS_PER_MINUTE, hour_start, microseconds_between,
                                          month_start, months_apart, weekday_sun0)
from martsmith.functions.exact import (RATIO_SCALE, cents, from_cents, mean_cents, mean_of, money,
                                       percent_of, ratio_fixed, rounded_ratio)

__all__ = [
    "MICROS_PER_MINUTE", "RATIO_SCALE", "cents", "from_cents", "mean_cents", "money",
    "ratio_fixed", "hour_start", "mean_of", "microseconds_between",
    "month_start", "months_apart", "percent_of", "rounded_ratio", "weekday_sun0",
]
