"""Column functions shared by the models (rounding, ratios, durations, geo, calendar)."""

from vendra.functions.columns import (
    day_diff,
    distance_km,
    elapsed_hours,
    month_index,
    month_start,
    pct,
    r2,
    safe_div,
    split_key,
    sum_or_zero,
    sunday_week,
    to_ts,
    whole_hours,
)

__all__ = [
    "day_diff",
    "distance_km",
    "elapsed_hours",
    "month_index",
    "month_start",
    "pct",
    "r2",
    "safe_div",
    "split_key",
    "sum_or_zero",
    "sunday_week",
    "to_ts",
    "whole_hours",
]
