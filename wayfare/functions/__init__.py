"""Column expressions."""

from wayfare.functions.columns import (
    csv_fields,
    duration_band,
    label_equality,
    label_ranges,
    parse_field,
    parse_mdy_hm,
    safe_ratio,
    season_of_month,
)

__all__ = ["csv_fields", "duration_band", "label_equality", "label_ranges", "parse_field",
           "parse_mdy_hm", "safe_ratio", "season_of_month"]
