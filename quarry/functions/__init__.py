"""Column helpers: counter parsing, percentages, range bands, labels and row sums."""

from quarry.functions.columns import (
    band_order,
    canonical_label,
    is_malformed_count,
    local_day,
    parse_count,
    percentage,
    range_bucket,
    row_sum,
    safe_ratio,
    strip_space,
)

__all__ = [
    "band_order",
    "canonical_label",
    "is_malformed_count",
    "local_day",
    "parse_count",
    "percentage",
    "range_bucket",
    "row_sum",
    "safe_ratio",
    "strip_space",
]
