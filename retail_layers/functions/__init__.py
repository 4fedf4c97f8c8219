"""Column expressions: ages, months, UTC dates, amounts and id checks."""

from retail_layers.functions.columns import (
    HEX_ID_PATTERN, NOT_INFORMED, age_in_years, exact_sum, first_ascii_letter, first_digit,
    is_hex_id, line_amount, month_start, normalized_id, utc_date, utc_midnight_seconds,
)

__all__ = [
    "HEX_ID_PATTERN", "NOT_INFORMED", "age_in_years", "exact_sum", "first_ascii_letter",
    "first_digit", "is_hex_id", "line_amount", "month_start", "normalized_id", "utc_date",
    "utc_midnight_seconds",
]
