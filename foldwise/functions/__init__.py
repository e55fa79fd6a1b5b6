"""Column-level functions built from Spark built-ins, so they stay inside whole-stage codegen."""

from foldwise.functions.columns import (
    portable_hash, safe_divide, days_to_years, calendar_parts, right_closed_bin, numeric_fields,
    string_fields, is_numeric_type, first_digit_run,
)

__all__ = [
    "portable_hash", "safe_divide", "days_to_years", "calendar_parts", "right_closed_bin",
    "numeric_fields", "string_fields", "is_numeric_type", "first_digit_run",
]
