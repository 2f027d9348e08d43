"""Column expressions shared by the jobs: value parsing, rounding, codes and names."""

from statlake.functions.values import (
    code_prefix,
    is_numeric_value,
    is_year_code,
    percent_of,
    read_number,
    round_half_up,
    safe_divide,
)

__all__ = [
    "code_prefix",
    "is_numeric_value",
    "is_year_code",
    "percent_of",
    "read_number",
    "round_half_up",
    "safe_divide",
]
