"""Scalar column functions.

All are built-in Spark expressions so they stay inside whole-stage code
generation, and all behave the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published value: optional sign, digits, optionally a point and more digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The text the API uses for "not a number".
NAN_TEXT = "NaN"
# Period codes that are years.
YEAR_CODE = r"^[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(value: Column | str) -> Column:
    """Read a published value text as a double.

    Surrounding blanks are ignored.  A decimal numeral gives its value, 'NaN'
    gives NaN, and anything else (the symbols '-', '..', '...', 'X', empty
    text, words, NULL) gives NULL.
    """
    text = F.regexp_replace(_col(value), r"^\s+|\s+$", "")
    return (
        F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast("double"))
        .when(text == NAN_TEXT, F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_numeric_value(value: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def is_year_code(code: Column | str) -> Column:
    """True when a period code is a four-digit year."""
    return F.coalesce(_col(code).rlike(YEAR_CODE), F.lit(False))


def round_half_up(x: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals with halves away from zero (not banker's rounding)."""
    return F.round(_col(x), scale)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL, never an error, for a zero or NULL denominator."""
    return F.try_divide(_col(numerator), _col(denominator))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """part / total * 100, dividing first; NULL for a zero or NULL total."""
    return safe_divide(part, total) * F.lit(100.0)


def code_prefix(code: Column | str, length: int = 1) -> Column:
    """The first ``length`` characters of a territory code; NULL stays NULL."""
    return F.substring(_col(code), 1, length)


def sql_read_number(x: str) -> str:
    """``read_number`` as DuckDB SQL text, for checking jobs against SQL."""
    t = f"trim({x}, ' \t\n\r\x0b\x0c')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) "
            f"WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) END)")
