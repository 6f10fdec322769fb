"""Locale-independent formatting of display values and account ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_number,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_extract,
    when,
)

from seatwise.functions.numeric import round_even

# Project-wide formats for currency, dates and account ids such as CUST_0042.
CURRENCY_PREFIX = "Rs."
DATE_FORMAT = "yyyy-MM-dd"
ID_PREFIX = "CUST_"
ID_MIN_DIGITS = 4

_MALFORMED_ID_PATTERN = r"\A *(?i:CUST[_-])?([0-9]++) *\z"


def money_text(amount: Column) -> Column:
    """A whole amount with a comma every three digits, like ``Rs.1,250,000``."""
    return concat(lit(CURRENCY_PREFIX), format_number(amount, 0))


def decimal_text(value: Column, digits: int) -> Column:
    """Format a number with exactly ``digits`` decimal places, rounding half to even. Nulls are preserved."""
    return when(
        value.isNotNull(), format_string(f"%.{digits}f", round_even(value, digits))
    )


def percent_text(share: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, like ``57.0%``."""
    return concat(decimal_text(share * 100, 1), lit("%"))


def date_text(day: Column) -> Column:
    """Format a date as an ISO 8601 string."""
    return date_format(day, DATE_FORMAT)


def account_id(number: Column) -> Column:
    """Build a zero-padded account id from an integer or digit string. Long numbers are never truncated."""
    digits = ltrim(number.cast("string"), lit("0"))
    return concat(
        lit(ID_PREFIX), lpad(digits, greatest(length(digits), lit(ID_MIN_DIGITS)), "0")
    )


def repaired_account_id(raw_id: Column) -> Column:
    """Normalize an account id's spaces, case, zero padding and prefix. Return null if it cannot be parsed."""
    return account_id(nullif(regexp_extract(raw_id, _MALFORMED_ID_PATTERN, 1), lit("")))
