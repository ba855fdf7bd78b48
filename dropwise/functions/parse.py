"""Strict text-to-type rules for raw values, as Column expressions.

Every landed value arrives as text. These rules convert it to its contract
type or to null, and never trim: Spark's own casts accept leading blanks,
``inf``, ``0000-01-01`` or three-digit months, so each cast is guarded by an
anchored pattern first. All of it stays inside generated code.

Every row pays for these rules several times, so dates are cast rather than
parsed by a format, which takes three times as long for a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# NaN or Infinity in any case.
NO_NUMBER_PATTERN = r"^(?i)[+-]?(nan|infinity)\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Year-month with a four-digit year and a one- or two-digit month.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """BIGINT when the text is a signed ASCII integer fitting 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_float(c: Column | str) -> Column:
    """DOUBLE when the text is a decimal number, NaN or Infinity, else null."""
    c = _col(c)
    # Spark's cast reads "nan" but not a signed "-nan"; drop the sign first.
    unsigned_nan = F.regexp_replace(c, r"^[+-](?i)(nan)\z", "$1")
    number = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return number.when(c.rlike(NO_NUMBER_PATTERN), unsigned_nan.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """DATE when the text is a real calendar date written year-month-day."""
    c = _col(c)
    # Year zero is not a calendar year.
    return F.when(c.rlike(DATE_PATTERN) & ~c.startswith("0000"), c.try_cast("date"))


def parse_month(c: Column | str) -> Column:
    """DATE of the first day when the text is a year-month with month 1..12."""
    c = _col(c)
    return F.when(c.rlike(MONTH_PATTERN) & ~c.startswith("0000"), c.try_cast("date"))


PARSERS = {
    "int": parse_integer,
    "float": parse_float,
    "date": parse_date,
    "month": parse_month,
}


def parse_as(type_name: str, c: Column | str) -> Column:
    """Parse raw text as a contract type; text columns pass through unchanged."""
    if type_name in PARSERS:
        return PARSERS[type_name](c)
    return _col(c)
