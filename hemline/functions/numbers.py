"""Parsers for numeric strings. Invalid input becomes null instead of failing the job.

Spark's casts are more permissive than the source systems: they accept '1d', 'NaN' and stray line
breaks. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.columns import ColumnOrName, as_column, zero_if_null

MONEY = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_SCIENTIFIC = _DECIMAL + r"([eE][+-]?[0-9]+)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def _replace(text: ColumnOrName, old: str, new: str = "") -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount with no-break spaces as thousands separators and a decimal comma or point.

    Rounds to the nearest kopeck, with ties away from zero. Regular spaces are allowed only as leading or
    trailing padding. Scientific notation is rejected.
    """
    return _cast_if_matches(
        F.trim(_replace(_replace(text, NO_BREAK_SPACE), ",", ".")), _DECIMAL, MONEY
    )


def truncate_price(amount: ColumnOrName) -> Column:
    """Truncate an amount toward zero to whole roubles; an unknown (null) price becomes 0."""
    return zero_if_null(amount).cast("long")


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove all regular and no-break spaces."""
    return _replace(_replace(text, NO_BREAK_SPACE), " ")


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a warehouse quantity, ignoring regular and no-break spaces. Blank is 0; commas are invalid."""
    cleaned = remove_spaces(text)
    return F.when(cleaned == "", 0.0).otherwise(
        finite_or_null(_cast_if_matches(cleaned, _SCIENTIFIC, "double"))
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number from a sheet cell, allowing a sign, decimal point, exponent and space padding."""
    return finite_or_null(_cast_if_matches(F.trim(text), _SCIENTIFIC, "double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a bigint, returning null on overflow or any other format."""
    return _cast_if_matches(as_column(text), _INTEGER, "long")


def parse_id(text: ColumnOrName) -> Column:
    """Trim and parse an integer card or bundle ID, avoiding a lossy cast to double."""
    return parse_integer(F.trim(text))
