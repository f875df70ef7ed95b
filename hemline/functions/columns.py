"""General helpers for building column expressions."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Treat null as false so that the condition can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. '0' and a single space count as non-empty."""
    return is_true(as_column(text) != "")


def isin_null_safe(value: ColumnOrName, choices: Collection) -> Column:
    """Check membership like ``isin``, except that None in ``choices`` matches null."""
    in_choices = as_column(value).isin(
        [choice for choice in choices if choice is not None]
    )
    return in_choices | F.isnull(value) if None in choices else in_choices


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    divisor = as_column(denominator).cast("double")
    return F.try_divide(
        as_column(numerator).cast("double"), F.when(divisor > 0, divisor)
    )


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(default))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array, in rule order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in rules.items()))
    )


def collect_distinct(value: ColumnOrName) -> Column:
    """Collect a group's distinct values in ascending order, with one trailing null if any value is null."""
    non_nulls = F.sort_array(F.collect_set(value))
    return F.when(
        F.bool_or(F.isnull(value)), F.concat(non_nulls, F.array(F.lit(None)))
    ).otherwise(non_nulls)


def deterministic_sum(value: ColumnOrName, places: int = 12) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(as_column(value).cast(f"decimal(38,{places})"))
