"""Data quality checks for schemas, keys and rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemline.functions.columns import ColumnOrName, first_matching_label


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing column."""
    existing_cols = {name.lower() for name in df.columns}
    missing = sorted(
        name for name in required_cols if name.lower() not in existing_cols
    )
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")
    return df


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by name, filling missing columns with null and dropping extra ones."""
    return df.to(schema.toNullable())


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``row_count`` and ``version_count``.

    A version is a distinct row, so a ``version_count`` of 1 means that the rows are exact duplicates.
    ``extra_aggs`` are additional aggregates over a key's versions.
    """
    versions_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        versions_df.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            *extra_aggs,
        )
        .filter(F.col("row_count") > 1)
    )


@dataclass(frozen=True)
class ValidationResult:
    """Result of row validation. ``marked`` is the input with a rejection ``reason``, null for valid rows."""

    marked: DataFrame
    accepted: DataFrame

    @property
    def refused(self) -> DataFrame:
        """The rejected rows, with their original columns and rejection ``reason``."""
        return self.marked.filter(F.col("reason").isNotNull())


def validate_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column], *columns: ColumnOrName
) -> ValidationResult:
    """Label invalid rows with the first matching rejection rule, and select ``columns`` from the valid rows."""
    flagged_df = df.withColumn("reason", first_matching_label(rejection_rules))
    return ValidationResult(
        flagged_df, flagged_df.filter(F.col("reason").isNull()).select(*columns)
    )
