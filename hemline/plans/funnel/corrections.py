"""Corrections to the stored view counts from the marketplace's exports.

A correction has ``source_file``, ``row_no``, ``nm_id``, ``journey_date`` and ``view_count``. Exports
overlap and revise each other, so the last row in sheet order takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.days import parse_date, parse_serial_date
from hemline.functions.numbers import parse_integer
from hemline.operators.checks import ValidationResult, validate_rows
from hemline.operators.merge import update_matched
from hemline.operators.ranking import get_latest_per_key
from hemline.sources.schemas import SHEET_ORDER
from hemline.sources.tables import read_tables

CARD_DAY_KEYS = ("nm_id", "journey_date")


def validate_export_rows(export: DataFrame) -> ValidationResult:
    """Validate export table rows as corrections. Each row requires a card ID and a yyyy-MM-dd date."""
    journey_date = parse_date("day_text")
    rejection_rules = {
        "no card": F.col("nm_id").isNull(),
        "unreadable day": journey_date.isNull(),
    }
    return validate_rows(
        export,
        rejection_rules,
        *SHEET_ORDER,
        "nm_id",
        journey_date.alias("journey_date"),
        "view_count"
    )


def validate_export_cells(rows: DataFrame) -> ValidationResult:
    """Validate workbook rows as corrections. Dates may also be serial numbers, and views are parsed from strings."""
    journey_date = F.when(F.col("day_is_number"), parse_serial_date("day")).otherwise(
        parse_date("day")
    )
    views = parse_integer("views")
    rejection_rules = {
        "no card": F.col("nm_id").isNull(),
        "unreadable day": journey_date.isNull(),
        "unreadable views": F.col("views").isNotNull() & views.isNull(),
    }
    return validate_rows(
        rows,
        rejection_rules,
        *SHEET_ORDER,
        "nm_id",
        journey_date.alias("journey_date"),
        views.alias("view_count")
    )


def apply_view_corrections(
    journey: DataFrame, corrections: DataFrame, keys: Sequence[str] = CARD_DAY_KEYS
) -> DataFrame:
    """Update the funnel with the latest correction per card and day, even if it is null. No rows are inserted."""
    return update_matched(journey, corrections, keys, SHEET_ORDER)


def count_export_outcomes(export: DataFrame, journey: DataFrame) -> DataFrame:
    """Count the rows per file that are invalid, superseded by a later row, unmatched, changed or unchanged."""
    validation = validate_export_rows(export)
    latest_corrections = get_latest_per_key(
        validation.accepted, CARD_DAY_KEYS, SHEET_ORDER
    )
    # Struct comparison is null-safe, so the min and max show whether all stored rows equal the correction.
    views = F.struct("view_count")
    stored_bounds = journey.groupBy(*CARD_DAY_KEYS).agg(
        F.min(views).alias("lowest"), F.max(views).alias("highest")
    )
    is_changed = (F.col("lowest") != views) | (F.col("highest") != views)
    outcome_counts = (
        latest_corrections.join(stored_bounds, list(CARD_DAY_KEYS), "left")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("winning_rows"),
            F.count_if(is_changed.isNull()).alias("unmatched_rows"),
            F.count_if(is_changed).alias("changed_rows"),
            F.count_if(~is_changed).alias("unchanged_rows"),
        )
    )
    file_counts = validation.marked.groupBy("source_file").agg(
        F.count("*").alias("row_count"), F.count("reason").alias("invalid_rows")
    )
    superseded_count = (
        F.col("row_count") - F.col("invalid_rows") - F.col("winning_rows")
    ).alias("overruled_rows")
    counts = file_counts.join(outcome_counts, "source_file", "left").fillna(0)
    return counts.select(
        *file_counts.columns,
        superseded_count,
        "unmatched_rows",
        "changed_rows",
        "unchanged_rows"
    )


def funnel_export_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the funnel correction and report the effect of each export file."""
    return count_export_outcomes(
        *read_tables(spark, data_dir, "funnel_export", "customer_journey")
    )
