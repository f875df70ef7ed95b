"""Data quality checks to run on price sheets before their rows are sent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.columns import all_matching_labels, is_true, is_non_empty
from hemline.functions.numbers import finite_or_null, parse_number
from hemline.operators.joins import skew_safe_join
from hemline.plans.cards.listing import get_card_sku_pairs
from hemline.plans.repricing.sales import is_invalid_number
from hemline.settings import MAX_DISCOUNT
from hemline.sources.schemas import SHEET_ORDER
from hemline.sources.tables import read_table, read_tables


def _flag_duplicates(sheet: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag for rows whose ``nm_id`` appears earlier in the same file.

    Uses an aggregation and a join instead of a window to avoid sorting a hot key's rows in a single task.
    """
    keys = ["source_file", "nm_id"]
    row_ranges = sheet.groupBy(*keys).agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )
    joined = skew_safe_join(
        sheet, row_ranges.filter(F.col("first_row") < F.col("last_row")), keys
    )
    return joined.select(
        *sheet.columns, is_true(F.col("row_no") > F.col("first_row")).alias("repeated")
    )


def _explode_violations(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    return df.select(
        *SHEET_ORDER, F.explode(all_matching_labels(violations)).alias("fault")
    )


def find_discount_violations(sheet: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per rule violation in the discount sheet, including mismatches with the card list."""
    listings = get_card_sku_pairs(cards)
    flagged = _flag_duplicates(sheet).withColumn("mdc", normalise_code("mdc"))
    flagged = skew_safe_join(
        flagged,
        listings.select("nm_id", F.lit(True).alias("card_known")).distinct(),
        ["nm_id"],
    )
    flagged = skew_safe_join(
        flagged, listings.withColumn("sku_matches", F.lit(True)), ["nm_id", "mdc"]
    )
    violations = {
        "missing_value": F.isnull("nm_id") | F.isnull("price") | F.isnull("discount"),
        "bad_price": F.col("price") <= 0,
        "bad_discount": ~F.col("discount").between(0, MAX_DISCOUNT),
        "repeated_card": F.col("repeated"),
        "unknown_card": F.isnotnull("nm_id") & ~is_true("card_known"),
        "wrong_sku": F.col("card_known") & F.isnotnull("mdc") & ~is_true("sku_matches"),
    }
    return _explode_violations(flagged, violations)


def find_sale_violations(sheet: DataFrame) -> DataFrame:
    """Return one row per rule violation in the sale-price sheet."""
    sale_price = parse_number("sale_price")
    has_valid_price = is_true(finite_or_null("price") > 0)
    violations = {
        "no_sku": ~is_non_empty("nm_id"),
        "repeated_sku": is_non_empty("nm_id") & F.col("repeated"),
        "bad_price": ~has_valid_price,
        "unreadable_sale": is_invalid_number("sale_price"),
        "bad_sale": sale_price <= 0,
        "sale_not_lower": has_valid_price & (sale_price >= F.col("price")),
    }
    return _explode_violations(_flag_duplicates(sheet), violations)


def discount_sheet_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount rows that the marketplace would reject or apply to the wrong product."""
    return find_discount_violations(
        *read_tables(spark, data_dir, "discount_sheet", "cards")
    )


def sale_sheet_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale-price rows with missing, unparseable or inconsistent values."""
    return find_sale_violations(read_table(spark, data_dir, "sale_sheet"))
