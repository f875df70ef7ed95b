"""Validate the card list and parse its IDs as numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code, model_code
from hemline.functions.numbers import parse_id
from hemline.operators.checks import ValidationResult, validate_rows
from hemline.operators.numbering import add_row_numbers
from hemline.sources.tables import read_table


def validate_cards(cards: DataFrame) -> ValidationResult:
    """Accept cards whose IDs are numeric or null, and reject those with unparseable IDs."""
    parsed_ids = {name: parse_id(name) for name in ("nm_id", "imt_id")}
    rejection_rules = {
        f"unreadable {name}": F.isnotnull(name) & value.isNull()
        for name, value in parsed_ids.items()
    }
    id_cols = [value.alias(name) for name, value in parsed_ids.items()]
    return validate_rows(
        cards,
        rejection_rules,
        model_code("vendor_code").alias("model_code"),
        "vendor_code",
        *id_cols,
    )


def get_valid_cards(cards: DataFrame) -> DataFrame:
    """Return the valid cards with ``model_code``, ``vendor_code``, and numeric ``nm_id`` and ``imt_id``."""
    return validate_cards(cards).accepted


def get_sku_per_card(cards: DataFrame) -> DataFrame:
    """Return ``mdc`` and ``model_code`` for each raw ``nm_id``, derived from its minimum ``vendor_code``.

    The funnel uses the raw ``nm_id`` string as its join key. One row per card prevents join fan-out
    from inflating its measures.
    """
    codes_df = (
        cards.dropna(subset=["nm_id", "vendor_code"])
        .groupBy("nm_id")
        .agg(F.min("vendor_code").alias("code"))
    )
    return codes_df.select(
        "nm_id",
        normalise_code("code").alias("mdc"),
        model_code("code").alias("model_code"),
    )


def get_card_sku_pairs(cards: DataFrame) -> DataFrame:
    """Return all distinct pairs of numeric card ID and normalised SKU code."""
    pairs_df = cards.select(
        parse_id("nm_id").alias("nm_id"), normalise_code("vendor_code").alias("mdc")
    )
    return pairs_df.filter(F.col("nm_id").isNotNull()).distinct()


def sort_cards(cards: DataFrame) -> DataFrame:
    """Return the valid cards with a ``list_no`` row number ordered by SKU, card and bundle."""
    valid_df = get_valid_cards(cards)
    order = [F.asc_nulls_last(name) for name in ("vendor_code", "nm_id", "imt_id")]
    return add_row_numbers(valid_df, order, "list_no").select(
        "list_no", *valid_df.columns
    )


def sorted_card_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full card list in SKU order, with row numbers for pagination."""
    return sort_cards(read_table(spark, data_dir, "cards"))
