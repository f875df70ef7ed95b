"""Request builders for the marketplace that accepts a price and a discount per card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.columns import zero_if_null
from hemline.functions.numbers import parse_integer
from hemline.functions.payloads import (
    DISCOUNT_BODY_SCHEMA,
    discount_body,
    discount_item,
)
from hemline.operators.batching import batch_by_key, batch_by_position
from hemline.operators.checks import ValidationResult, require_columns, validate_rows
from hemline.operators.joins import skew_safe_join
from hemline.operators.ranking import get_latest_per_key
from hemline.plans.cards.listing import get_card_sku_pairs
from hemline.settings import REQUEST_SIZE
from hemline.sources.schemas import SHEET_ORDER

PAYLOAD_COLUMNS = ("nm_id", "price", "discount")


def validate_discount_cells(df: DataFrame) -> ValidationResult:
    """Parse and validate discount rows from workbook text. Each payload value must be an integer or null."""
    parsed_columns = {name: parse_integer(name) for name in PAYLOAD_COLUMNS}
    violations = {
        f"unreadable {name}": F.isnotnull(name) & value.isNull()
        for name, value in parsed_columns.items()
    }
    return validate_rows(
        df,
        violations,
        *SHEET_ORDER,
        "mdc",
        *(value.alias(name) for name, value in parsed_columns.items()),
    )


def _build_request_items(
    df: DataFrame, request_ref: Column, key_column: str
) -> DataFrame:
    item = discount_item(*PAYLOAD_COLUMNS)
    return df.select(
        request_ref.alias("request_ref"),
        F.col(key_column).alias("item_key"),
        item.alias("item"),
    )


def _add_request_body(batches: DataFrame) -> DataFrame:
    return batches.withColumn("request_body", discount_body("items")).drop("items")


def build_requests_per_file(
    sheet: DataFrame, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Batch each file's rows, unchanged and in sheet order, into outbox requests of up to ``batch_size`` items."""
    require_columns(sheet, ["mdc", *PAYLOAD_COLUMNS])
    return _add_request_body(
        batch_by_position(
            _build_request_items(sheet, F.col("source_file"), "row_no"), batch_size
        )
    )


def build_requests_by_card(
    prices: DataFrame, request_ref: str, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Build outbox requests for a single run with one price per card, ordered by card ID."""
    return _add_request_body(
        batch_by_key(
            _build_request_items(prices, F.lit(request_ref), "nm_id"), batch_size
        )
    )


def unpack_discount_requests(requests: DataFrame) -> DataFrame:
    """Parse the JSON bodies of outbox requests into one row per item."""
    items = requests.select(
        "request_ref",
        "request_no",
        F.inline(F.from_json("request_body", DISCOUNT_BODY_SCHEMA)["data"]),
    )
    return items.withColumnRenamed("nmID", "nm_id")


def get_latest_card_prices(sheet: DataFrame) -> DataFrame:
    """Return the latest complete row for each card across all files."""
    return get_latest_per_key(
        sheet.select(*SHEET_ORDER, *PAYLOAD_COLUMNS).dropna(), ["nm_id"], SHEET_ORDER
    )


def get_changed_card_prices(
    changes: DataFrame, cards: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return the new shop price and the latest discount for each card whose SKU was repriced."""
    repriced_skus = changes.filter(
        (F.col("new_price") > 0) & ~F.col("new_price").eqNullSafe(F.col("old_price"))
    )
    repriced_cards = skew_safe_join(
        get_card_sku_pairs(cards), repriced_skus, ["mdc"], "inner"
    )
    prices = repriced_cards.groupBy("nm_id").agg(F.max("new_price").alias("price"))
    discounts = get_latest_per_key(
        sheet.select(*SHEET_ORDER, "nm_id", "discount").dropna(), ["nm_id"], SHEET_ORDER
    )
    return prices.join(discounts, "nm_id", "left").select(
        "nm_id", "price", zero_if_null("discount").alias("discount")
    )
