"""Request builders for the marketplace that accepts a price and an optional, time-limited sale price per SKU."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.columns import is_non_empty
from hemline.functions.numbers import finite_or_null, parse_number
from hemline.functions.payloads import SALE_BODY_SCHEMA, SaleTerms, sale_body, sale_item
from hemline.operators.batching import batch_by_position, build_one_batch_per_run
from hemline.operators.checks import ValidationResult, validate_rows
from hemline.settings import REQUEST_SIZE
from hemline.sources.schemas import SHEET_ORDER


def is_invalid_number(column: str) -> Column:
    """Return whether a text column's value is neither empty nor a finite number."""
    return is_non_empty(column) & parse_number(column).isNull()


def _validate_sales(
    df: DataFrame, price: Column, *text_columns: str
) -> ValidationResult:
    violations = {
        f"unreadable {name}": is_invalid_number(name) for name in text_columns
    }
    sale_price = parse_number("sale_price")
    return validate_rows(
        df,
        violations,
        *SHEET_ORDER,
        "nm_id",
        price.alias("price"),
        sale_price.alias("sale_price"),
    )


def validate_sale_rows(sheet: DataFrame) -> ValidationResult:
    """Validate sale rows with a numeric price. Non-finite prices become null, as JSON cannot represent them."""
    return _validate_sales(sheet, finite_or_null("price"), "sale_price")


def validate_sale_cells(df: DataFrame) -> ValidationResult:
    """Parse and validate sale rows from workbook text."""
    return _validate_sales(df, parse_number("price"), "price", "sale_price")


def _build_request_items(df: DataFrame, terms: SaleTerms) -> DataFrame:
    return df.select(
        F.col("source_file").alias("request_ref"),
        F.col("row_no").alias("item_key"),
        sale_item("nm_id", "price", "sale_price", terms).alias("item"),
    )


def _add_request_body(batches: DataFrame, terms: SaleTerms) -> DataFrame:
    return batches.withColumn("request_body", sale_body("items", terms)).drop("items")


def build_one_request_per_file(
    valid_rows: DataFrame, files: DataFrame, terms: SaleTerms
) -> DataFrame:
    """Build one outbox request for each of ``files``, containing its validated rows (if any) in sheet order."""
    request_refs = files.select(F.col("source_file").alias("request_ref"))
    return _add_request_body(
        build_one_batch_per_run(_build_request_items(valid_rows, terms), request_refs),
        terms,
    )


def build_batched_requests(
    valid_rows: DataFrame, terms: SaleTerms, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Batch each file's validated rows, in sheet order, into outbox requests of up to ``batch_size`` items."""
    return _add_request_body(
        batch_by_position(_build_request_items(valid_rows, terms), batch_size), terms
    )


def unpack_sale_requests(requests: DataFrame) -> DataFrame:
    """Parse the JSON bodies of outbox requests into one row per item, numbered from 1 within each request."""
    body = F.from_json("request_body", SALE_BODY_SCHEMA)
    bodies = requests.select(
        F.col("request_ref").alias("source_file"), "request_no", F.inline(F.array(body))
    )
    items = bodies.select(
        "source_file",
        "request_no",
        "partner_id",
        F.posexplode("items").alias("index", "item"),
    )
    return items.select(
        "source_file",
        "request_no",
        (F.col("index") + 1).cast("long").alias("item_no"),
        *(
            f"item.{name}"
            for name in (
                "parent_sku",
                "price",
                "sale_price",
                "sale_start_date",
                "sale_end_date",
            )
        ),
        "partner_id",
    )
