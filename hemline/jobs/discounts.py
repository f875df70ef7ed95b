"""Queue price-and-discount requests in the outbox. This module does not send them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.jobs.prices import offered_prices
from hemline.jobs.run import Counts, Run, audited
from hemline.plans.prices.extract import compare_with_base
from hemline.plans.repricing.discounts import (
    get_changed_card_prices,
    get_latest_card_prices,
    build_requests_by_card,
    build_requests_per_file,
    validate_discount_cells,
    unpack_discount_requests,
)
from hemline.settings import DEFAULT_DAY, REQUEST_SIZE
from hemline.sinks.outbox import REQUEST_COLUMNS
from hemline.sources.sheets import open_sheets


def _build_request_ref(run: Run, ref_prefix: str) -> str:
    """Build the ``request_ref`` for requests that are not tied to a single source file."""
    return f"{ref_prefix}/{run.business_day}"


def _read_queued_requests(run: Run, ref_prefix: str) -> DataFrame:
    requests = run.outbox("discount").read().select(*REQUEST_COLUMNS)
    return requests.filter(F.col("request_ref") == _build_request_ref(run, ref_prefix))


def _enqueue_by_card(run: Run, ref_prefix: str, prices: DataFrame) -> Counts:
    ref = _build_request_ref(run, ref_prefix)
    return {
        "rows": run.outbox("discount").replace(
            build_requests_by_card(prices, ref, run.request_size), ref
        )
    }


def _read_queued_by_file(run: Run) -> DataFrame:
    column_renames = {
        "request_ref": "source_file",
        "first_key": "first_row_no",
        "last_key": "last_row_no",
    }
    return (
        run.outbox("discount")
        .read()
        .select(*REQUEST_COLUMNS)
        .withColumnsRenamed(column_renames)
    )


@audited("discount_workbook_requests")
def queue_discount_workbooks(run: Run) -> Counts:
    """Queue the rows of each discount workbook in sheet order; invalid files and rows are quarantined.

    A file's previous requests are removed even if it produces no new ones.
    """
    with open_sheets(run.workbooks("discount"), "discount") as sheets:
        validated = validate_discount_cells(sheets.rows)
        rejected_count = run.quarantine(
            "discount_workbooks", sheets.refusals(validated.refused)
        )
        requests = build_requests_per_file(validated.accepted, run.request_size)
        return {
            "rows": run.outbox("discount").put(requests, sheets.all_files()),
            "quarantined": rejected_count,
        }


@audited("discount_requests")
def queue_discount_sheets(run: Run) -> Counts:
    """Queue all discount sheet rows unchanged, grouped by file, replacing the table's previous requests."""
    requests = build_requests_per_file(run.source("discount_sheet"), run.request_size)
    return {"rows": run.outbox("discount").replace(requests, "discount_sheet")}


@audited("latest_discount_requests")
def queue_latest_discounts(run: Run) -> Counts:
    """Queue one set of requests containing only the latest complete row per card across all sheets."""
    return _enqueue_by_card(
        run, "latest-prices", get_latest_card_prices(run.source("discount_sheet"))
    )


@audited("changed_price_requests")
def queue_changed_prices(run: Run) -> Counts:
    """Queue cards whose current shop price differs from the stored price. Must run before the price load."""
    changes = compare_with_base(offered_prices(run), run.target("price_base").read())
    prices = get_changed_card_prices(
        changes, run.source("cards"), run.source("discount_sheet")
    )
    return _enqueue_by_card(run, "changed-prices", prices)


def discount_workbook_requests(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Queue the inbox's discount workbooks as valid marketplace requests, and return the requests."""
    run = Run.for_query(spark, data_dir, **settings)
    queue_discount_workbooks(run)
    return _read_queued_by_file(run).drop("first_row_no", "last_row_no")


def discount_requests(
    spark: SparkSession, data_dir: str, request_size: int = REQUEST_SIZE, **settings
) -> DataFrame:
    """Queue the discount sheet table by source file, and return the requests with their sheet row ranges."""
    run = Run.for_query(spark, data_dir, request_size=request_size, **settings)
    queue_discount_sheets(run)
    return _read_queued_by_file(run)


def latest_discount_requests(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Queue only each card's latest price to avoid sending stale prices, and return the requests."""
    run = Run.for_query(spark, data_dir, **settings)
    queue_latest_discounts(run)
    requests = _read_queued_requests(run, "latest-prices").drop("request_ref")
    return requests.withColumnsRenamed(
        {"first_key": "first_nm_id", "last_key": "last_nm_id"}
    )


def changed_price_requests(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY, **settings
) -> DataFrame:
    """Queue the day's shop price changes without a manually prepared sheet, and return the queued items."""
    run = Run.for_query(spark, data_dir, business_day, **settings)
    queue_changed_prices(run)
    items = unpack_discount_requests(_read_queued_requests(run, "changed-prices"))
    return items.select("nm_id", "request_no", "price", "discount")
