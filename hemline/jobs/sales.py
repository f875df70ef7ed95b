"""Queue sale-price requests in the outbox. This module does not send them."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import zero_if_null
from hemline.jobs.run import Counts, Run, audited
from hemline.plans.repricing.sales import (
    build_batched_requests,
    build_one_request_per_file,
    validate_sale_cells,
    validate_sale_rows,
    unpack_sale_requests,
)
from hemline.settings import PARTNER_ID, REQUEST_SIZE
from hemline.sources.sheets import open_sheets


def _queue(
    run: Run,
    dataset: str,
    requests: DataFrame,
    rejected_df: DataFrame,
    enqueue: Callable[[DataFrame], int],
) -> Counts:
    rejected_count = run.quarantine(dataset, rejected_df)
    observation = Observation()
    request_count = enqueue(
        requests.observe(observation, zero_if_null(F.sum("item_count")).alias("rows"))
    )
    return {**observation.get, "requests": request_count, "quarantined": rejected_count}


@audited("sale_workbook_requests")
def queue_sale_workbooks(run: Run) -> Counts:
    """Queue one request per sale workbook, including empty ones; invalid files and rows are quarantined."""
    with open_sheets(run.workbooks("sale"), "sale") as sheets:
        validated = validate_sale_cells(sheets.rows)
        requests = build_one_request_per_file(
            validated.accepted, sheets.accepted_files(), run.sale_terms
        )
        enqueue = partial(run.outbox("sale").put, covered=sheets.all_files())
        return _queue(
            run, "sale_workbooks", requests, sheets.refusals(validated.refused), enqueue
        )


@audited("sale_requests_batched")
def queue_sale_sheets(run: Run) -> Counts:
    """Queue the sale sheet table in size-limited requests; rows with invalid sale prices are quarantined."""
    validated = validate_sale_rows(run.source("sale_sheet"))
    requests = build_batched_requests(
        validated.accepted, run.sale_terms, run.request_size
    )
    enqueue = partial(run.outbox("sale").replace, origin="sale_sheet")
    return _queue(run, "sale_sheet", requests, validated.refused, enqueue)


def sale_workbook_requests(
    spark: SparkSession,
    data_dir: str,
    partner_id: str = PARTNER_ID,
    sale_start: date | None = None,
    **settings,
) -> DataFrame:
    """Queue one request per sale workbook in the inbox, and return the queued items.

    Sales run for 200 days from ``sale_start``, which defaults to the business day. ``strict=True`` fails on an
    invalid file or row instead of quarantining it.
    """
    run = Run.for_query(
        spark, data_dir, partner_id=partner_id, sale_start=sale_start, **settings
    )
    queue_sale_workbooks(run)
    return unpack_sale_requests(run.outbox("sale").read()).drop("request_no")


def sale_requests_batched(
    spark: SparkSession,
    data_dir: str,
    partner_id: str = PARTNER_ID,
    sale_start: date | None = None,
    request_size: int = REQUEST_SIZE,
    **settings,
) -> DataFrame:
    """Queue sale sheets in batches of at most ``request_size`` items, and return the queued items."""
    sale_settings = {
        "partner_id": partner_id,
        "sale_start": sale_start,
        "request_size": request_size,
    }
    run = Run.for_query(spark, data_dir, **sale_settings, **settings)
    queue_sale_sheets(run)
    return unpack_sale_requests(run.outbox("sale").read())
