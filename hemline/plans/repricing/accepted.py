"""Price and discount history for each card, reconstructed from marketplace replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import is_true
from hemline.operators.batching import batch_no
from hemline.operators.numbering import add_group_row_numbers
from hemline.operators.ranking import get_latest_per_key
from hemline.operators.timelines import (
    PRECEDING_ROWS,
    FOLLOWING_ROWS,
    add_window_extrema,
)
from hemline.plans.repricing.discounts import PAYLOAD_COLUMNS
from hemline.plans.repricing.replies import is_accepted
from hemline.scratch import materialise_to_parquet
from hemline.settings import REQUEST_SIZE
from hemline.sources.schemas import SHEET_ORDER
from hemline.sources.tables import read_tables


def get_accepted_items(
    discount_sheet: DataFrame, replies: DataFrame, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Return the last complete item per card and ``valid_from``, the time its request was first accepted."""
    numbered = add_group_row_numbers(
        discount_sheet.select(*SHEET_ORDER, *PAYLOAD_COLUMNS), *SHEET_ORDER, "item_no"
    )
    items = numbered.dropna().withColumn(
        "request_no", batch_no(F.col("item_no"), batch_size)
    )
    accepted_replies = replies.filter((F.col("feed") == "discount") & is_accepted())
    by_request = accepted_replies.groupBy(
        F.col("request_ref").alias("source_file"), "request_no"
    )
    accepted_items = items.join(
        by_request.agg(F.min("received_at").alias("valid_from")),
        ["source_file", "request_no"],
    )
    return get_latest_per_key(
        accepted_items.drop("request_no", "item_no"),
        ["nm_id", "valid_from"],
        SHEET_ORDER,
    )


def build_accepted_periods(items: DataFrame) -> DataFrame:
    """Collapse the output of ``get_accepted_items`` into periods of constant price and discount per card.

    ``out_of_order`` flags periods started by a sheet row older than one already accepted.
    """
    pricing = F.struct("price", "discount")
    position = F.struct(*SHEET_ORDER)
    version = F.struct("valid_from", pricing.alias("terms"))
    history = add_window_extrema(
        items,
        "nm_id",
        "valid_from",
        PRECEDING_ROWS,
        F.max,
        previous=version,
        newest_place=position,
    )
    changes = history.filter(~pricing.eqNullSafe(F.col("previous.terms")))
    periods = add_window_extrema(
        changes,
        "nm_id",
        "valid_from",
        FOLLOWING_ROWS,
        F.min,
        valid_to=F.col("valid_from"),
    )
    out_of_order = is_true(F.col("newest_place") > position).alias("out_of_order")
    return periods.select(
        "nm_id",
        "valid_from",
        "valid_to",
        "price",
        "discount",
        *SHEET_ORDER,
        out_of_order
    )


def accepted_discount_history(
    spark: SparkSession, data_dir: str, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Return each card's accepted price history, flagging where a retried older sheet overwrote a newer one."""
    sheet, replies = read_tables(spark, data_dir, "discount_sheet", "market_replies")
    return build_accepted_periods(
        materialise_to_parquet(get_accepted_items(sheet, replies, batch_size))
    )
