"""Marketplace reply analysis. Bodies are projected to the required fields before any shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import is_true, zero_if_null
from hemline.functions.days import calendar_day
from hemline.functions.json_values import (
    as_array,
    as_integer,
    as_json,
    as_object,
    as_text,
    parse_object,
)
from hemline.operators.joins import skew_safe_join
from hemline.operators.numbering import explode_sequence
from hemline.operators.ranking import get_latest_per_key
from hemline.settings import REQUEST_SIZE
from hemline.sources.schemas import SHEET_ORDER
from hemline.sources.tables import read_table, read_tables

REPLY_ORDER = ("received_at", "reply_id")


def is_accepted() -> Column:
    """Return whether a reply has a 2xx status. Timeouts have no status and evaluate to false."""
    return is_true(F.col("http_status").between(200, 299))


def _parse_sale_replies(replies: DataFrame, only_readable: bool = False) -> DataFrame:
    """Return sale-price replies with a parsed ``body``, which is null unless it is a JSON object."""
    sale_replies = replies.filter(F.col("feed") == "sale").withColumnRenamed(
        "request_ref", "source_file"
    )
    body = parse_object("reply_body", "successCount", "errorCount", "errors")
    # Use explode to drop unparseable replies; filtering on the body would parse it twice.
    return sale_replies.withColumn(
        "body", F.explode(F.array_compact(F.array(body))) if only_readable else body
    )


def _item_errors() -> Column:
    """Extract the objects in ``body.errors`` as an array of (``sku``, ``error_code``) structs."""
    errors = F.transform(
        as_array("body.errors"), lambda entry: as_object(entry, "parent_sku", "code")
    )
    return F.transform(
        F.array_compact(errors),
        lambda error: F.struct(
            as_text(error["parent_sku"]).alias("sku"),
            as_text(error["code"]).alias("error_code"),
        ),
    )


def summarise_sale_replies(replies: DataFrame) -> DataFrame:
    """Return one row per sale reply with its success and error counts and any reported errors."""
    parsed_replies = _parse_sale_replies(replies).withColumn(
        "error_count", as_integer("body.errorCount")
    )
    listed_error_count = F.when(
        F.col("error_count") > 0, F.array_size(as_array("body.errors")).cast("long")
    )
    summaries = parsed_replies.withColumn("listed_errors", listed_error_count).select(
        "reply_id",
        "source_file",
        "http_status",
        F.col("body").isNotNull().alias("readable"),
        as_integer("body.successCount").alias("success_count"),
        "error_count",
        "listed_errors",
        F.when(F.col("listed_errors").isNotNull(), as_json("body.errors")).alias(
            "errors_json"
        ),
    )
    return summaries.distinct()


def count_item_errors(replies: DataFrame) -> DataFrame:
    """Count item errors, affected replies and affected SKUs per day and error code."""
    exploded_errors = _parse_sale_replies(replies).select(
        "reply_id",
        calendar_day("received_at").alias("reply_date"),
        F.posexplode(_item_errors()).alias("index", "error"),
    )
    # Deduplicate replies that were logged twice. Errors repeated within a reply have different indexes and are kept.
    errors = exploded_errors.distinct().select("reply_id", "reply_date", "error.*")
    return errors.groupBy("reply_date", "error_code").agg(
        F.count("*").alias("error_count"),
        F.count_distinct("reply_id").alias("reply_count"),
        F.count_distinct("sku").alias("sku_count"),
    )


def find_rejected_items(replies: DataFrame, sale_sheet: DataFrame) -> DataFrame:
    """Return sheet rows rejected in their file's latest parseable 2xx reply, with their error codes."""
    parsed_replies = _parse_sale_replies(
        replies.filter(is_accepted()), only_readable=True
    )
    reply_errors = parsed_replies.select(
        "source_file", *REPLY_ORDER, _item_errors().alias("errors")
    )
    errors = get_latest_per_key(reply_errors, ["source_file"], REPLY_ORDER).select(
        "source_file", F.inline("errors")
    )
    rejected = errors.groupBy("source_file", F.col("sku").alias("nm_id")).agg(
        F.sort_array(F.collect_set("error_code")).alias("error_codes")
    )
    return skew_safe_join(
        sale_sheet.select(*SHEET_ORDER, "nm_id", "mdc"),
        rejected,
        ["source_file", "nm_id"],
        "inner",
    )


def summarise_attempts(
    replies: DataFrame, feed: str, *request_keys: Column
) -> DataFrame:
    """Aggregate a feed's replies per request into ``done`` (any reply accepted), ``attempts`` and ``last_status``."""
    by_request = replies.filter(F.col("feed") == feed).groupBy(*request_keys)
    return by_request.agg(
        F.bool_or(is_accepted()).alias("done"),
        F.count_distinct("reply_id").alias("attempts"),
        F.max_by("http_status", F.struct(*REPLY_ORDER)).alias("last_status"),
    )


def find_pending_requests(
    discount_sheet: DataFrame, replies: DataFrame, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Return discount requests with no accepted reply. Expected requests are derived from each file's row count."""
    row_counts = discount_sheet.groupBy("source_file").count()
    requests = explode_sequence(
        row_counts.withColumn("last_request", F.ceil(F.col("count") / batch_size)),
        "last_request",
        "request_no",
    )
    attempts = summarise_attempts(
        replies,
        "discount",
        F.col("request_ref").alias("source_file"),
        F.col("request_no"),
    )
    pending = requests.join(attempts, ["source_file", "request_no"], "left").filter(
        ~is_true("done")
    )
    return pending.select(
        "source_file",
        "request_no",
        F.least(
            F.lit(batch_size), F.col("count") - (F.col("request_no") - 1) * batch_size
        ).alias("item_count"),
        zero_if_null("attempts").alias("attempts"),
        "last_status",
    )


def sale_reply_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sale-price request outcomes. Truncated and HTML bodies are flagged without failing the query."""
    return summarise_sale_replies(read_table(spark, data_dir, "market_replies"))


def reply_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale-price rejections by day and error code."""
    return count_item_errors(read_table(spark, data_dir, "market_replies"))


def sale_retry_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected sheet rows to correct and retry."""
    return find_rejected_items(
        *read_tables(spark, data_dir, "market_replies", "sale_sheet")
    )


def outbox_resume(
    spark: SparkSession, data_dir: str, batch_size: int = REQUEST_SIZE
) -> DataFrame:
    """Return the requests still pending after the sender stops, with their attempt count and last status."""
    return find_pending_requests(
        *read_tables(spark, data_dir, "discount_sheet", "market_replies"), batch_size
    )
