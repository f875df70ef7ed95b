"""Purchase costs, which arrive as uploads with several delivery lots per SKU."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code
from hemline.functions.columns import safe_divide
from hemline.functions.numbers import parse_money
from hemline.sources.tables import read_table

CostOrder = Literal["text", "amount"]


def get_latest_upload(cost_files: DataFrame) -> DataFrame:
    """Return the rows of the latest upload across the whole table. SKUs missing from it have no current cost."""
    latest_upload_time = cost_files.select(F.max("date_up")).scalar()
    return cost_files.filter(F.col("date_up") == latest_upload_time)


def max_cost(order: CostOrder = "text") -> Column:
    """Return an aggregate expression for the maximum cost among a SKU's lots.

    The price base uses lexicographic ('text') order, in which '900,00' is greater than '1000,00'.
    Ordering by 'amount' gives the numeric maximum.
    """
    if order == "text":
        return parse_money(F.max("cost_rub"))
    if order == "amount":
        return F.max(parse_money("cost_rub"))
    raise ValueError(f"Costs are ranked by 'text' or 'amount', not {order!r}")


def compare_max_costs(cost_files: DataFrame) -> DataFrame:
    """Compare each SKU's lexicographic and numeric maximum cost in the latest upload and flag mismatches."""
    lots = get_latest_upload(cost_files).filter(F.col("mdk").isNotNull())
    max_costs = lots.groupBy("mdk").agg(
        F.count("*").alias("row_count"),
        F.max("cost_rub").alias("top_text"),
        max_cost("text").alias("text_order_cost"),
        max_cost("amount").alias("amount_order_cost"),
    )
    return max_costs.withColumn(
        "differs", ~F.col("text_order_cost").eqNullSafe(F.col("amount_order_cost"))
    )


def get_lot_costs(cost_files: DataFrame) -> DataFrame:
    """Return ``mdc``, ``date_up`` and ``unit_cost`` for lots with a SKU, an upload date and a positive cost."""
    lots = cost_files.select(
        normalise_code("mdk").alias("mdc"),
        "date_up",
        parse_money("cost_rub").alias("unit_cost"),
    )
    return lots.filter(
        F.col("mdc").isNotNull()
        & F.col("date_up").isNotNull()
        & (F.col("unit_cost") > 0)
    )


def track_cost_changes(cost_files: DataFrame) -> DataFrame:
    """Return the uploads in which a SKU's maximum cost differs from that in its previous upload.

    Lots are aggregated first, so even a heavily skewed SKU has only one row per upload in its window partition.
    """
    uploads = (
        get_lot_costs(cost_files)
        .groupBy("mdc", "date_up")
        .agg(F.max("unit_cost").alias("unit_cost"))
    )
    sku_window = Window.partitionBy("mdc").orderBy("date_up")
    with_previous = uploads.select(
        "mdc",
        "date_up",
        F.lag("date_up").over(sku_window).alias("previous_date_up"),
        F.lag("unit_cost").over(sku_window).alias("previous_cost"),
        "unit_cost",
    )
    changes = with_previous.filter(F.col("unit_cost") != F.col("previous_cost"))
    return changes.withColumn("cost_ratio", safe_divide("unit_cost", "previous_cost"))


def latest_top_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest maximum cost, flagged where lexicographic ordering understates it."""
    return compare_max_costs(read_table(spark, data_dir, "cost_files"))


def cost_upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's cost changes between consecutive uploads, for buyers to review."""
    return track_cost_changes(read_table(spark, data_dir, "cost_files"))
