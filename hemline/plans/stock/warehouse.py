"""Reports on the central warehouse feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import first_matching_label, zero_if_null
from hemline.functions.days import ONE_DAY, before, in_days_before
from hemline.functions.numbers import parse_quantity, remove_spaces
from hemline.plans.stock.snapshots import QUANTITY_COLUMNS, parse_warehouse_rows
from hemline.settings import DEFAULT_DAY
from hemline.sources.tables import read_table


def find_invalid_quantities(warehouse_df: DataFrame) -> DataFrame:
    """Count raw quantity strings that are 'blank' (parsed as 0) or 'unreadable' (parsed as null)."""
    unpivoted_df = warehouse_df.unpivot(
        "mdk", list(QUANTITY_COLUMNS), "origin", "raw_text"
    )
    fault_rules = {
        "blank": remove_spaces("raw_text") == "",
        "unreadable": parse_quantity("raw_text").isNull(),
    }
    invalid_df = unpivoted_df.withColumn(
        "fault", first_matching_label(fault_rules)
    ).dropna(subset=["raw_text", "fault"])
    return invalid_df.groupBy("origin", "raw_text", "fault").agg(
        F.count("*").alias("row_count"), F.count_distinct("mdk").alias("sku_count")
    )


def compare_warehouse_days(warehouse_df: DataFrame, business_day: date) -> DataFrame:
    """Return the SKU and barcode pairs whose total on ``business_day`` differs from the previous day's."""
    two_days_df = parse_warehouse_rows(
        warehouse_df.filter(in_days_before("remaining_at", business_day + ONE_DAY, 2))
    )
    is_prior_day = before("remaining_at", business_day)
    totals_df = two_days_df.groupBy("mdc", "barcode").agg(
        F.round(F.sum(F.when(is_prior_day, zero_if_null("total"))), 3).alias(
            "old_total"
        ),
        F.round(F.sum(F.when(~is_prior_day, zero_if_null("total"))), 3).alias(
            "new_total"
        ),
    )
    old, new = F.col("old_total"), F.col("new_total")
    change_kind = first_matching_label(
        {"arrived": old.isNull(), "gone": new.isNull(), "up": new > old}, "down"
    )
    return totals_df.filter(~old.eqNullSafe(new)).withColumn("change_kind", change_kind)


def unreadable_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quantity strings that the stock load silently coerces to null or zero."""
    return find_invalid_quantities(read_table(spark, data_dir, "warehouse_remaining"))


def warehouse_stock_changes(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY
) -> DataFrame:
    """Report day-over-day additions, removals and quantity changes in warehouse stock."""
    warehouse_df = read_table(
        spark, data_dir, "warehouse_remaining", since=business_day - ONE_DAY
    )
    return compare_warehouse_days(warehouse_df, business_day)
