"""Pre-load validation of the workbooks in the inbox."""

from pyspark.sql import DataFrame, SparkSession

from hemline.sources.sheets import check_headers, list_unreadable
from hemline.sources.tables import read_table
from hemline.sources.xlsx import decode_workbooks


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable workbooks that must be re-uploaded, with the error for each."""
    return list_unreadable(decode_workbooks(read_table(spark, data_dir, "workbooks")))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook has the sheet and columns its feed requires, listing any that are missing."""
    return check_headers(
        decode_workbooks(read_table(spark, data_dir, "workbooks"))
    ).drop("problem", "header")
