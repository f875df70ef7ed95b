"""Load the inbox workbooks into a table of cells, so that any sheet can be queried without reopening its file."""

from pyspark.sql import DataFrame, SparkSession

from hemline.jobs.run import Counts, Run, audited
from hemline.scratch import cached
from hemline.sources.sheets import list_cells, list_unreadable
from hemline.sources.xlsx import decode_workbooks


@audited("workbook_cells")
def unpack_workbooks(run: Run) -> Counts:
    """Overwrite the target with the cells of every sheet in every workbook, and quarantine unreadable files."""
    with cached(decode_workbooks(run.source("workbooks"))) as decoded_df:
        quarantined_count = run.quarantine(
            "workbooks",
            list_unreadable(decoded_df).withColumnRenamed("problem", "reason"),
        )
        row_count = run.target("workbook_cells").replace(
            list_cells(decoded_df), allow_empty=True
        )
        return {"rows": row_count, "quarantined": quarantined_count}


def workbook_cells(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Unpack every readable workbook, and return its non-empty cells with their address and stored text."""
    run = Run.for_query(spark, data_dir, **settings)
    unpack_workbooks(run)
    return run.target("workbook_cells").read()
