"""Archive dated sources in daily partitions so that daily loads avoid scanning the full history."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.jobs.run import Counts, Run, audited
from hemline.session import with_settings
from hemline.sinks.tables import COPY_SETTINGS
from hemline.sources.schemas import TIME_COLUMNS
from hemline.sources.tables import DAY_PARTITION


@audited("source_day_archive")
def archive_sources(run: Run) -> Counts:
    """Sync the archive with the sources, rewriting only changed partitions; undated rows use the null partition.

    Each table is updated atomically, and the next run automatically resumes after an interruption.
    A ``Run`` with ``from_archive`` then reads only the partitions it needs.
    """
    copy_run = replace(run, spark=with_settings(run.spark, COPY_SETTINGS))
    counts = {name: copy_run.archive(name).refresh() for name in TIME_COLUMNS}
    return {"rows": sum(counts.values()), **counts}


def describe_archive(run: Run) -> DataFrame:
    """Return the row count, distinct SKU count and timestamp range for each archived table and day."""

    def describe_table(name: str) -> DataFrame:
        group_keys = F.lit(name).alias("source_table"), F.col(DAY_PARTITION).alias(
            "source_date"
        )
        return (
            run.archive(name)
            .read()
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("mdk").alias("sku_count"),
                F.min(TIME_COLUMNS[name]).alias("first_at"),
                F.max(TIME_COLUMNS[name]).alias("last_at"),
            )
        )

    return reduce(DataFrame.union, map(describe_table, TIME_COLUMNS))


def source_day_archive(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Archive price lists, warehouse stock and store balances by day, and return per-partition statistics."""
    run = Run.for_query(spark, data_dir, **settings)
    archive_sources(run)
    return describe_archive(run)
