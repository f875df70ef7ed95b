"""Read input tables from a data directory, where ``<name>.parquet`` is a file or a directory of files.

Tables with a long history should be partitioned as ``day=yyyy-MM-dd`` by the date of their event-time
column. Spark does not skip row groups for filters on ``timestamp_ntz`` columns, so daily jobs rely on
partition pruning to avoid a full table scan.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hemline.functions.days import on_or_after
from hemline.operators.checks import align_to_schema, require_columns
from hemline.sources.files import Folder
from hemline.sources.inbox import read_workbook_folder, stream_workbook_folder
from hemline.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS

DAY_PARTITION = "day"


class OverlayDataDir(str):
    """A data directory path with overrides for some of its tables. It can be passed to any report."""

    stand_ins: Mapping[str, Callable[[], DataFrame]]

    def __new__(cls, path: str, overrides: Mapping[str, Callable[[], DataFrame]]):
        instance = super().__new__(cls, path)
        instance.stand_ins = overrides
        return instance


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def find_inbox_dir(
    spark: SparkSession, data_dir: str, name: str = "workbooks"
) -> str | None:
    """Return the directory of raw workbook files (one subdirectory per feed), or None for a Parquet table."""
    return (
        f"{data_dir}/{name}"
        if name == "workbooks" and not Folder(spark, data_dir).has(f"{name}.parquet")
        else None
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, since: date | None = None
) -> DataFrame:
    """Read an input table with its declared schema. No files are opened until the plan is executed.

    ``since`` only prunes earlier date partitions; it does not otherwise filter rows.
    """
    if isinstance(data_dir, OverlayDataDir) and name in data_dir.stand_ins:
        return conform_to_schema(data_dir.stand_ins[name](), name)
    if inbox_dir := find_inbox_dir(spark, data_dir, name):
        return read_workbook_folder(spark, inbox_dir)
    df = spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))
    if DAY_PARTITION not in df.columns:
        return df
    return (df.filter(on_or_after(DAY_PARTITION, since)) if since else df).drop(
        DAY_PARTITION
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, since: date | None = None
) -> list[DataFrame]:
    """Read multiple input tables, returned in the order of ``names``."""
    return [read_table(spark, data_dir, name, since) for name in names]


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    return spark.read.parquet(_table_path(data_dir, name)).drop(DAY_PARTITION)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Align ``df`` to an input table's declared schema, failing if required columns are missing."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return align_to_schema(
        require_columns(df, set(schema.names) - set(OPTIONAL_COLUMNS.get(name, ()))),
        schema,
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, name: str, since: date | None = None
) -> DataFrame:
    """Like ``read_table``, but fail on missing required columns instead of reading them as null."""
    if not find_inbox_dir(spark, data_dir, name):
        conform_to_schema(read_as_stored(spark, data_dir, name), name)
    return read_table(spark, data_dir, name, since)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the existing and new files of an input table using its declared schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if inbox_dir := find_inbox_dir(spark, data_dir, name):
        return stream_workbook_folder(spark, reader, inbox_dir)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}", recursiveFileLookup=True
    )
