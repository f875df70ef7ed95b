"""Read a directory of workbook files as the ``workbooks`` table. A file's top-level directory names its feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hemline.scratch import new_scratch_path
from hemline.sources.files import Folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"

# Matches file and directory names that Spark skips as hidden or partially written.
_HIDDEN_FILE_PATTERN = r"(^|/)[._]|\._COPYING_$"


def _relative_path(path: Column, root: str) -> Column:
    root_length = F.length(F.regexp_replace(F.lit(root), _SCHEME_AND_HOST, ""))
    return F.substr(F.regexp_replace(path, _SCHEME_AND_HOST, ""), root_length + 2)


def _to_workbook_rows(files_df: DataFrame, root: str) -> DataFrame:
    source_file = _relative_path(F.col("path"), root)
    return files_df.select(
        source_file.alias("source_file"),
        F.substring_index(source_file, "/", 1).alias("feed"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").alias("file_bytes"),
    )


def _list_readable_and_skipped_files(
    spark: SparkSession, scan_dir: str, root: str
) -> tuple[DataFrame, DataFrame]:
    """Return readable and skipped files. The full listing runs first so a file arriving mid-scan is not marked empty."""
    scratch_dir = Folder(spark, new_scratch_path(spark))
    Folder(spark, scan_dir).write_listing(scratch_dir, "paths", "\0")
    listing_df = spark.read.text(scratch_dir.path, lineSep="\0").select(
        F.col("value").alias("path"),
        F.lit(None).cast("timestamp").alias("modificationTime"),
        F.when(
            ~_relative_path(F.col("value"), root).rlike(_HIDDEN_FILE_PATTERN),
            F.lit(b""),
        ).alias("content"),
    )
    readable_df = _to_workbook_rows(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(scan_dir),
        root,
    )
    return readable_df, _to_workbook_rows(listing_df, root).join(
        readable_df, "source_file", "left_anti"
    )


def read_workbook_folder(
    spark: SparkSession, inbox_dir: str, feed: str | None = None
) -> DataFrame:
    """Read all files under ``inbox_dir``, or under its ``feed`` subdirectory, regardless of file name.

    File contents are read on the executors. Files from ``list_skipped_workbooks`` are included so they are reported.
    """
    inbox = Folder(spark, inbox_dir)
    root = inbox.qualified()
    scan_dir = f"{inbox.path}/{feed or ''}"
    if feed and inbox.has("") and not inbox.has(feed):
        return _to_workbook_rows(spark.createDataFrame([], _FILE_SCHEMA), root)
    readable_df, skipped_df = _list_readable_and_skipped_files(spark, scan_dir, root)
    return readable_df.unionByName(skipped_df)


def list_skipped_workbooks(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """List the empty and hidden files that Spark's readers skip. Hidden files have null ``file_bytes``."""
    return _list_readable_and_skipped_files(
        spark, inbox_dir, Folder(spark, inbox_dir).qualified()
    )[1]


def stream_workbook_folder(
    spark: SparkSession, reader: DataStreamReader, inbox_dir: str
) -> DataFrame:
    """Stream each file that arrives under ``inbox_dir`` once, excluding those in ``list_skipped_workbooks``."""
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(inbox_dir)
    )
    return _to_workbook_rows(files_df, Folder(spark, inbox_dir).qualified())
