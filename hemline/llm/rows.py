"""Row keys and resampling helpers for applying decisions made on small summaries to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.texts import temp_column_name
from hemline.operators.spreading import spread

# Maximum number of copies a task generates from a single row.
COPIES_PER_SLICE = 1024


def row_key() -> Column:
    """Build a key that distinguishes rows even with duplicate or null ids; only exact duplicates share a key.

    Keys sort by ``doc_id``, nulls last.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        row_hash.alias("content"),
    )


def repeat_rows(
    df: DataFrame, key_col: str, copies_col: str, index_col: str, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each row ``copies_col`` times (must be positive), numbering the copies from 1 in ``index_col``.

    ``key_col`` uniquely identifies a row. ``copy_counts`` has the same ``copies_col`` values and is cheap to
    scan. If any count exceeds ``COPIES_PER_SLICE``, the work is first repartitioned in slices to avoid skew.
    """
    slices = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col, F.lit(COPIES_PER_SLICE)))
    )
    if not copy_counts.filter(F.col(copies_col) > COPIES_PER_SLICE).isEmpty():
        slices = spread(slices, key_col, index_col)
    return slices.withColumn(
        index_col,
        F.explode(
            F.sequence(
                index_col, F.least(copies_col, F.col(index_col) + COPIES_PER_SLICE - 1)
            )
        ),
    )


def resample_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and replicate each row by ``copy_counts``, which has one ``copies`` value per ``row_key``.

    The texts are shuffled only once because the join reuses the partitioning from deduplication. This requires
    a string join key: Spark would cast a struct key and then shuffle again.
    """
    key_col = temp_column_name()
    copies_col = temp_column_name()
    index_col = temp_column_name()
    copy_counts = (
        copy_counts.filter(F.col("copies") > 0)
        .select(F.col("row_key").cast("string"), "copies")
        .toDF(key_col, copies_col)
    )
    selected = (
        docs.withColumn(key_col, row_key().cast("string"))
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return repeat_rows(selected, key_col, copies_col, index_col, copy_counts).drop(
        key_col, copies_col, index_col
    )
