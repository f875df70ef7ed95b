"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's scratch directory, and set it as the checkpoint directory if there is none.

    All executors must be able to access it. It is optional only in local mode, which defaults to a temp directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="hemline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/hemline-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, preserving its partitions."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory as Parquet and read them back, for use in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which every join multiplies, so after a dozen
    iterations query planning alone takes minutes. Reading from Parquet resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost cache blocks are recomputed.

    ``eager`` materialises the cache immediately. Use it when the first action reads the rows in two branches:
    both would start populating the cache, and an executor does not wait for a block that another is computing.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()
