"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears the target directory before writing, so a failed job would lose the data, and a
table could not be overwritten from itself. Instead, each write goes to a new directory under ``data/``, and
a small manifest under ``_versions/`` then lists the directories that make up the table. A run that fails before
committing the manifest has no effect. Data is never deleted, so readers of earlier versions are unaffected.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemline.functions.columns import isin_null_safe
from hemline.operators.checks import align_to_schema
from hemline.operators.joins import skew_safe_join
from hemline.operators.merge import MergeFunction
from hemline.sinks.journal import Journal
from hemline.sources.files import Folder

# Maximum number of data directories in a merge-on-read table before compaction is triggered.
MAX_PENDING = 32

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Let each task keep one writer open per date partition, up to a month's worth, instead of sorting its rows by date.
# Each open writer buffers a row group, so keep row groups small.
COPY_SETTINGS = {_MAX_WRITERS_SETTING: "32", "parquet.block.size": str(16 * 2**20)}

# Spark's partition name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Column that stores the hash of the source row that each row was copied from.
_ORIGINAL = "_original"


class EmptySnapshotError(ValueError):
    """Raised when a load returns no rows, which indicates late source data rather than zero stock."""


class StreamBatch(NamedTuple):
    """Identifies a micro-batch by stream name and Spark batch ID."""

    stream: str
    number: int


class _VersionedTable:
    """Base class for versioned tables. Each version's manifest lists its data directories under ``folders``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Journal(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.last())

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version. Safe to delete while no job reads or writes."""
        active_dirs = set(self._versions.last().get("folders", ()))
        all_dirs = Folder(self.spark, self.path).names("data/*")
        return [
            self._location(dir_name)
            for dir_name in all_dirs
            if dir_name not in active_dirs
        ]

    def _location(self, dir_name: str) -> str:
        return f"{self.path}/data/{dir_name}"

    def _current(self) -> dict:
        manifest = self._versions.last()
        if not manifest:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return manifest

    def _write(
        self, df: DataFrame, *partition_by: str, rebalance: bool = True
    ) -> tuple[str, int]:
        """Write to a new, uncommitted directory and return its name and row count."""
        dir_name = f"write={uuid.uuid4()}"
        observation = Observation()
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
        observed_df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed_df.write.parquet(
            self._location(dir_name), partitionBy=list(partition_by)
        )
        return dir_name, observation.get["rows"]

    def _read(self, dir_names: Iterable[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._location, dir_names)).to(schema.toNullable())


class SnapshotTable(_VersionedTable):
    """A table that is fully rewritten on each load. ``initial`` supplies its rows until the first load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: Callable[[], DataFrame] | None = None,
    ):
        super().__init__(spark, path)
        self._initial = initial

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        if self._initial and not self.exists():
            return self._initial()
        manifest = self._current()
        return self._read(manifest["folders"], manifest["schema"])

    def replace(self, df: DataFrame, allow_empty: bool = False) -> int:
        """Overwrite the table with ``df``, aligned to the table schema, and return the row count."""
        manifest = self._versions.last()
        if manifest or self._initial:
            df = align_to_schema(df, self.read().schema)
        return self._publish(df, manifest, allow_empty)

    def merge(
        self, changes: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> int:
        """Merge ``changes`` into the table using ``merge_fn`` and return the table's new row count."""
        manifest = self._versions.last()
        return self._publish(
            merge_fn(self.read(), changes, keys), manifest, allow_empty=True
        )

    def _publish(self, df: DataFrame, manifest: dict, allow_empty: bool) -> int:
        dir_name, row_count = self._write(df)
        if row_count == 0 and not allow_empty:
            raise EmptySnapshotError(
                "The load found no rows; the earlier snapshot stays"
            )
        self._versions.add(
            {"folders": [dir_name], "schema": df.schema.jsonValue()}, after=manifest
        )
        return row_count


def append(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Append ``changes`` to ``table``. This is the merge function for append-only merge-on-read tables."""
    return table.unionByName(changes)


class MergeOnReadTable(_VersionedTable):
    """A table that supports frequent small changes without a full rewrite.

    Changes are appended as deltas, which ``read`` merges using ``merge_fn(table, changes)``. That function must
    give the same result however the changes are batched. The first write becomes the base. Above ``max_pending``
    directories, the newest are compacted. An older directory is included only once the newer ones together reach
    its size, so write cost scales with the size of the change. Filters on ``partition_by`` prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] = append,
        max_pending: int = MAX_PENDING,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._apply = merge_fn
        self._max_pending = max_pending
        self._partition_by = partition_by

    def version_no(self) -> int:
        """Return the number of committed versions."""
        return self._versions.last().get("entry_no", 0)

    def read(self) -> DataFrame:
        """Read the table with all committed changes applied."""
        return self._rows(self._current())

    def add(self, changes: DataFrame, batch: StreamBatch | None = None) -> int:
        """Commit ``changes`` and return their row count. An already committed ``batch`` is skipped."""
        manifest = self._versions.last()
        last_batch_ids = dict(manifest.get("batches", {}))
        if batch:
            if batch.number <= last_batch_ids.get(batch.stream, -1):
                return 0
            last_batch_ids[batch.stream] = batch.number
        dir_name, row_count = self._write(changes, *self._partition_by)
        if manifest and row_count == 0:
            return 0
        new_manifest = manifest | {
            "folders": [*manifest.get("folders", ()), dir_name],
            "sizes": [*manifest.get("sizes", ()), row_count],
            "change_schema" if manifest else "schema": changes.schema.jsonValue(),
            "batches": last_batch_ids,
        }
        if len(new_manifest["folders"]) > self._max_pending:
            new_manifest = self._compacted(new_manifest)
        self._versions.add(new_manifest, after=manifest)
        return row_count

    def _compacted(self, manifest: dict) -> dict:
        dir_names = manifest["folders"]
        sizes = manifest["sizes"]
        start = len(dir_names) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        df = (
            self._read(dir_names[start:], manifest["change_schema"])
            if start
            else self._rows(manifest)
        )
        dir_name, row_count = self._write(df, *self._partition_by)
        return manifest | {
            "folders": [*dir_names[:start], dir_name],
            "sizes": [*sizes[:start], row_count],
        }

    def _rows(self, manifest: dict) -> DataFrame:
        base_dir, *delta_dirs = manifest["folders"]
        base_df = self._read([base_dir], manifest["schema"])
        if not delta_dirs:
            return base_df
        return align_to_schema(
            self._apply(base_df, self._read(delta_dirs, manifest["change_schema"])),
            base_df.schema,
        )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns and their null flags. Spark's hash skips nulls, so it can miss a value that changes column."""
    return F.xxhash64(*df.columns, *map(F.isnull, df.columns))


class DailyTable(_VersionedTable):
    """A date-partitioned table that rewrites only the partitions affected by a change.

    ``read_source`` optionally returns the source table that this one replicates. Late-arriving, updated and
    deleted source rows are synced, while all other rows retain the results of earlier merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str,
        read_source: Callable[[], DataFrame] | None = None,
    ):
        super().__init__(spark, path)
        self._day_column = day_column
        self._original = read_source

    def days(self) -> list[date]:
        """Return the committed partition dates in ascending order."""
        return sorted(
            date.fromisoformat(day)
            for day in self._versions.last().get("days", ())
            if day != _NULL_PARTITION
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Read all rows, or only those dated on or after ``since``. Filters on the date column prune partitions."""
        if self._original and not self.exists():
            return (
                self._original().filter(F.col(self._day_column) >= since)
                if since
                else self._original()
            )
        days = [day for day in self.days() if day >= since] if since else None
        return self._stored(self._current(), days).drop(_ORIGINAL)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> int:
        """Atomically overwrite the partitions in ``df`` and drop the rest of ``days``. Return the written row count."""
        return self._publish(df, self._versions.last(), days)

    def merge(
        self, changes: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> int:
        """Sync with the source, then update rows on ``keys``, which must include the date. Return the table's row count."""
        return self._follow(lambda df: merge_fn(df, changes, keys), changes)

    def refresh(self) -> int:
        """Sync with the source and return the table's row count.

        With ``COPY_SETTINGS``, the initial load avoids a shuffle if the source is roughly ordered by time.
        """
        return self._follow(lambda df: df)

    def _follow(
        self,
        transform: Callable[[DataFrame], DataFrame],
        changes: DataFrame | None = None,
    ) -> int:
        manifest = self._versions.last()
        source_df = self._original()
        source_df = source_df.withColumn(_ORIGINAL, _row_hash(source_df))
        if not manifest:
            skip_rebalance = changes is None and self._has_few_days_per_task(source_df)
            return self._publish(
                transform(source_df), manifest, rebalance=not skip_rebalance
            )
        source_digests = self._digests(source_df)
        target_digests = self._digests(self._stored(manifest))
        days = {
            day
            for day in source_digests.keys() | target_digests.keys()
            if source_digests.get(day) != target_digests.get(day)
        }
        if changes is not None:
            days |= source_digests.keys() & {
                day for (day,) in changes.select(self._day_column).distinct().collect()
            }
        if days:
            target_df = self._stored(manifest, days)
            # Safe to deduplicate: copies of the same source row share a key, so merges updated them identically.
            lookup_df = target_df.distinct().select(
                _ORIGINAL, F.struct("*").alias("_known")
            )
            aligned_df = align_to_schema(
                source_df.filter(isin_null_safe(self._day_column, days)),
                target_df.schema,
            )
            row = F.coalesce("_known", F.struct(*target_df.columns)).alias("row")
            self._publish(
                transform(
                    skew_safe_join(aligned_df, lookup_df, [_ORIGINAL])
                    .select(row)
                    .select("row.*")
                ),
                manifest,
                days,
            )
        return sum(row_count for row_count, _ in source_digests.values())

    def _has_few_days_per_task(self, df: DataFrame) -> bool:
        """Return whether every task can keep a writer open per date. Otherwise it would sort and write small files."""
        max_writers = int(df.sparkSession.conf.get(_MAX_WRITERS_SETTING))
        task_days_df = df.select(
            F.spark_partition_id().alias("task"), self._day_column
        ).distinct()
        return (
            max_writers > 0
            and task_days_df.groupBy("task")
            .count()
            .filter(F.col("count") >= max_writers)
            .isEmpty()
        )

    def _digests(self, df: DataFrame) -> dict[date | None, list]:
        digests_df = df.groupBy(self._day_column).agg(
            F.count("*"), F.sum(F.col(_ORIGINAL).cast("decimal(28,0)"))
        )
        return {day: digest for day, *digest in digests_df.collect()}

    def _stored(
        self, manifest: dict, days: Collection[date | None] | None = None
    ) -> DataFrame:
        partitions = (
            manifest["days"].keys()
            if days is None
            else manifest["days"].keys() & map(_format_partition_value, days)
        )
        return self._read(
            [f"{manifest['days'][day]}/{self._day_column}={day}" for day in partitions],
            manifest["schema"],
        )

    def _publish(
        self,
        df: DataFrame,
        manifest: dict,
        covered: Collection[date | None] = (),
        rebalance: bool = True,
    ) -> int:
        if manifest:
            df = align_to_schema(df, StructType.fromJson(manifest["schema"]))
        new_dir, row_count = self._write(df, self._day_column, rebalance=rebalance)
        written_partitions = Folder(self.spark, self._location(new_dir)).names(
            f"{self._day_column}=*"
        )
        dropped_days = set(map(_format_partition_value, covered))
        dirs_by_day = {
            day: dir_name
            for day, dir_name in manifest.get("days", {}).items()
            if day not in dropped_days
        }
        dirs_by_day |= {name.partition("=")[2]: new_dir for name in written_partitions}
        new_manifest = {
            "days": dirs_by_day,
            "folders": sorted(set(dirs_by_day.values())),
            "schema": df.schema.jsonValue(),
        }
        self._versions.add(new_manifest, after=manifest)
        return row_count


def _format_partition_value(day: date | None) -> str:
    return day.isoformat() if day else _NULL_PARTITION
