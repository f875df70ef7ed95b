"""Base classes that provide streams with sources, checkpoints, triggers and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemline.functions.columns import isin_null_safe
from hemline.jobs.run import Run
from hemline.scratch import cached
from hemline.settings import today
from hemline.sinks.tables import MAX_PENDING, StreamBatch, MergeOnReadTable, append
from hemline.sources.files import Folder
from hemline.sources.tables import stream_table


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batching options. Without an ``interval``, the stream processes the available input and stops.

    ``max_pending`` limits the data directories per table: lower values make reads cheaper and writes more expensive.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    max_pending: int = MAX_PENDING


AVAILABLE_NOW = StreamOptions()


def read_affected_partitions(
    table: MergeOnReadTable, df: DataFrame, partition_col: str
) -> DataFrame:
    """Read only the partitions of ``table`` whose partition values appear in ``df``."""
    if not table.exists():
        return df.limit(0)
    return table.read().filter(
        isin_null_safe(
            partition_col,
            [value for (value,) in df.select(partition_col).distinct().collect()],
        )
    )


class Stream(ABC):
    """Base class for streams over the input table ``source``. Checkpoint and output are stored under ``name``."""

    name: str
    source: str

    def __init__(self, run: Run, options: StreamOptions = AVAILABLE_NOW):
        self.run = run
        self.pace = options
        self._made_on = today()

    @property
    def business_day(self) -> date:
        """The run's business date. With a processing-time trigger, it advances every midnight."""
        return (
            self.run.business_day + (today() - self._made_on)
            if self.pace.interval
            else self.run.business_day
        )

    @abstractmethod
    def start(self) -> list[StreamingQuery]:
        """Start, or resume from the checkpoint, and return the running queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stream's current result."""

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the queries, and return the result."""
        queries = self.start()
        try:
            for query in queries:
                if self.pace.interval:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _path(self, subdir: str) -> str:
        return f"{self.run.output_dir}/streams/{self.name}/{subdir}"

    def _arrivals(self) -> DataFrame:
        return stream_table(
            self.run.spark, self.run.data_dir, self.source, self.pace.files_per_batch
        )

    def _writer(
        self, stream_df: DataFrame, checkpoint: str = "checkpoint"
    ) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self._path(checkpoint)
        ).trigger(**trigger)


class TableStream(Stream):
    """A stream that writes each micro-batch to merge-on-read tables, which skip replayed batches."""

    # Disable in subclasses whose micro-batches are cheaper to re-read than to cache.
    caches_batches = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce the size of a prepared micro-batch before it is cached."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        """Write a prepared micro-batch. The same batch may be replayed after a restart."""

    def start(self) -> list[StreamingQuery]:
        return [
            self._writer(self.prepare(self._arrivals()))
            .foreachBatch(self._on_batch)
            .start()
        ]

    def _table(
        self,
        name: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] = append,
        partition_by: Sequence[str] = (),
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.run.spark,
            self._path(name),
            merge_fn,
            self.pace.max_pending,
            partition_by,
        )

    def _day_of(self, batch: StreamBatch) -> date:
        """Return the business date of the batch's first attempt, persisted to keep replays deterministic."""
        batch_days_dir = Folder(self.run.spark, self._path("batch_days"))
        file_name = str(batch.number)
        if not batch_days_dir.has(file_name):
            batch_days_dir.create_text(file_name, self.business_day.isoformat())
        return date.fromisoformat(batch_days_dir.read_text(file_name))

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with (cached if self.caches_batches else nullcontext)(
            self.reduce(batch_df)
        ) as reduced_df:
            self.apply(reduced_df, StreamBatch(self.name, batch_id))
