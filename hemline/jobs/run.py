"""Job run context: input and output locations, business day and validation mode."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from hemline.functions.days import calendar_day
from hemline.functions.payloads import SaleTerms
from hemline.plans.prices.rules import DEFAULT_RULES, PriceRules
from hemline.scratch import new_scratch_path
from hemline.settings import DEFAULT_DAY, PARTNER_ID, REQUEST_SIZE, today
from hemline.sinks.audit import AuditLog
from hemline.sinks.database import DatabaseTarget
from hemline.sinks.outbox import Outbox
from hemline.sinks.tables import DailyTable, SnapshotTable
from hemline.sources.database import (
    DatabaseTable,
    read_database_table,
    build_since_predicate,
)
from hemline.sources.inbox import read_workbook_folder
from hemline.sources.schemas import SCHEMAS, TIME_COLUMNS
from hemline.sources.tables import (
    DAY_PARTITION,
    OverlayDataDir,
    conform_to_schema,
    find_inbox_dir,
    read_as_stored,
    read_validated_table,
)

log = logging.getLogger(__name__)

# The four target tables and their insert batch sizes (in rows) when stored in a database.
TARGET_BATCH_SIZES = {
    "price_base": 10_000,
    "warehouse_stock": 5_000,
    "store_stock": 20_000,
    "customer_journey": 1_000,
}

# Partition column for each target table that grows daily.
DAY_COLUMNS = {"customer_journey": "journey_date", "store_stock_history": "stock_date"}


class InputRejectedError(ValueError):
    """Raised in strict mode for rows or files that would otherwise be quarantined."""


@dataclass(frozen=True)
class Run:
    """Configuration and I/O context for a single run.

    Inputs are read from ``data_dir``. Targets, outbox, quarantine and audit log are stored under ``output_dir``.
    Any input or target listed in ``databases`` uses that database table instead. A ``strict`` run fails
    before writing rather than quarantining invalid input. ``sale_start`` defaults to the business day,
    which defaults to today in the marketplace time zone. ``request_size`` limits the items per price
    request, and ``merge_size``, if set, limits the cards per merge request. With ``from_archive``,
    dated sources are read from their date-partitioned archive.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    business_day: date = field(default_factory=today)
    strict: bool = False
    price_rules: PriceRules = DEFAULT_RULES
    request_size: int = REQUEST_SIZE
    merge_size: int | None = None
    partner_id: str = PARTNER_ID
    sale_start: date | None = None
    databases: Mapping[str, DatabaseTable] = field(default_factory=dict)
    from_archive: bool = False

    @classmethod
    def for_query(
        cls,
        spark: SparkSession,
        data_dir: str,
        business_day: date = DEFAULT_DAY,
        **settings,
    ) -> "Run":
        """Create a run that writes to a new scratch directory on shared storage unless ``output_dir`` is given."""
        output_dir = settings.pop("output_dir", None) or new_scratch_path(spark)
        return cls(spark, data_dir, output_dir, business_day, **settings)

    @property
    def sale_terms(self) -> SaleTerms:
        """The partner ID and sale period used in sale-price requests."""
        return SaleTerms(self.partner_id, self.sale_start or self.business_day)

    @property
    def audit(self) -> AuditLog:
        """The audit log of job outcomes."""
        return AuditLog(self.spark, f"{self.output_dir}/audit")

    @property
    def published(self) -> OverlayDataDir:
        """The data directory for reports, with the published price base and funnel overriding the inputs."""
        table_names = TARGET_BATCH_SIZES.keys() & SCHEMAS.keys()
        return OverlayDataDir(
            self.data_dir, {name: self.target(name).read for name in table_names}
        )

    def source(self, name: str, since: date | None = None) -> DataFrame:
        """Read an input table with its declared schema, raising an error that lists any missing columns.

        Rows earlier than ``since`` may be pruned.
        """
        if self.from_archive and name in TIME_COLUMNS:
            return self.archive(name).read(since).drop(DAY_PARTITION)
        return self._given(name, since)

    def _given(self, name: str, since: date | None = None) -> DataFrame:
        if name not in self.databases:
            return read_validated_table(self.spark, self.data_dir, name, since)
        table = self.databases[name]
        predicate = since and build_since_predicate(
            self.spark, table, TIME_COLUMNS[name], since
        )
        return conform_to_schema(
            read_database_table(self.spark, table, predicate), name
        )

    def workbooks(self, feed: str) -> DataFrame:
        """Read the workbook inbox. If it is a directory, files from other feeds are neither listed nor opened."""
        inbox_dir = (
            None
            if "workbooks" in self.databases
            else find_inbox_dir(self.spark, self.data_dir)
        )
        return (
            read_workbook_folder(self.spark, inbox_dir, feed)
            if inbox_dir
            else self.source("workbooks")
        )

    def archive(self, name: str) -> DailyTable:
        """Return a source's date-partitioned archive. Reads fall back to the source until the first refresh."""

        def read_with_partition_column() -> DataFrame:
            return self._given(name).withColumn(
                DAY_PARTITION, calendar_day(TIME_COLUMNS[name])
            )

        return DailyTable(
            self.spark,
            f"{self.output_dir}/archive/{name}",
            DAY_PARTITION,
            read_with_partition_column,
        )

    def target(self, name: str) -> SnapshotTable | DailyTable | DatabaseTarget:
        """Return a target table, seeded from the input of the same name, if any. The input is never modified."""
        if name in self.databases:
            return DatabaseTarget(
                self.spark, self.databases[name], TARGET_BATCH_SIZES[name]
            )
        path = f"{self.output_dir}/tables/{name}"
        read_initial = (
            partial(read_as_stored, self.spark, self.data_dir, name)
            if name in SCHEMAS
            else None
        )
        if name in DAY_COLUMNS:
            return DailyTable(self.spark, path, DAY_COLUMNS[name], read_initial)
        return SnapshotTable(self.spark, path, read_initial)

    def outbox(self, request_type: str) -> Outbox:
        """Return the outbox of pending requests of the given type."""
        return Outbox(self.spark, f"{self.output_dir}/outbox", request_type)

    def quarantined(self, dataset: str) -> SnapshotTable:
        """Return the quarantine table for a dataset on this business day."""
        return SnapshotTable(
            self.spark, f"{self.output_dir}/quarantine/{dataset}/{self.business_day}"
        )

    def quarantine(self, dataset: str, rejected_df: DataFrame) -> int:
        """Quarantine rejected rows with their ``reason`` and return the count; in strict mode, raise if any exist."""
        if self.strict and (sample_row := rejected_df.first()):
            raise InputRejectedError(
                f"Refused {dataset}, such as {sample_row.asDict()}"
            )
        return self.quarantined(dataset).replace(rejected_df, allow_empty=True)


Counts = dict[str, int]
Job = Callable[..., Counts]


def audited(job_name: str) -> Callable[[Job], Job]:
    """Record a job's outcome in the audit log under ``job_name``: its counts (``rows`` first) or its exception."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def run_and_record(run: Run, *args, **kwargs) -> Counts:
            try:
                counts = job(run, *args, **kwargs)
            except Exception as error:
                run.audit.record(
                    job_name,
                    run.business_day,
                    "failed",
                    0,
                    f"{type(error).__name__}: {error}",
                )
                raise
            message = ", ".join(f"{name}={count}" for name, count in counts.items())
            run.audit.record(job_name, run.business_day, "ok", counts["rows"], message)
            log.info("%s for %s: %s", job_name, run.business_day, message)
            return counts

        return run_and_record

    return decorator
