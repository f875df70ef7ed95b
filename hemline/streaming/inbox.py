"""Convert repricing workbooks into marketplace requests as they are uploaded."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemline.jobs.run import Run
from hemline.plans.repricing.discounts import (
    build_requests_per_file,
    validate_discount_cells,
)
from hemline.plans.repricing.sales import (
    build_one_request_per_file,
    validate_sale_cells,
)
from hemline.sinks.tables import StreamBatch, MergeOnReadTable, SnapshotTable
from hemline.sources.inbox import list_skipped_workbooks
from hemline.sources.sheets import Sheets, check_headers, decode_feeds, read_sheets
from hemline.sources.tables import find_inbox_dir
from hemline.streaming.base import TableStream

FEEDS = ("discount", "sale")
VERDICT_COLUMNS = ("source_file", "feed", "verdict")


class InboxStream(TableStream):
    """Enqueues each discount and sale workbook once. Invalid files are quarantined without failing the stream."""

    name = "inbox"
    source = "workbooks"

    @property
    def files(self) -> MergeOnReadTable:
        """All processed files and their validation status."""
        return self._table("files")

    @property
    def quarantine(self) -> MergeOnReadTable:
        """Rejected rows and files. File-level rejections have a null ``row_no``."""
        return self._table("quarantine")

    @property
    def unopened(self) -> SnapshotTable:
        """Skipped (empty or hidden) inbox files, each with its ``problem``, as of the last start or micro-batch."""
        return SnapshotTable(self.run.spark, self._path("unopened"))

    def start(self) -> list[StreamingQuery]:
        if not self.files.exists() and find_inbox_dir(
            self.run.spark, self.run.data_dir
        ):
            # Create the tables up front: an inbox with only empty or hidden files never triggers a micro-batch.
            self._apply(
                self.prepare(self.run.source(self.source).limit(0)), None, self.run
            )
        self._list_unopened()
        return super().start()

    def _list_unopened(self) -> None:
        if inbox_dir := find_inbox_dir(self.run.spark, self.run.data_dir):
            status_df = check_headers(
                self.prepare(list_skipped_workbooks(self.run.spark, inbox_dir))
            )
            self.unopened.replace(
                status_df.select(*VERDICT_COLUMNS, "problem"), allow_empty=True
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_feeds(stream_df, *FEEDS)

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        self._apply(
            batch_df, batch, replace(self.run, business_day=self._day_of(batch))
        )
        self._list_unopened()

    def _apply(self, batch_df: DataFrame, batch: StreamBatch | None, run: Run) -> None:
        discount_sheets, sale_sheets = (read_sheets(batch_df, feed) for feed in FEEDS)
        self._queue(discount_sheets, sale_sheets, batch, run)
        self.files.add(check_headers(batch_df).select(*VERDICT_COLUMNS), batch)

    def _queue(
        self,
        discount_sheets: Sheets,
        sale_sheets: Sheets,
        batch: StreamBatch | None,
        run: Run,
    ) -> None:
        discounts = validate_discount_cells(discount_sheets.rows)
        sales = validate_sale_cells(sale_sheets.rows)
        rejected_df = discount_sheets.refusals(discounts.refused)
        self.quarantine.add(
            rejected_df.unionByName(
                sale_sheets.refusals(sales.refused), allowMissingColumns=True
            ),
            batch,
        )
        # A file's requests overwrite its previous ones, so replaying a batch does not create duplicates.
        run.outbox("discount").put(
            build_requests_per_file(discounts.accepted, run.request_size)
        )
        run.outbox("sale").put(
            build_one_request_per_file(
                sales.accepted, sale_sheets.accepted_files(), run.sale_terms
            )
        )

    def read(self) -> DataFrame:
        discounts_df, sales_df = (self.run.outbox(feed).read() for feed in FEEDS)
        queued_df = (
            discounts_df.unionByName(sales_df)
            .groupBy(F.col("request_ref").alias("source_file"))
            .agg(
                F.count("*").alias("request_count"),
                F.sum("item_count").alias("item_count"),
            )
        )
        rejected_df = (
            self.quarantine.read()
            .groupBy("source_file")
            .agg(F.count("row_no").alias("quarantined_rows"))
        )
        files_df = self.files.read()
        if self.unopened.exists():
            files_df = files_df.union(
                self.unopened.read()
                .join(files_df, "source_file", "left_anti")
                .select(*VERDICT_COLUMNS)
            )
        return (
            files_df.join(queued_df, "source_file", "left")
            .join(rejected_df, "source_file", "left")
            .fillna(0)
        )


def stream_workbook_inbox(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Process all available repricing workbooks and return each file's status, request counts and rejected row count."""
    return InboxStream(Run.for_query(spark, data_dir, **settings)).catch_up()
