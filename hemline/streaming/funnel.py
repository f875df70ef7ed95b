"""Streaming corrections to sales funnel view counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemline.jobs.run import Run
from hemline.operators.merge import update_matched
from hemline.plans.funnel.corrections import CARD_DAY_KEYS, validate_export_rows
from hemline.sinks.tables import StreamBatch, MergeOnReadTable
from hemline.sources.schemas import SHEET_ORDER
from hemline.sources.tables import read_as_stored
from hemline.streaming.base import TableStream


class FunnelStream(TableStream):
    """Corrects a copy of the funnel. Each row tracks the export row that last updated it, so stale updates are ignored."""

    name = "funnel"
    source = "funnel_export"

    @property
    def funnel(self) -> MergeOnReadTable:
        """A full copy of the input funnel, plus the lineage columns ``source_file`` and ``row_no``."""
        return self._table(
            "funnel",
            partial(
                update_matched, keys=CARD_DAY_KEYS, order=SHEET_ORDER, only_later=True
            ),
        )

    @property
    def quarantine(self) -> MergeOnReadTable:
        """Invalid export rows, each with its rejection ``reason``."""
        return self._table("quarantine")

    def start(self) -> list[StreamingQuery]:
        if not self.funnel.exists():
            base_df = read_as_stored(
                self.run.spark, self.run.data_dir, "customer_journey"
            )
            null_lineage_cols = {
                "source_file": F.lit(None).cast("string"),
                "row_no": F.lit(None).cast("long"),
            }
            self.funnel.add(base_df.withColumns(null_lineage_cols))
        return super().start()

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        validation_result = validate_export_rows(batch_df)
        self.quarantine.add(validation_result.refused, batch)
        self.funnel.add(validation_result.accepted, batch)

    def read(self) -> DataFrame:
        return self.funnel.read().select(
            *CARD_DAY_KEYS, "view_count", "order_count", *SHEET_ORDER
        )


def stream_funnel_updates(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Process all available export rows and return the funnel's view counts with their source row lineage."""
    return FunnelStream(Run.for_query(spark, data_dir, **settings)).catch_up()
