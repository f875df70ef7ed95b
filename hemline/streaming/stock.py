"""Streaming ingestion of store and warehouse stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemline.functions.days import calendar_day
from hemline.jobs.run import Run
from hemline.operators.ranking import get_latest_per_key
from hemline.operators.spreading import reduce_by_key
from hemline.plans.stock.snapshots import (
    SKU_STORE_KEYS,
    SKU_STORE_RENAMES,
    parse_warehouse_rows,
)
from hemline.sinks.tables import StreamBatch, MergeOnReadTable
from hemline.streaming.base import Stream, TableStream


def _get_latest_day_rows(balances: DataFrame) -> DataFrame:
    daily_totals = balances.groupBy(*SKU_STORE_KEYS, "balance_date").agg(
        F.sum("eop_u").alias("eop_u"), F.sum("row_count").alias("row_count")
    )
    return get_latest_per_key(daily_totals, SKU_STORE_KEYS, ["balance_date"])


def aggregate_latest_day_totals(balances: DataFrame) -> DataFrame:
    """Return the latest day's totals per SKU and store. The output can be re-aggregated with new rows."""
    return reduce_by_key(balances, SKU_STORE_KEYS, _get_latest_day_rows)


class StoreStockStream(TableStream):
    """Maintains stock per SKU and store: newer days replace it, same-day rows add to it, older days are ignored."""

    name = "store_stock"
    source = "store_balances"
    caches_batches = False

    @property
    def stock(self) -> MergeOnReadTable:
        """One row per SKU and store. This table is the stream's only state."""
        return self._table(
            "stock",
            lambda existing, new: aggregate_latest_day_totals(
                existing.unionByName(new)
            ),
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        dated_df = source_df.filter(F.col("end_period").isNotNull()).withColumnsRenamed(
            SKU_STORE_RENAMES
        )
        return dated_df.select(
            *SKU_STORE_KEYS,
            calendar_day("end_period").alias("balance_date"),
            F.col("initial_status").alias("eop_u"),
            F.lit(1).alias("row_count"),
        )

    def apply(self, df: DataFrame, batch: StreamBatch) -> None:
        self.stock.add(aggregate_latest_day_totals(df), batch)

    def read(self) -> DataFrame:
        return self.stock.read()


class WarehouseStream(Stream):
    """Appends parsed warehouse rows to a date-partitioned history table and quarantines rows without a date.

    Both outputs use Spark's built-in file sink, whose commit log gives exactly-once processing of input files.
    """

    name = "warehouse"
    source = "warehouse_remaining"

    def _dated(self) -> DataFrame:
        dated_df = self._arrivals().filter(F.col("remaining_at").isNotNull())
        return parse_warehouse_rows(dated_df).withColumn(
            "stock_date", calendar_day("remaining_at")
        )

    def _undated(self) -> DataFrame:
        return (
            self._arrivals()
            .filter(F.col("remaining_at").isNull())
            .withColumn("reason", F.lit("no date"))
        )

    def start(self) -> list[StreamingQuery]:
        history = self._writer(self._dated(), "history_checkpoint").partitionBy(
            "stock_date"
        )
        quarantine = self._writer(self._undated(), "quarantine_checkpoint")
        return [
            history.start(self._path("history"), "parquet"),
            quarantine.start(self._path("quarantine"), "parquet"),
        ]

    def history(self) -> DataFrame:
        """Return all dated rows. Filtering on ``stock_date`` enables partition pruning."""
        return self.run.spark.read.schema(self._dated().schema).parquet(
            self._path("history")
        )

    def quarantined(self) -> DataFrame:
        """Return the raw rows quarantined for a missing date."""
        return self.run.spark.read.schema(self._undated().schema).parquet(
            self._path("quarantine")
        )

    def read(self) -> DataFrame:
        return (
            self.history()
            .groupBy("stock_date", "brand", "department")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("total").alias("total_units"),
                F.count_if(F.col("total").isNull()).alias("unknown_totals"),
            )
        )


def stream_store_stock(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Process all available balance rows and return the latest stock per SKU and store."""
    return StoreStockStream(Run.for_query(spark, data_dir, **settings)).catch_up()


def stream_warehouse_ingest(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Process all available warehouse rows and return row and unit totals per day, brand and department."""
    return WarehouseStream(Run.for_query(spark, data_dir, **settings)).catch_up()
