"""Streaming ingestion of prices and costs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hemline.functions.codes import normalise_code
from hemline.functions.columns import zero_if_null
from hemline.functions.days import ONE_DAY, before, calendar_day
from hemline.functions.numbers import parse_money, truncate_price
from hemline.functions.pricing import price_type
from hemline.jobs.run import Run
from hemline.operators.merge import upsert_columns
from hemline.operators.ranking import get_top_n_per_key
from hemline.plans.prices.costs import get_latest_upload
from hemline.scratch import cached
from hemline.sinks.tables import StreamBatch, MergeOnReadTable
from hemline.sources.tables import read_as_stored
from hemline.streaming.base import TableStream


def get_latest_prices(prices: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest price per SKU and ``extra_keys``, breaking ties by highest price, then price type."""
    order = [
        F.desc("priced_at"),
        F.desc("price_retail"),
        F.asc_nulls_last("price_type"),
    ]
    return get_top_n_per_key(prices, ["mdc", *extra_keys], order, 1).drop("rank_no")


def _is_effective_on(day: date) -> Column:
    return before("priced_at", day + ONE_DAY)


def get_current_and_future_prices(prices: DataFrame, day: date) -> DataFrame:
    """Return each SKU's latest price as of ``day``, plus its latest price for each future date."""
    due_on = F.greatest(calendar_day("priced_at"), F.lit(day))
    return get_latest_prices(prices.withColumn("due_on", due_on), "due_on").drop(
        "due_on"
    )


def upsert_newer_prices(price_base: DataFrame, prices: DataFrame) -> DataFrame:
    """Upsert the prices that supersede those already in the price base."""
    existing_prices = price_base.filter(F.col("priced_at").isNotNull()).select(
        *prices.columns
    )
    return upsert_columns(
        price_base, get_latest_prices(prices.unionByName(existing_prices)), ["mdc"]
    )


def get_latest_upload_cost_texts(lots: DataFrame) -> DataFrame:
    """Return the max cost string per code in the latest upload. Null codes are kept to preserve the upload date."""
    return (
        get_latest_upload(lots)
        .groupBy("mdk", "date_up")
        .agg(F.max("cost_rub").alias("cost_rub"))
    )


class PriceStream(TableStream):
    """Upserts prices dated up to the business day into a copy of the price base.

    Each SKU stores its price timestamp, so late-arriving data cannot overwrite a newer price.
    Future-dated prices are staged in a separate table, and ``read`` applies them once they take effect.
    """

    name = "prices"
    source = "price_list"
    caches_batches = False

    @property
    def price_base(self) -> MergeOnReadTable:
        """All columns of the input price base, plus ``priced_at``."""
        return self._table("price_base", upsert_newer_prices)

    @property
    def scheduled(self) -> MergeOnReadTable:
        """Prices received before their effective date."""
        day = self.business_day
        return self._table(
            "scheduled",
            lambda existing, new: get_current_and_future_prices(
                existing.unionByName(new), day
            ),
        )

    def start(self) -> list[StreamingQuery]:
        if not self.price_base.exists():
            initial_df = read_as_stored(self.run.spark, self.run.data_dir, "price_base")
            self.price_base.add(
                initial_df.withColumn("priced_at", F.lit(None).cast("timestamp_ntz"))
            )
        return super().start()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(
            F.col("prices_on_date").isNotNull() & self.run.price_rules.is_shop_price()
        ).select(
            normalise_code("mdk").alias("mdc"),
            price_type("reason_for_price_change").alias("price_type"),
            truncate_price(parse_money("price")).alias("price_retail"),
            F.col("prices_on_date").alias("priced_at"),
        )

    def apply(self, df: DataFrame, batch: StreamBatch) -> None:
        day = self._day_of(batch)
        with cached(get_current_and_future_prices(df, day)) as prices:
            self.scheduled.add(prices.filter(~_is_effective_on(day)), batch)
            self.price_base.add(prices.filter(_is_effective_on(day)), batch)

    def read(self) -> DataFrame:
        skus = self.price_base.read()
        if self.scheduled.exists():
            skus = upsert_newer_prices(
                skus, self.scheduled.read().filter(_is_effective_on(self.business_day))
            )
        return skus.select(
            "mdc", "price_type", "price_retail", "priced_at", "unit_cost", "buyer_note"
        )


class CostStream(TableStream):
    """Maintains the costs from the latest upload. The first row of a newer upload supersedes all older costs."""

    name = "costs"
    source = "cost_files"

    @property
    def costs(self) -> MergeOnReadTable:
        """The max cost string per code in the latest upload."""
        return self._table(
            "costs",
            lambda existing, new: get_latest_upload_cost_texts(
                existing.unionByName(new)
            ),
        )

    def apply(self, df: DataFrame, batch: StreamBatch) -> None:
        self.costs.add(get_latest_upload_cost_texts(df), batch)

    def read(self) -> DataFrame:
        costs = (
            self.costs.read()
            .filter(F.col("mdk").isNotNull())
            .withColumnRenamed("cost_rub", "top_text")
        )
        return costs.withColumn("unit_cost", zero_if_null(parse_money("top_text")))


def stream_price_upsert(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Process all available price rows and return the price base with each SKU's price timestamp."""
    return PriceStream(Run.for_query(spark, data_dir, **settings)).catch_up()


def stream_latest_cost(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Process all available cost rows and return the current cost of each SKU."""
    return CostStream(Run.for_query(spark, data_dir, **settings)).catch_up()
