"""Streaming detection of models whose product cards are split across bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.jobs.run import Run
from hemline.operators.joins import skew_safe_join
from hemline.plans.cards.listing import get_valid_cards
from hemline.plans.cards.splits import (
    build_merge_requests,
    get_split_model_cards,
    unpack_merge_requests,
)
from hemline.scratch import cached
from hemline.sinks.tables import StreamBatch, MergeOnReadTable
from hemline.streaming.base import TableStream, read_affected_partitions


class SplitModelStream(TableStream):
    """Maintains one up-to-date merge request per split model in the outbox.

    State is stored as narrow rows rather than an array per model, and is hash-partitioned by model. Each
    micro-batch reads only the partitions containing its models and rebuilds only those models' requests.
    """

    name = "split_models"
    source = "cards"

    # Increase for larger catalogues. The bucket count must not change once the stream has run.
    buckets = 32

    @property
    def known_cards(self) -> MergeOnReadTable:
        """State table of all distinct (model, card, bundle) combinations seen so far."""
        return self._table("known_cards", partition_by=["bucket"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash("model_code"), F.lit(self.buckets))
        return (
            get_valid_cards(stream_df).drop("vendor_code").withColumn("bucket", bucket)
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def apply(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        models_df = batch_df.select("model_code").distinct()
        state_df = read_affected_partitions(self.known_cards, batch_df, "bucket")
        with cached(
            skew_safe_join(
                state_df, models_df, ["model_code"], "left_semi", nulls_match=True
            )
        ) as existing_df:
            self.known_cards.add(batch_df.subtract(existing_df), batch)
            split_cards_df = get_split_model_cards(existing_df.unionByName(batch_df))
            self.run.outbox("merge").put(
                build_merge_requests(split_cards_df, self.run.merge_size)
            )

    def read(self) -> DataFrame:
        counts_df = (
            self.known_cards.read()
            .groupBy("model_code")
            .agg(F.count_distinct("imt_id").alias("bundle_count"))
        )
        requests_df = unpack_merge_requests(
            self.run.outbox("merge").read().filter(F.col("business_date").isNull())
        )
        joined_df = skew_safe_join(
            requests_df, counts_df, ["model_code"], "inner", nulls_match=True
        )
        return joined_df.select("model_code", "bundle_count", "target_imt", "nm_ids")


def stream_split_models(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Process all available cards and return the merge requests in the outbox."""
    return SplitModelStream(Run.for_query(spark, data_dir, **settings)).catch_up()
