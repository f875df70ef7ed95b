"""Streaming health metrics computed from marketplace API replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import is_true, zero_if_null
from hemline.functions.days import calendar_day, hour_start
from hemline.functions.json_values import as_integer, parse_object
from hemline.jobs.run import Run
from hemline.plans.repricing.replies import is_accepted
from hemline.sinks.tables import StreamBatch, MergeOnReadTable
from hemline.streaming.base import TableStream, read_affected_partitions

TOO_MANY_REQUESTS = 429
COUNTERS = (
    "reply_count",
    "accepted_count",
    "throttled_count",
    "failed_count",
    "item_errors",
)


def aggregate_hourly_totals(counts: DataFrame) -> DataFrame:
    """Sum the counters per feed and hour. The output can be re-aggregated with new rows."""
    return counts.groupBy("feed", "hour_start").agg(
        *(F.sum(name).alias(name) for name in COUNTERS)
    )


class ReplyHealthStream(TableStream):
    """Counts replies per feed and hour, ignoring duplicates no matter how late they arrive.

    Duplicates share a timestamp, so deduplication reads only the day partitions present in the batch.
    """

    name = "reply_health"
    source = "market_replies"

    @property
    def hours(self) -> MergeOnReadTable:
        """One row of counters per feed and clock hour."""
        return self._table(
            "hours",
            lambda existing, new: aggregate_hourly_totals(existing.unionByName(new)),
        )

    @property
    def counted(self) -> MergeOnReadTable:
        """The ID and day of every reply already counted, used for deduplication."""
        return self._table("counted", partition_by=["day"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.withColumn(
            "body", parse_object("reply_body", "errorCount")
        ).select(
            "reply_id",
            calendar_day("received_at").alias("day"),
            "feed",
            hour_start("received_at").alias("hour_start"),
            "http_status",
            zero_if_null(as_integer("body.errorCount")).alias("item_errors"),
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def apply(self, df: DataFrame, batch: StreamBatch) -> None:
        new_df = df.join(
            read_affected_partitions(self.counted, df, "day").select("reply_id"),
            "reply_id",
            "left_anti",
        )
        is_throttled = is_true(F.col("http_status") == TOO_MANY_REQUESTS)
        counts = {
            "reply_count": F.lit(1),
            "accepted_count": is_accepted().cast("int"),
            "throttled_count": is_throttled.cast("int"),
            "failed_count": (~is_accepted() & ~is_throttled).cast("int"),
        }
        # Write the IDs last, so a replay after a failure between the writes treats the same replies as new.
        self.hours.add(aggregate_hourly_totals(new_df.withColumns(counts)), batch)
        self.counted.add(new_df.select("reply_id", "day"), batch)

    def read(self) -> DataFrame:
        return self.hours.read()


def stream_reply_health(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return counts of accepted, throttled and failed requests and rejected items per feed and hour."""
    return ReplyHealthStream(Run.for_query(spark, data_dir, **settings)).catch_up()
