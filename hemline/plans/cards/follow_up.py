"""Track the status of previously sent merge requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import first_matching_label, zero_if_null
from hemline.plans.cards.listing import get_valid_cards
from hemline.plans.cards.splits import find_merge_targets
from hemline.plans.repricing.replies import summarise_attempts
from hemline.sources.tables import read_tables


def classify_merge_status(cards: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify the merge status of each currently split model as 'not_sent', 'failing' or 'split_again'."""
    attempts_df = summarise_attempts(
        responses, "merge", F.col("request_ref").alias("model_code")
    )
    status = first_matching_label(
        {"not_sent": F.col("attempts").isNull(), "split_again": F.col("done")},
        "failing",
    )
    models_df = find_merge_targets(get_valid_cards(cards)).join(
        attempts_df, "model_code", "left"
    )
    return models_df.select(
        "model_code",
        "target_imt",
        status.alias("status"),
        zero_if_null("attempts").alias("attempts"),
        "last_status",
    )


def merge_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each model is still split, so that failed or reverted merges are not retried indefinitely."""
    return classify_merge_status(
        *read_tables(spark, data_dir, "cards", "market_replies")
    )
