"""Queue marketplace requests that merge each model's product cards into one bundle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.jobs.run import Counts, Run, audited
from hemline.plans.cards.listing import validate_cards
from hemline.plans.cards.splits import (
    build_merge_requests,
    get_split_model_cards,
    unpack_merge_requests,
)
from hemline.scratch import cached


@audited("card_merge_requests")
def queue_card_merges(run: Run, cards: DataFrame | None = None) -> Counts:
    """Queue a merge request for each split model; cards with invalid IDs are quarantined.

    Replaces existing requests for the same business day. A model that is still split on a later day is queued
    again with a new ``request_id``. If provided, ``cards`` overrides the run's cards source.
    """
    validated = validate_cards(run.source("cards") if cards is None else cards)
    with cached(validated.marked):
        rejected_count = run.quarantine("cards", validated.refused)
        requests = build_merge_requests(
            get_split_model_cards(validated.accepted), run.merge_size
        )
        return {
            "rows": run.outbox("merge").replace(requests, "cards", run.business_day),
            "quarantined": rejected_count,
        }


def read_queued_merges(run: Run) -> DataFrame:
    """Read the merge requests queued for the run's business day, by model."""
    return unpack_merge_requests(
        run.outbox("merge").read().filter(F.col("business_date") == run.business_day)
    )


def card_merge_requests(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Queue a merge for each model that is split across multiple bundles, and return the requests.

    Once merged, all colours of a model appear on one page. ``strict=True`` fails on an invalid ID.
    """
    run = Run.for_query(spark, data_dir, **settings)
    queue_card_merges(run)
    return read_queued_merges(run).drop("request_no", "nm_ids")


def card_merge_requests_batched(
    spark: SparkSession, data_dir: str, merge_size: int = 30, **settings
) -> DataFrame:
    """Queue and return merge requests, splitting large models into batches of at most ``merge_size`` cards."""
    run = Run.for_query(spark, data_dir, merge_size=merge_size, **settings)
    queue_card_merges(run)
    return read_queued_merges(run).drop("nm_ids")
