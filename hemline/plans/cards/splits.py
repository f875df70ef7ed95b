"""Models whose cards are split across several bundles, so that shoppers see only some colours on each page."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.functions.columns import collect_distinct, is_true
from hemline.functions.payloads import MERGE_BODY_SCHEMA, merge_body
from hemline.operators.batching import batch_no
from hemline.operators.joins import skew_safe_join
from hemline.operators.numbering import add_row_numbers
from hemline.plans.cards.listing import get_valid_cards
from hemline.sources.tables import read_table


def find_merge_targets(valid_cards: DataFrame) -> DataFrame:
    """Return each split model with its lowest bundle ID as ``target_imt``.

    Comparing the minimum and maximum ID avoids collecting a list for models that are not split.
    """
    id_bounds = valid_cards.groupBy("model_code").agg(
        F.min("imt_id").alias("target_imt"), F.max("imt_id").alias("last")
    )
    return id_bounds.filter(F.col("target_imt") < F.col("last")).drop("last")


def get_split_model_cards(
    valid_cards: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return the valid cards of the models in ``targets`` (default: all split models) with their ``target_imt``."""
    targets = find_merge_targets(valid_cards) if targets is None else targets
    return skew_safe_join(
        valid_cards, targets, ["model_code"], "inner", nulls_match=True
    )


def describe_split_models(valid_cards: DataFrame) -> DataFrame:
    """Return one row per split model, with its bundles, SKUs and cards as sorted arrays."""
    return (
        get_split_model_cards(valid_cards)
        .groupBy("model_code")
        .agg(
            F.size(F.collect_set("imt_id")).cast("long").alias("bundle_count"),
            F.count("*").alias("total_mdc"),
            collect_distinct("imt_id").alias("bundle_ids"),
            collect_distinct("vendor_code").alias("vendor_codes"),
            collect_distinct("nm_id").alias("nm_ids"),
        )
    )


def _to_merge_requests(model_cards: DataFrame, request_no: Column) -> DataFrame:
    grouped = model_cards.groupBy(
        "model_code", "target_imt", request_no.cast("long").alias("request_no")
    )
    return grouped.agg(collect_distinct("nm_id").alias("cards")).select(
        F.col("model_code").alias("request_ref"),
        "request_no",
        F.size("cards").cast("long").alias("item_count"),
        F.array_min("cards").alias("first_key"),
        F.array_max("cards").alias("last_key"),
        merge_body("target_imt", "cards").alias("request_body"),
    )


def build_merge_requests(
    model_cards: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Build outbox rows that move the cards of split models into their ``target_imt``.

    Each model gets one request by default. Set ``batch_size`` to split it so that no request is too large for a row.
    """
    if batch_size is None:
        return _to_merge_requests(model_cards, F.lit(1))
    cards = model_cards.select("model_code", "target_imt", "nm_id").distinct()
    numbered = add_row_numbers(
        cards, [F.asc("model_code"), F.asc_nulls_last("nm_id")], "list_no"
    )
    model_offsets = numbered.groupBy("model_code").agg(
        F.min("list_no").alias("first_no")
    )
    with_offsets = skew_safe_join(
        numbered, model_offsets, ["model_code"], "inner", nulls_match=True
    )
    return _to_merge_requests(
        with_offsets, batch_no(F.col("list_no") - F.col("first_no") + 1, batch_size)
    )


def _extract_target_bundle() -> Column:
    """Extract the target bundle ID from the start of a merge request body without parsing the card list."""
    json_prefix = F.concat(F.substring_index("request_body", ",", 1), F.lit("}"))
    return F.from_json(json_prefix, MERGE_BODY_SCHEMA)["targetIMT"].alias("target_imt")


def unpack_merge_requests(requests: DataFrame) -> DataFrame:
    """Return outbox rows by ``model_code``, with ``target_imt`` and ``nm_ids`` parsed from the JSON body."""
    return requests.select(
        F.col("request_ref").alias("model_code"),
        "request_no",
        _extract_target_bundle(),
        F.from_json("request_body", MERGE_BODY_SCHEMA)["nmIDs"].alias("nm_ids"),
        F.col("item_count").alias("card_count"),
        "request_body",
    )


def flag_repeated_merges(requests: DataFrame) -> DataFrame:
    """Flag daily merge requests identical to an earlier day's as ``asked_before``: that merge did not persist."""
    first_request_date = F.min("business_date").over(
        Window.partitionBy("model_code", "body_digest")
    )
    daily_requests = requests.dropna(subset="business_date").select(
        "business_date",
        F.col("request_ref").alias("model_code"),
        _extract_target_bundle(),
        F.col("item_count").alias("card_count"),
        F.sha2("request_body", 256).alias("body_digest"),
        "request_id",
    )
    is_repeated = (first_request_date < F.col("business_date")).alias("asked_before")
    return daily_requests.select(
        "business_date",
        "model_code",
        "target_imt",
        "card_count",
        is_repeated,
        "request_id",
    )


def list_bundle_moves(valid_cards: DataFrame) -> DataFrame:
    """List the cards that merging moves to another bundle. Cards in multiple split models are ``contested``."""
    model_cards = (
        get_split_model_cards(valid_cards)
        .filter(F.col("nm_id").isNotNull())
        .drop("vendor_code")
        .distinct()
    )
    # Wrap model_code in a struct so that count_distinct also counts a null code.
    conflicts = model_cards.groupBy("nm_id").agg(
        (F.count_distinct(F.struct("model_code")) > 1).alias("contested")
    )
    cards_to_move = model_cards.filter(~F.col("imt_id").eqNullSafe(F.col("target_imt")))
    return skew_safe_join(
        cards_to_move, conflicts.filter("contested"), ["nm_id"]
    ).select(
        "model_code",
        "nm_id",
        F.col("imt_id").alias("from_imt"),
        F.col("target_imt").alias("to_imt"),
        is_true("contested").alias("contested"),
    )


def split_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that need merging, with their bundles, SKUs and cards."""
    return describe_split_models(get_valid_cards(read_table(spark, data_dir, "cards")))


def card_bundle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that the merge requests actually move, for review or rollback."""
    return list_bundle_moves(get_valid_cards(read_table(spark, data_dir, "cards")))
