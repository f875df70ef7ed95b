"""Detect bundles with cards from multiple models, where merging one model also affects the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.codes import model_code
from hemline.functions.numbers import parse_id
from hemline.operators.components import group_by_shared_links
from hemline.operators.joins import skew_safe_join
from hemline.plans.cards.listing import get_valid_cards
from hemline.sources.tables import read_table


def find_mixed_bundles(cards: DataFrame) -> DataFrame:
    """Return each multi-model bundle with its models and the model that has the most cards in it."""
    members_df = (
        get_valid_cards(cards)
        .select("imt_id", "model_code", "nm_id")
        .dropna()
        .distinct()
    )
    card_counts_df = members_df.groupBy("imt_id", "model_code").count()
    bundles_df = card_counts_df.groupBy("imt_id").agg(
        F.count("*").alias("model_count"),
        F.sort_array(F.collect_list("model_code")).alias("model_codes"),
        F.min(F.struct(-F.col("count"), "model_code"))["model_code"].alias(
            "main_model"
        ),
    )
    bundle_sizes_df = members_df.groupBy("imt_id").agg(
        F.count_distinct("nm_id").alias("card_count")
    )
    mixed_df = bundles_df.filter(F.col("model_count") > 1).join(
        bundle_sizes_df, "imt_id"
    )
    return mixed_df.select(
        "imt_id", "model_count", "model_codes", "card_count", "main_model"
    )


def find_bundle_components(cards: DataFrame) -> DataFrame:
    """Group models that share bundles into connected components, each identified by its minimum bundle ID."""
    parsed_df = cards.select(
        model_code("vendor_code").alias("model_code"),
        parse_id("imt_id").alias("imt_id"),
    )
    members_df = parsed_df.filter(
        (F.col("model_code") != "") & F.col("imt_id").isNotNull()
    ).distinct()
    labelled_df = skew_safe_join(
        members_df,
        group_by_shared_links(members_df, "model_code", "imt_id"),
        ["model_code"],
    ).withColumn("component", F.coalesce("component", "model_code"))
    components_df = labelled_df.groupBy("component").agg(
        F.min("imt_id").alias("component_id"),
        F.count_distinct("model_code").alias("model_count"),
        F.count_distinct("imt_id").alias("bundle_count"),
    )
    models_df = labelled_df.select("model_code", "component").distinct()
    return skew_safe_join(models_df, components_df, ["component"], "inner").drop(
        "component"
    )


def mixed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles in which a merge would put unrelated products on one page."""
    return find_mixed_bundles(read_table(spark, data_dir, "cards"))


def bundle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of models that must be reviewed together before any of them is merged."""
    return find_bundle_components(read_table(spark, data_dir, "cards"))
