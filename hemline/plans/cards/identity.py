"""Entity resolution for SKU codes that differ but refer to the same product, which silently breaks joins."""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.codes import normalise_code, plain_code
from hemline.operators.components import group_by_shared_links
from hemline.operators.joins import skew_safe_join
from hemline.operators.near_match import find_single_edit_pairs
from hemline.sources.tables import read_table, read_tables

# Maps each table with manually entered SKU codes to its code column.
CODE_COLUMNS = {
    "cards": "vendor_code",
    "cost_files": "mdk",
    "price_list": "mdk",
    "store_balances": "mdk",
    "warehouse_remaining": "mdk",
}

# 2 ** 15 retained hashes give a standard error of about 0.6%. Per-partition sketches are first merged
# into SKETCH_MERGE_GROUPS groups, which bounds the final task's input regardless of the scan size.
OVERLAP_SKETCH_BITS = 15
SKETCH_MERGE_GROUPS = 256


def _union_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the non-null SKU codes of all tables as ``code``, with the source table name as ``origin``."""
    code_dfs = [
        df.select(F.lit(name).alias("origin"), F.col(CODE_COLUMNS[name]).alias("code"))
        for name, df in tables.items()
    ]
    return reduce(lambda left, right: left.union(right), code_dfs).filter(
        F.col("code").isNotNull()
    )


def find_spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find codes with multiple spellings, and count those still distinct after the price load's normalisation."""
    spellings_df = _union_codes(tables).groupBy("origin", "code").count()
    codes_df = spellings_df.groupBy(plain_code("code").alias("plain_code")).agg(
        F.sort_array(F.collect_set("code")).alias("spellings"),
        F.size(F.collect_set(normalise_code("code")))
        .cast("long")
        .alias("folded_count"),
        F.size(F.collect_set("origin")).cast("long").alias("table_count"),
        F.sum("count").alias("row_count"),
    )
    return codes_df.filter(F.size("spellings") > 1)


def estimate_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct and shared code counts for each pair of tables, using one theta sketch per table."""
    sketch = F.theta_sketch_agg(F.xxhash64(normalise_code("code")), OVERLAP_SKETCH_BITS)
    codes_df = _union_codes(tables).withColumn(
        "group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
    )
    partial_sketches_df = codes_df.groupBy("origin", "group").agg(
        sketch.alias("sketch")
    )
    sketch_by_table = {
        name: F.when(F.col("origin") == name, F.col("sketch")) for name in tables
    }
    sketches_df = partial_sketches_df.agg(
        *(
            F.theta_union_agg(sketch_by_table[name], OVERLAP_SKETCH_BITS).alias(name)
            for name in tables
        )
    )

    def build_overlap_struct(left: str, right: str) -> Column:
        cardinalities = F.theta_sketch_estimate(left), F.theta_sketch_estimate(right)
        return F.struct(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            cardinalities[0].alias("left_codes"),
            cardinalities[1].alias("right_codes"),
            F.least(
                F.theta_sketch_estimate(F.theta_intersection(left, right)),
                *cardinalities,
            ).alias("shared_codes"),
        )

    return sketches_df.select(
        F.inline(
            F.array(
                *(
                    build_overlap_struct(*pair)
                    for pair in combinations(sorted(tables), 2)
                )
            )
        )
    )


def suggest_skus(cards: DataFrame, price_base: DataFrame) -> DataFrame:
    """For each card code missing from the price base, suggest the closest SKUs within one edit of its ``plain_code``.

    Uses sort-merge joins because both sides of every join grow with the catalogue, and codes compress
    so well that millions of them look small enough to broadcast.
    """
    skus_df = price_base.select("mdc", plain_code("mdc").alias("known"))
    codes_df = cards.select("vendor_code").dropna().distinct()
    unmatched_df = codes_df.join(
        skus_df.hint("merge"), F.col("vendor_code") == F.col("mdc"), "left_anti"
    )
    unmatched_df = unmatched_df.withColumn("typed", plain_code("vendor_code"))

    known_df = skus_df.select("known").distinct()
    plain_codes_df = (
        unmatched_df.select("typed")
        .distinct()
        .join(known_df.hint("merge"), F.col("typed") == F.col("known"), "left")
    )
    exact_matches_df = plain_codes_df.filter(F.col("known").isNotNull())
    fuzzy_matches_df = find_single_edit_pairs(
        plain_codes_df.filter(F.col("known").isNull()), known_df, "typed", "known"
    )
    candidates_df = skew_safe_join(
        skus_df,
        exact_matches_df.unionByName(fuzzy_matches_df).hint("merge"),
        ["known"],
        "inner",
    )
    return skew_safe_join(
        unmatched_df, candidates_df.hint("merge"), ["typed"], "inner"
    ).select(
        "vendor_code",
        "mdc",
        (F.col("typed") != F.col("known")).cast("int").alias("edit_distance"),
    )


def _build_identifier_links(df: DataFrame, code_col: str, id_col: str) -> DataFrame:
    valid_df = df.filter((F.col(code_col) != "") & F.col(id_col).rlike(r"^[0-9]+\z"))
    return valid_df.select(
        normalise_code(code_col).alias("mdc"),
        F.concat(F.lit(f"{id_col}:"), id_col).alias("link"),
    )


def group_identities(warehouse_stock: DataFrame, cards: DataFrame) -> DataFrame:
    """Group codes transitively linked by barcode or card ID, labelling each with its group's minimum code."""
    links_df = _build_identifier_links(warehouse_stock, "mdk", "barcode").union(
        _build_identifier_links(cards, "vendor_code", "nm_id")
    )
    members_df = group_by_shared_links(links_df, "mdc", "link").withColumnRenamed(
        "component", "group_code"
    )
    group_sizes_df = members_df.groupBy("group_code").agg(
        F.count("*").alias("group_size")
    )
    return skew_safe_join(members_df, group_sizes_df, ["group_code"], "inner")


def _read_code_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in CODE_COLUMNS}


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU codes that have more than one spelling in the source tables."""
    return find_spelling_variants(_read_code_tables(spark, data_dir))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SKU overlap between sources as a consistency check, without shuffling any codes."""
    return estimate_overlap(_read_code_tables(spark, data_dir))


def card_sku_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely SKUs for mistyped card codes."""
    return suggest_skus(*read_tables(spark, data_dir, "cards", "price_base"))


def sku_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the old and new codes of products whose SKU code changed."""
    return group_identities(
        *read_tables(spark, data_dir, "warehouse_remaining", "cards")
    )
