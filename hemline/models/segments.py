"""Segment stores by department mix using k-means.

MLlib's k-means initialises from a random sample that depends on the partitioning. This implementation uses
farthest-first initialisation, so the same stock always gives the same segments. Only the centroids (one
share per segment and department) are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.columns import zero_if_null, deterministic_sum
from hemline.operators.joins import skew_safe_join
from hemline.plans.stock.snapshots import (
    SKU_STORE_KEYS,
    get_complete_balances,
    normalise_sku_codes,
)
from hemline.scratch import truncate_lineage
from hemline.sources.tables import read_tables

Centroid = dict[str, float]


def build_store_profiles(
    balances: DataFrame, price_base: DataFrame, min_rows: int = 50
) -> DataFrame:
    """Return ``units`` and a ``profile`` of department shares for each store with at least ``min_rows`` in-stock rows."""
    in_stock = get_complete_balances(normalise_sku_codes(balances)).filter(
        F.col("units") > 0
    )
    sku_store_totals = in_stock.groupBy(*SKU_STORE_KEYS).agg(
        F.sum("units").alias("units"), F.count("*").alias("rows")
    )
    sum_exprs = F.sum("units").alias("units"), F.sum("rows").alias("rows")
    with_department = skew_safe_join(
        sku_store_totals,
        price_base.select("mdc", "department_name").dropna(),
        ["mdc"],
        "inner",
    )
    department_totals = with_department.groupBy("store_number", "department_name").agg(
        *sum_exprs
    )
    mix = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("department_name", "units")))
    )
    stores = (
        department_totals.groupBy("store_number")
        .agg(mix.alias("mix"), *sum_exprs)
        .filter(F.col("rows") >= min_rows)
    )
    profile = F.transform_values(
        "mix", lambda _, department_units: department_units / F.col("units")
    )
    return stores.select("store_number", "units", profile.alias("profile"))


def _squared_distances(centroids: list[Centroid]) -> Column:
    """Return the squared Euclidean distances from a store's profile to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.map_zip_with(
            "profile",
            centroid,
            lambda _, share, mean: F.pow(zero_if_null(share) - zero_if_null(mean), 2),
        )
        return F.aggregate(
            F.map_values(squared_diffs), F.lit(0.0), lambda acc, x: acc + x
        )

    return F.transform(
        F.from_json(
            F.lit(json.dumps(centroids, sort_keys=True)), "array<map<string, double>>"
        ),
        squared_distance,
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _init_centroids(profiles: DataFrame, num_segments: int) -> list[Centroid]:
    """Start from the first store's profile, then repeatedly add the profile farthest from its nearest centroid."""
    centroids: list[Centroid] = []
    for _ in range(num_segments):
        min_distance = F.round(F.array_min(_squared_distances(centroids)), 12)
        farthest = profiles.orderBy(F.desc(min_distance), "store_number").first()
        if farthest is None or farthest.profile in centroids:
            break
        centroids.append(farthest.profile)
    return centroids


def _update_centroids(profiles: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Recompute each centroid as the mean profile of its assigned stores. Empty clusters keep their centroid."""
    shares = profiles.select(
        _nearest_centroid(centroids).alias("segment_no"),
        F.explode("profile").alias("department", "share"),
    )
    share_totals = shares.groupBy("segment_no", "department").agg(
        deterministic_sum("share", places=24)
    )
    totals_by_segment = defaultdict(dict)
    for segment_no, department, total in share_totals.collect():
        totals_by_segment[segment_no][department] = total
    new_centroids = list(centroids)
    for segment_no, totals in totals_by_segment.items():
        # Each store's shares sum to 1, so a segment's shares sum to its store count.
        store_count = round(sum(totals.values()))
        new_centroids[segment_no - 1] = {
            department: float(total / store_count)
            for department, total in totals.items()
        }
    return new_centroids


def segment_stores(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each store a ``segment_no`` and its ``squared_distance`` from that segment's centroid."""
    profiles = truncate_lineage(profiles)
    centroids = _init_centroids(profiles, num_segments)
    centroid_history = []
    # Every iteration reduces the within-cluster variance, so the centroids repeat only at convergence.
    while centroids not in centroid_history:
        centroid_history.append(centroids)
        centroids = _update_centroids(profiles, centroids)
    segmented = profiles.withColumn(
        "segment_no", _nearest_centroid(centroid_history[-1])
    )
    distance = F.element_at(_squared_distances(centroids), F.col("segment_no"))
    return segmented.select(
        "store_number", "units", "segment_no", distance.alias("squared_distance")
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments that can share assortment and replenishment plans."""
    return segment_stores(
        build_store_profiles(
            *read_tables(spark, data_dir, "store_balances", "price_base")
        )
    )
