"""Find edges between 64-bit fingerprints within a small Hamming distance, using bit-sliced comparison.

Spark buckets together fingerprints that match on whole bit ranges, as any two within the radius must
(Manku et al., "Detecting Near-Duplicates for Web Crawling", WWW 2007). Each task stores them as bit planes:
one machine word holds the same bit of 64 fingerprints, so each bitwise operation updates 64 distances.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.arrays import (
    bounds_of,
    flatten_lists,
    segment_ids,
    chunk_by_size,
    concat_ranges,
)
from hemline.operators.joins import skew_safe_join
from hemline.scratch import materialise_to_parquet

BITS = LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8

# Batch sizes that limit memory use per task.
FINGERPRINTS_PER_BATCH = 1 << 17
BLOCKS_PER_BATCH = 1 << 14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``l`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + l``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected ``lanes`` of its block; return the comparison index and lane of each match.

    Distances accumulate in bit-sliced counters, offset so that they overflow as soon as the distance exceeds
    ``radius``. A carry-save adder processes two planes at a time. A block is pruned once all of
    its lanes have overflowed.
    """
    width = max(1, radius.bit_length())
    offset = 2**width - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES if offset >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    comparisons = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[b][blocks] ^ -(probes >> np.uint64(b) & np.uint64(1))
            for b in (bit, bit + 1)
        )
        parity = low_diff ^ high_diff
        counters[0], carry = counters[0] ^ parity, (low_diff & high_diff) | (
            counters[0] & parity
        )
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            comparisons, probes, blocks, lanes = (
                comparisons[active],
                probes[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    hits, hit_lanes = np.nonzero(_unpack_bits(lanes))
    return comparisons[hits], hit_lanes


def find_close_pairs(
    fingerprints: np.ndarray,
    probes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints within ``radius``, comparing index ``probes[i]`` with ``starts[i]:ends[i]``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for chunk in chunk_by_size(block_counts, BLOCKS_PER_BATCH):
        probe_ids = chunk.start + segment_ids(block_counts[chunk])
        blocks = concat_ranges(starts[chunk] // LANES, block_counts[chunk])
        skip_low = np.maximum(starts[probe_ids] - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - ends[probe_ids], 0).astype(
            np.uint64
        )
        lanes = (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)
        hits, hit_lanes = find_lanes_within_radius(
            planes, fingerprints[probes[probe_ids]], blocks, lanes, radius
        )
        yield probes[probe_ids[hits]], blocks[hits] * LANES + hit_lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every node points to its set's smallest member."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the close pairs in each chunk of tiles, with at most one edge per fingerprint."""
    for batch in batches:
        all_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in chunk_by_size(all_sizes, FINGERPRINTS_PER_BATCH):
            members = flatten_lists(batch["members"][chunk])
            sizes = all_sizes[chunk]
            first_sizes = batch["first_size"][chunk].to_numpy()
            bounds = bounds_of(sizes)
            tile_ids = segment_ids(first_sizes)
            probes = concat_ranges(bounds[:-1], first_sizes)
            starts = np.where(
                (first_sizes == sizes)[tile_ids],
                probes + 1,
                (bounds[:-1] + first_sizes)[tile_ids],
            )
            nodes, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_close_pairs(
                members.view(np.uint64), probes, starts, bounds[1:][tile_ids], radius
            ):
                _union_sets(roots, node_ids[left], node_ids[right])
            has_parent = nodes[roots] != nodes
            yield pa.record_batch(
                {"high": nodes[has_parent], "low": nodes[roots[has_parent]]}
            )


def bucket_masks(band_count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    The bits are split into ``band_count`` bands and each mask excludes ``radius`` of them.
    """
    bands = [
        2 ** (BITS * (i + 1) // band_count) - 2 ** (BITS * i // band_count)
        for i in range(band_count)
    ]
    masks = [sum(selected) for selected in combinations(bands, band_count - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def choose_bucketing(
    fingerprints: DataFrame, radius: int, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's ``bucket`` under every ``mask``, and the number of ``slices`` per oversized bucket.

    More bands give more masks but wider ones, which shrink the buckets of a large or skewed corpus. This picks
    the band count that shuffles the fewest rows into tiles; the choice does not affect connectivity.
    """
    count, min_rows = fingerprints.count(), math.inf
    for band_count in range(radius + 1, BITS + 1):
        if count * math.comb(band_count, radius) >= min_rows:
            break
        masked = [
            F.col("fingerprint").bitwiseAND(mask)
            for mask in bucket_masks(band_count, radius)
        ]
        bucketed_df = fingerprints.select(
            "fingerprint", F.posexplode(F.array(*masked)).alias("mask", "bucket")
        )
        sizes_df = (
            bucketed_df.groupBy("mask", "bucket")
            .count()
            .filter(F.col("count") > slice_size)
        )
        oversized_df = materialise_to_parquet(
            sizes_df.withColumn("slices", F.ceil(F.col("count") / slice_size))
        )
        rows = count * len(masked) + (
            oversized_df.agg(F.sum(F.col("count") * (F.col("slices") - 1.0))).first()[0]
            or 0
        )
        if rows < min_rows:
            min_rows = rows
            best_bucketing = (bucketed_df, oversized_df)
    return best_bucketing


def _build_tiles(fingerprints: DataFrame, radius: int, slice_size: int) -> DataFrame:
    """Build comparison tiles, each holding one or two slices of a bucket; the first has ``first_size`` members."""
    bucketed_df, oversized_df = choose_bucketing(fingerprints, radius, slice_size)
    slice_count = F.coalesce("slices", F.lit(1))
    salted_df = skew_safe_join(bucketed_df, oversized_df, ["mask", "bucket"]).select(
        *bucketed_df.columns,
        F.pmod(F.xxhash64("fingerprint"), slice_count).alias("own"),
        F.explode(F.sequence(F.lit(0), slice_count - 1)).alias("other"),
    )
    in_first_slice = F.col("own") <= F.col("other")
    tiles_df = salted_df.groupBy(
        "mask", "bucket", F.least("own", "other"), F.greatest("own", "other")
    ).agg(
        F.collect_list(F.when(in_first_slice, F.col("fingerprint"))).alias("first"),
        F.collect_list(F.when(~in_first_slice, F.col("fingerprint"))).alias("second"),
    )
    tiles_df = tiles_df.select(
        F.concat("first", "second").alias("members"),
        F.size("first").alias("first_size"),
    )
    return tiles_df.filter(F.size("members") > 1)


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, slice_size: int = 2048
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must have distinct longs in ``fingerprint``. A bucket larger than ``slice_size`` is split
    into slices and each pair of slices gets its own tile, so an oversized bucket is spread over many tasks
    without missing any pair.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS - 1}")
    return _build_tiles(fingerprints, radius, slice_size).mapInArrow(
        partial(_find_spanning_edges, radius), "high long, low long"
    )
