"""Tests that bit-sliced Hamming search and near-duplicate grouping match brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemline.llm.hamming import (
    bucket_masks,
    choose_bucketing,
    find_close_pairs,
    build_hamming_edges,
)
from hemline.llm.simhash import drop_near_duplicates
from hemline.operators.components import connected_components
from tests.llm import plain
from tests.llm.corpus import prose


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def generate_nearby_fingerprints(count, rng):
    """Generate distinct fingerprints by flipping a few bits of earlier ones, producing many chains and near misses."""
    fingerprints = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(1, 5), rng)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_close_pairs_match_brute_force_hamming_search(radius):
    rng = random.Random(radius)
    fingerprints = generate_nearby_fingerprints(300, rng)
    starts, ends = np.sort(
        [[rng.randint(0, len(fingerprints)) for _ in fingerprints] for _ in range(2)],
        axis=0,
    )
    pairs = find_close_pairs(
        fingerprints, np.arange(len(fingerprints)), starts, ends, radius
    )
    expected = [
        (probe, candidate)
        for probe in range(len(fingerprints))
        for candidate in range(starts[probe], ends[probe])
        if int(fingerprints[probe] ^ fingerprints[candidate]).bit_count() <= radius
    ]
    assert (
        sorted(pair for left, right in pairs for pair in zip(left, right)) == expected
    )


@pytest.mark.parametrize(("parts", "masks"), [(4, 4), (5, 10), (6, 20)])
def test_wider_masks_have_no_false_negatives(parts, masks):
    rng = random.Random(1)
    bitmasks = bucket_masks(parts, 3)
    assert len(bitmasks) == masks
    differences = [flip_random_bits(0, 3, rng) for _ in range(3000)]
    assert all(
        any(not difference & mask for mask in bitmasks) for difference in differences
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("slice_size", [16, 2048])
def test_splitting_oversized_buckets_preserves_connected_components(spark, slice_size):
    fingerprints = generate_nearby_fingerprints(600, random.Random(2))
    edges_df = build_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)})),
        3,
        slice_size,
    )
    actual = dict(connected_components(edges_df, "fingerprint").collect())
    expected = plain.find_connected_components(
        dict(zip(fingerprints.view(np.int64).tolist(), fingerprints.tolist()))
    )
    assert {
        fingerprint: actual.get(fingerprint, fingerprint) for fingerprint in expected
    } == expected
    assert 1 < len(set(expected.values())) < len(expected) / 2


def test_wider_masks_split_skewed_bucket(spark):
    uniform_hash = F.xxhash64("id")
    skewed_hash = F.when(F.col("id") % 3 == 0, F.shiftleft(uniform_hash, 16)).otherwise(
        uniform_hash
    )
    entries_df, oversized_buckets_df = choose_bucketing(
        spark.range(30_000).select(skewed_hash.alias("fingerprint")), 3, 64
    )
    assert entries_df.count() == 10 * 30_000 and oversized_buckets_df.isEmpty()


def test_deduplication_keeps_first_of_exact_and_near_duplicates(docs):
    text = prose(1, 5000)
    texts = [
        prose(2),
        text + " appended",
        *[text] * 40,
        text.upper().replace(" ", "\t "),
        None,
        " ",
        prose(3),
    ]
    deduplicated_rows = drop_near_duplicates(docs(texts)).select("doc_id").collect()
    assert sorted(doc_id for (doc_id,) in deduplicated_rows) == [0, 1, 43, 45]
