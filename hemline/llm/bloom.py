"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", EMNLP 2007).

A count ``c`` is quantised to the level ``1 + floor(log2(c))``, and its key is inserted once for each level up
to that one. A lookup probes successive levels until the first miss. The level is never underestimated, and
is overestimated in about 2% of lookups.

The filter is sharded by key range and each shard is sized by its number of entries, so the false positive rate
is independent of corpus size. All bits of an entry are in one 64-bit cell, so a probe takes one memory read.
"""

import math

import numpy as np

from hemline.llm.arrays import combine_hashes

BITS_PER_ENTRY = 10
HASHES_PER_ENTRY = 5
MAX_LEVEL = 63

# Extra cells per shard: the cost is negligible, and they nearly eliminate false positives on a tiny corpus.
SPARE_CELLS = 1 << 12

# Estimated count for each level: the geometric mean of the level's minimum and maximum counts.
LEVEL_COUNTS = np.array(
    [0.0]
    + [
        math.sqrt(2 ** (level - 1) * (2**level - 1))
        for level in range(1, MAX_LEVEL + 1)
    ]
)


def assign_buckets(keys: np.ndarray, bucket_count) -> np.ndarray:
    """Range-partition unsigned keys into ``bucket_count`` equal-width buckets, preserving key order."""
    return (
        (keys >> np.uint64(32)) * np.asarray(bucket_count, np.uint64) >> np.uint64(32)
    ).view(np.int64)


def truncate_keys(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Reduce keys to their shard and low 32 bits by giving all keys in a shard the same high 32 bits."""
    shard_prefixes = (
        (assign_buckets(keys, shard_count) << 32) + shard_count - 1
    ) // shard_count
    return shard_prefixes.view(np.uint64) << np.uint64(32) | keys & np.uint64(2**32 - 1)


def _cells_and_masks(
    keys: np.ndarray, level: int, cell_count
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask of each key's entry at ``level``."""
    hashes = combine_hashes(keys, level)
    masks = np.zeros_like(hashes)
    for hash_index in range(HASHES_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * hash_index) & np.uint64(63))
    return assign_buckets(hashes, cell_count), masks


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the cells of one shard from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(
        SPARE_CELLS + int(levels.sum(dtype=np.int64)) * BITS_PER_ENTRY // 64, np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_cells_and_masks(keys, level, len(cells)))
    return cells


def probe_levels(
    cells: np.ndarray, shard_bounds: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if it is absent. Shard ``s`` is ``cells[shard_bounds[s]:shard_bounds[s + 1]]``."""
    shards = assign_buckets(keys, len(shard_bounds) - 1)
    starts = shard_bounds[shards]
    sizes = np.diff(shard_bounds)[shards]
    levels = np.zeros(len(keys), np.int8)
    active = np.flatnonzero(sizes)
    for level in range(1, MAX_LEVEL + 1):
        cell_indices, masks = _cells_and_masks(keys[active], level, sizes[active])
        active = active[cells[starts[active] + cell_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels
