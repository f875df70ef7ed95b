"""Ragged arrays and 64-bit keys inside a task.

A ragged array is a flat array of values with ``bounds``: run ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def bounds_of(lengths) -> np.ndarray:
    """The bounds of runs with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every value of a ragged array, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    bounds = bounds_of(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to ``limit`` at most; a larger item stands alone."""
    bounds, start = bounds_of(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def as_lists(values, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """The values of a column of lists, one list after another."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def mix64(keys: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit keys in which every bit affects every other."""
    keys = (keys ^ (keys >> np.uint64(30))) * MIX_FACTORS[0]
    keys = (keys ^ (keys >> np.uint64(27))) * MIX_FACTORS[1]
    return keys ^ (keys >> np.uint64(31))


def combine_hashes(keys: np.ndarray, more) -> np.ndarray:
    """The keys of sequences after one more element each."""
    return mix64(keys * GOLDEN_GAMMA + np.asarray(more, np.uint64))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """The XXH64 of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(strings)
    )


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's place in a sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[places] == keys, places, -1)
