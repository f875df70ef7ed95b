"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. Every n-gram
of every training text is hashed and counted, without pruning. Tasks pre-aggregate their n-gram counts and
shuffle them as packed arrays to the owning shard, so a frequent word is shuffled only once per chunk
of text.

Unigrams need exact counts and have 63-bit keys. A longer n-gram is identified by its shard plus 31 bits.
The shard count grows with the corpus, so about 1 in 2,000 n-grams has a key collision at any scale. Collisions
can only inflate a count, as the filter's own false positives do forty times as often.

The filter is broadcast if its measured size is within the threshold. A larger filter stays sharded and the
lookups are shuffled to it instead. Both strategies produce the same scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.arrays import (
    as_lists,
    bounds_of,
    combine_hashes,
    find,
    flatten_lists,
    hash_strings,
)
from hemline.llm.bloom import (
    LEVEL_COUNTS,
    build_shard,
    assign_buckets,
    probe_levels,
    truncate_keys,
)
from hemline.llm.texts import (
    Texts,
    annotate,
    clean_text,
    limit_arrow_batch_size,
    iter_text_chunks,
)
from hemline.scratch import materialise_to_parquet

SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
KEY_SCHEMA = "shard long, highs array<int>, lows array<int>"

# The lowest bit of a key is set only for unigrams. Words never contain a newline, so none equals the end token.
UNIGRAM_FLAG = np.uint64(1)
END_KEY = hash_strings(pa.array(["\n"]))[0] | UNIGRAM_FLAG

# Witten-Bell smoothing reserves probability for unseen tokens in proportion to a context's distinct successors.
# By Heaps' law their number grows as a power of the context's count, so the filter does not need to store it.
NOVELTY_WEIGHT = 8.0
NOVELTY_POWER = 0.75

# Performance settings; these do not affect results.
PACKED_CHUNK_BYTES = 1 << 22
PACKED_CHUNK_CODEC = "zstd"
BATCHES_PER_MERGE = 8
MAX_BROADCAST_BYTES = 1 << 28

# Each n-gram order gets one shard per this many bytes of training text (about a million n-grams).
SHARD_TEXT_BYTES = 1 << 23


class ModelStats(NamedTuple):
    """A model's n-gram order, shard count, and total and distinct training token counts."""

    order: int
    shards: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A table with each ``shard``'s filter ``cells`` and exact ``token_keys`` and ``token_counts``."""

    table: DataFrame
    totals: ModelStats
    size_bytes: int


def _hash_ngrams(
    texts: Texts, order: int, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the 1- to ``order``-grams ending at each token, and the token offsets of the texts.

    The end token also serves as the context of a text's first token, since both occur once per text.
    """
    words = texts.lower_ascii().split()
    bounds = words.bounds + np.arange(len(texts) + 1)
    keys = np.full((order, bounds[-1]), END_KEY)
    keys[0, np.arange(len(words.ids)) + words.owners] = (
        hash_strings(words.vocabulary) | UNIGRAM_FLAG
    )[words.ids]
    for length in range(1, order):
        contexts = np.roll(keys[length - 1], 1)
        contexts[bounds[:-1]] = END_KEY
        keys[length] = (
            combine_hashes(contexts, keys[0] + np.uint64(length)) & ~UNIGRAM_FLAG
        )
    keys[1:] = truncate_keys(keys[1:], shard_count)
    return keys, bounds


def _group_by_shard(
    keys: np.ndarray, shard_count: int, **extra_columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack sorted ``keys`` and their associated values into one row of lists per shard.

    The high and low 32 bits are stored separately, so runs of equal high bits compress to almost nothing.
    """
    shards, sizes = np.unique(assign_buckets(keys, shard_count), return_counts=True)
    columns = {
        "highs": (keys >> np.uint64(32)).astype(np.int32),
        "lows": keys.astype(np.int32),
        **extra_columns,
    }
    return {
        "shard": pa.array(shards),
        **{
            name: as_lists(values, bounds_of(sizes)) for name, values in columns.items()
        },
    }


def _unpack_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Rebuild the keys packed by ``_group_by_shard`` as a flat array in row order."""
    highs, lows = (
        flatten_lists(rows[name]).view(np.uint32) for name in ("highs", "lows")
    )
    return highs.astype(np.uint64) << np.uint64(32) | lows


def _count_ngrams(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], PACKED_CHUNK_BYTES):
            keys, counts = np.unique(
                _hash_ngrams(texts, order, shard_count)[0], return_counts=True
            )
            yield pa.record_batch(
                _group_by_shard(keys, shard_count, counts=counts.astype(np.int32))
            )


def _build_shard_row(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    while batch_group := list(islice(batches, BATCHES_PER_MERGE)):
        keys = np.concatenate([keys, *map(_unpack_keys, batch_group)])
        counts = np.concatenate(
            [counts, *(flatten_lists(batch["counts"]) for batch in batch_group)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    is_unigram = keys & UNIGRAM_FLAG == UNIGRAM_FLAG
    arrays = {
        "cells": build_shard(keys, counts),
        "token_keys": keys[is_unigram],
        "token_counts": counts[is_unigram],
    }
    sizes = {
        "cell_count": len(arrays["cells"]),
        "distinct_tokens": is_unigram.sum(),
        "tokens": counts[is_unigram].sum(),
    }
    row = {
        "shard": key[0].as_py(),
        **{name: values.tobytes() for name, values in arrays.items()},
        **sizes,
    }
    yield pa.RecordBatch.from_pylist([row])


def fit_language_model(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens in all of ``docs``.

    A null or empty text counts as one end token, and duplicate rows are counted each time they occur. An empty
    DataFrame produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    texts = limit_arrow_batch_size(docs).select(clean_text().alias("text"))
    text_bytes = (
        texts.agg(F.sum(F.octet_length("text") + F.lit(1).cast("long"))).first()[0] or 1
    )
    shard_count = math.ceil(order * text_bytes / shard_text_bytes)
    count_ngrams = partial(_count_ngrams, order, shard_count)
    partial_counts = texts.mapInArrow(count_ngrams, f"{KEY_SCHEMA}, counts array<int>")
    columns = "cells binary, token_keys binary, token_counts binary, cell_count long, distinct_tokens long, tokens long"
    table = materialise_to_parquet(
        partial_counts.groupBy("shard").applyInArrow(
            _build_shard_row, f"shard long, {columns}"
        )
    )
    sums = table.agg(
        F.sum("tokens"), F.sum("distinct_tokens"), F.sum("cell_count")
    ).first()
    tokens, distinct_tokens, cells = (total or 0 for total in sums)
    return LanguageModel(
        table,
        ModelStats(order, shard_count, tokens, distinct_tokens),
        8 * cells + 16 * distinct_tokens,
    )


def _look_up_keys(
    store: dict[str, np.ndarray], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter level of every key and the exact counts of the unigram keys."""
    indices = find(store["token_keys"], keys[np.flatnonzero(keys & UNIGRAM_FLAG)])
    exact_counts = np.zeros(len(indices), np.int64)
    exact_counts[indices >= 0] = store["token_counts"][indices[indices >= 0]]
    return probe_levels(store["cells"], store["shard_bounds"], keys), exact_counts


def _score_chunk(totals: ModelStats, look_up, texts: Texts) -> dict[str, np.ndarray]:
    """Score a chunk of texts, calling ``look_up`` with their sorted, distinct n-gram keys."""
    keys, bounds = _hash_ngrams(texts, totals.order, totals.shards)
    distinct_keys, inverse = np.unique(keys.ravel(), return_inverse=True)
    levels, token_counts = look_up(distinct_keys)
    exact_counts = np.zeros(len(distinct_keys), np.int64)
    exact_counts[np.flatnonzero(distinct_keys & UNIGRAM_FLAG)] = token_counts
    inverse = inverse.reshape(keys.shape)
    text_starts = bounds[:-1]
    counts = np.minimum(LEVEL_COUNTS, totals.tokens)[levels[inverse]]
    exact_counts = exact_counts[inverse[0]]
    smoothed_total = totals.tokens + totals.distinct_tokens + 1
    probabilities = (counts[0] + 1) / smoothed_total
    for length in range(1, totals.order):
        context_counts = np.roll(counts[length - 1], 1)
        context_counts[text_starts] = counts[0, -1]
        # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects many filter overestimates.
        counts[length] = np.minimum(
            counts[length], np.minimum(context_counts, counts[length - 1])
        )
        distinct_successors = (
            NOVELTY_WEIGHT * np.maximum(context_counts, 1) ** NOVELTY_POWER
        )
        probabilities = (counts[length] + distinct_successors * probabilities) / (
            context_counts + distinct_successors
        )
    return {
        "n_tokens": np.diff(bounds),
        "n_known": np.add.reduceat(exact_counts > 0, text_starts, dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((exact_counts + 1) / smoothed_total), text_starts
        ),
        "score": np.add.reduceat(np.log10(probabilities), text_starts),
    }


def _collect_shards(model: LanguageModel) -> dict[str, np.ndarray]:
    """Stream all shards to the driver and copy them into preallocated arrays, laid out in shard order."""
    sizes = np.zeros((model.totals.shards, 2), np.int64)
    for shard, *shard_sizes in model.table.select(
        "shard", "cell_count", "distinct_tokens"
    ).collect():
        sizes[shard] = shard_sizes
    cell_bounds, token_bounds = map(bounds_of, sizes.T)
    layout = {
        "cells": cell_bounds,
        "token_keys": token_bounds,
        "token_counts": token_bounds,
    }
    store = {name: np.empty(bounds[-1], np.uint64) for name, bounds in layout.items()}
    for row in model.table.toLocalIterator():
        for name, bounds in layout.items():
            store[name][bounds[row.shard] : bounds[row.shard + 1]] = np.frombuffer(
                row[name], np.uint64
            )
    return store | {"shard_bounds": cell_bounds}


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    totals = model.totals
    store = docs.sparkSession.sparkContext.broadcast(_collect_shards(model))
    scored = annotate(
        docs,
        lambda texts: _score_chunk(totals, partial(_look_up_keys, store.value), texts),
        SCORE_SCHEMA,
    )
    return scored.drop("text")


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each text chunk into one row, compressing it once up front because it is both written and shuffled."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], PACKED_CHUNK_BYTES):
            doc_ids = as_lists(batch["doc_id"][rows], [0, len(texts)])
            data = pa.compress(texts.data, PACKED_CHUNK_CODEC, asbytes=True)
            yield pa.record_batch(
                {"doc_id": doc_ids, "data": [data], "bounds": [texts.bounds]}
            )


def _unpack_chunk(chunk: pa.StructScalar) -> Texts:
    bounds = chunk["bounds"].values.to_numpy()
    return Texts(
        pa.decompress(
            chunk["data"].as_buffer(), bounds[-1], PACKED_CHUNK_CODEC, asbytes=True
        ),
        bounds,
    )


def _build_lookup_requests(
    totals: ModelStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_struct_array()):
        keys = np.sort(
            _hash_ngrams(_unpack_chunk(chunk), totals.order, totals.shards)[0],
            axis=None,
        )
        requests = _group_by_shard(
            keys[np.append(True, keys[1:] != keys[:-1])], totals.shards
        )
        yield pa.record_batch(
            {**requests, "parcel": pa.repeat(chunk["parcel"], len(requests["shard"]))}
        )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serve a stream of lookup requests. Each shard's model row, if any, must precede the requests for that shard."""
    current_shard, store = None, {}
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.unique(shards, return_index=True)[1], len(shards)]
        ):
            rows = batch[start:stop]
            if shards[start] != current_shard:
                names = ("cells", "token_keys", "token_counts")
                store = {
                    name: np.frombuffer(rows[name][0].as_py() or b"", np.uint64)
                    for name in names
                }
                current_shard, store["shard_bounds"] = shards[start], bounds_of(
                    [len(store["cells"])]
                )
            rows = rows.filter(rows["parcel"].is_valid())
            keys = _unpack_keys(rows)
            bounds = bounds_of(rows["lows"].value_lengths().to_numpy())
            token_bounds = np.searchsorted(np.flatnonzero(keys & UNIGRAM_FLAG), bounds)
            responses = map(
                as_lists, _look_up_keys(store, keys), (bounds, token_bounds)
            )
            yield pa.record_batch(
                [rows["parcel"], rows["shard"], *responses],
                ["parcel", "shard", "levels", "exact"],
            )


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each chunk's distinct keys to their shards and cogrouping the results by chunk."""
    totals = model.totals
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score_packed_chunk(chunk_table: pa.Table, response_table: pa.Table) -> pa.Table:
        chunk, response_table = chunk_table.to_struct_array()[
            0
        ], response_table.sort_by("shard")
        results = [
            flatten_lists(response_table[name].combine_chunks())
            for name in ("levels", "exact")
        ]
        return pa.table(
            {
                "doc_id": chunk["doc_id"].values,
                **_score_chunk(totals, lambda _: results, _unpack_chunk(chunk)),
            }
        )

    texts = limit_arrow_batch_size(docs).withColumn("text", clean_text())
    packed = texts.mapInArrow(
        _pack_chunks, f"doc_id array<{id_type}>, data binary, bounds array<long>"
    )
    chunks = materialise_to_parquet(
        packed.withColumn("parcel", F.monotonically_increasing_id())
    )
    requests = chunks.mapInArrow(
        partial(_build_lookup_requests, totals), f"{KEY_SCHEMA}, parcel long"
    )
    responses = (
        requests.unionByName(model.table, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("parcel").isNotNull())
        .mapInArrow(
            _serve_lookup_requests,
            "parcel long, shard long, levels array<tinyint>, exact array<long>",
        )
    )
    cogrouped = chunks.groupBy("parcel").cogroup(responses.groupBy("parcel"))
    return cogrouped.applyInArrow(
        score_packed_chunk, f"doc_id {id_type}, {SCORE_SCHEMA}"
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    ``score`` is the text's log10 probability under the smoothed n-gram model, using only the filter's counts.
    ``base_score`` is the same measure under a baseline add-one unigram model with exact counts. A null or empty
    text is scored as a single end token, and a model with no training text scores everything 0. Duplicate rows
    and null ids are scored normally, other columns are dropped, and an empty DataFrame produces no rows.
    """
    score_fn = (
        _score_by_broadcast
        if model.size_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(docs.select("doc_id", "text"), model)
