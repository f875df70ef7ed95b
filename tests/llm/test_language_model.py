"""Tests for Bloom filter error rates, and for language model scores against a reference using exact counts."""

import math
from collections import Counter

import numpy as np
import pytest

from hemline.llm.bloom import (
    LEVEL_COUNTS,
    build_shard,
    assign_buckets,
    probe_levels,
    truncate_keys,
)
from hemline.llm.language_model import (
    NOVELTY_POWER,
    NOVELTY_WEIGHT,
    fit_language_model,
    score_texts,
)
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TRAINING_TEXTS = [prose(seed) for seed in range(6)] + [prose(1)] * 4 + [None]
SCORING_TEXTS = [
    prose(1),
    " ".join(reversed(prose(1).split())),
    prose(50),
    prose(1, lang="cc"),
    *EDGE_CASE_TEXTS,
]


def get_token_prefixes(text):
    """Return the prefix ending at each token, including a leading start marker."""
    tokens = ["<start> ", *plain.tokens(text)]
    return [tuple(tokens[: end + 1]) for end in range(1, len(tokens))]


def compute_reference_score(text, order):
    ngram_counts = Counter(
        (n, prefix[-n:])
        for doc in TRAINING_TEXTS
        for prefix in get_token_prefixes(doc)
        for n in range(1, order + 1)
    )
    unigram_counts = [count for (n, _), count in ngram_counts.items() if n == 1]

    def get_quantised_count(n, prefix):
        return LEVEL_COUNTS[
            (
                ngram_counts[n, prefix[-n:]] if len(prefix) > 1 else len(TRAINING_TEXTS)
            ).bit_length()
        ]

    log_prob = 0
    for prefix in get_token_prefixes(text):
        prob = (get_quantised_count(1, prefix) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for n in range(2, order + 1):
            context_count = get_quantised_count(n - 1, prefix[:-1])
            backoff_weight = NOVELTY_WEIGHT * max(context_count, 1) ** NOVELTY_POWER
            prob = (get_quantised_count(n, prefix) + backoff_weight * prob) / (
                context_count + backoff_weight
            )
        log_prob += math.log10(prob)
    return log_prob


def test_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 600_000, np.uint64)
    counts = np.append(rng.zipf(2, 300_000), [0] * 300_000)
    shard = build_shard(keys[counts > 0], counts[counts > 0])
    errors = probe_levels(shard, np.array([0, len(shard)]), keys) - [
        int(count).bit_length() for count in counts
    ]
    assert errors.min() == 0 and (errors > 0).mean() < 0.025


@pytest.mark.parametrize("shard_count", [1, 177, 50_000_001])
def test_truncated_keys_keep_their_shard_and_rarely_collide(shard_count):
    keys = np.random.default_rng(2).integers(0, 2**63, 10**6, np.uint64) * np.uint64(2)
    truncated_keys = truncate_keys(keys, shard_count)
    assert np.array_equal(
        assign_buckets(truncated_keys, shard_count), assign_buckets(keys, shard_count)
    )
    assert len(np.unique(truncated_keys >> np.uint64(32))) <= shard_count
    assert len(np.unique(truncated_keys)) > 0.9995 * len(keys)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("order", "shard_text_bytes"), [(1, 4000), (2, 10**6), (3, 4000)]
)
def test_scores_match_quantised_reference_with_and_without_broadcast(
    docs, order, shard_text_bytes
):
    model = fit_language_model(docs(TRAINING_TEXTS), order, shard_text_bytes)
    broadcast_rows = score_texts(docs(SCORING_TEXTS), model).orderBy("doc_id").collect()
    assert [row.score for row in broadcast_rows] == pytest.approx(
        [compute_reference_score(text, order) for text in SCORING_TEXTS]
    )
    assert_same_rows(
        score_texts(docs(SCORING_TEXTS), model, max_broadcast_bytes=0), broadcast_rows
    )
    assert (
        order == 1
        or broadcast_rows[0].score > broadcast_rows[1].score > broadcast_rows[3].score
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("max_broadcast_bytes", [-1, 10**6])
def test_scores_are_zero_without_training_data(docs, max_broadcast_bytes):
    scores = score_texts(
        docs(["a b", None]), fit_language_model(docs([])), max_broadcast_bytes
    )
    assert_same_rows(scores, [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)])
