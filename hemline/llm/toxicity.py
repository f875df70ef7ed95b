"""Toxicity scoring with weak supervision.

1. Labeling functions (hand-written lexicons and regex patterns) vote on each document. If labelled rows are
   provided, additional corpus-specific lexicons are mined from them.
2. A label model learns the labeling functions' accuracies and correlations from their votes on every document.
3. Its posteriors become soft labels for a sample, on which a logistic regression is trained. This classifier also
   picks up discriminative terms that no labeling function covers, and is the only model used for scoring.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.arrays import (
    as_lists,
    combine_hashes,
    flatten_lists,
    segment_ids,
    hash_strings,
)
from hemline.llm.label_model import LabelModel, fit_label_model
from hemline.llm.sampling import bounded_sample, sample_filter, with_sample_keys
from hemline.llm.texts import Texts, annotate, iter_text_chunks
from hemline.llm.toxicity_voters import TermBatch, LabelingFunctions
from hemline.operators.joins import skew_safe_join
from hemline.operators.spreading import spread
from hemline.scratch import materialise_to_parquet

SAMPLE_BYTES = 1 << 25
MAX_TERMS = 2000
MINED_LEXICONS = 6

# The label model reads one row per combination of votes and label, so at most 3 * 2 ** MAX_LABELING_FUNCTIONS rows.
MAX_LABELING_FUNCTIONS = 22

# Minimum lift (frequency in toxic vs. other texts) and G statistic for a term to be discriminative. Term counts
# are capped per text, so that a single text cannot get a term selected.
MIN_LIFT = 8.0
MIN_EVIDENCE = 22.0
MAX_TERM_COUNT_PER_TEXT = 3

MAX_DENSITY = 4.0
L2_PENALTY = 0.2
GRADIENT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. ``weights`` holds the intercept, then one weight per labeling function, then one per term."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray


def _compute_minhash_signatures(texts: Texts) -> dict:
    """Compute each text's MinHash over word trigrams. Near-duplicates usually share the same value."""
    words = texts.split()
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    in_same_text = words.owners[:-2] == words.owners[2:]
    min_hashes = hash_strings(pa.array(list(texts), pa.large_binary())) | np.uint64(
        1 << 63
    )
    np.minimum.at(
        min_hashes,
        words.owners[2:][in_same_text],
        combine_hashes(
            combine_hashes(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:]
        )[in_same_text],
    )
    return {"signature": min_hashes.view(np.int64)}


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate by signature and label, since many copies of one toxic text would make all its words look abusive."""
    with_signatures = annotate(sample, _compute_minhash_signatures, "signature long")
    return spread(
        with_signatures.groupBy("signature", "label").agg(F.min("text").alias("text")),
        "signature",
    ).drop("signature")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield unweighted and toxicity-weighted counts per term. The empty term holds the totals over all words."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            term_batch, toxicity = TermBatch(texts), batch["label"][rows].to_numpy()
            vocab_ids, term_strings = zip(
                *(
                    (ids, pc.binary_join_element_wise(*parts, ""))
                    for ids, *parts in term_batch.forms()
                )
            )
            encoded = pa.concat_arrays(term_strings).dictionary_encode()
            token_indices, term_ids = term_batch.uses(
                np.concatenate(vocab_ids), encoded.indices.to_numpy().astype(np.int64)
            )
            pair_keys, counts = np.unique(
                term_ids * len(texts) + term_batch.words.owners[token_indices],
                return_counts=True,
            )
            (term_ids, text_ids), counts = np.divmod(pair_keys, len(texts)), np.minimum(
                counts, MAX_TERM_COUNT_PER_TEXT
            )
            word_counts = term_batch.words.count().astype(float)
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays([encoded.dictionary, pa.array([""])]),
                    "uses": np.append(np.bincount(term_ids, counts), word_counts.sum()),
                    "toxic": np.append(
                        np.bincount(term_ids, counts * toxicity[text_ids]),
                        word_counts @ toxicity,
                    ),
                }
            )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most indicative of toxicity, where ``label`` is the probability that ``text`` is toxic."""
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, uses double, toxic double"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    term_counts = materialise_to_parquet(
        term_counts.where(F.col("toxic") > MAX_TERM_COUNT_PER_TEXT)
    )
    totals = term_counts.where(F.col("term") == "").first()
    if not totals or totals.toxic >= totals.uses:
        return []
    toxic_share = totals.toxic / totals.uses
    toxic_count = F.col("toxic")
    non_toxic_count = F.col("uses") - F.col("toxic")

    def g_test_component(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("uses") * expected_share))
        ).otherwise(0.0)

    g_statistic = F.round(
        2
        * (
            g_test_component(toxic_count, toxic_share)
            + g_test_component(non_toxic_count, 1 - toxic_share)
        ),
        6,
    )
    discriminative = term_counts.where(
        (toxic_count / toxic_share >= MIN_LIFT * non_toxic_count / (1 - toxic_share))
        & (g_statistic >= MIN_EVIDENCE)
    )
    return [
        row.term
        for row in discriminative.orderBy(g_statistic.desc(), "term").take(max_terms)
    ]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample labelled texts by hash, so that only the sampled texts are shuffled."""
    keyed_docs = with_sample_keys(docs.select("doc_id", "text"))
    labelled = materialise_to_parquet(
        skew_safe_join(keyed_docs.drop("text"), labels, ["doc_id"], "inner")
        .drop("doc_id")
        .distinct()
    )
    # Safe to broadcast: the byte budget bounds the number of sampled keys.
    sampled_keys = F.broadcast(
        labelled.where(sample_filter(labelled, sample_bytes)).select("ticket", "label")
    )
    return (
        keyed_docs.join(sampled_keys, "ticket")
        .dropDuplicates(["ticket", "label"])
        .select("text", "label")
    )


def _add_mined_lexicons(
    voters: LabelingFunctions, terms: list[str]
) -> LabelingFunctions:
    """Hash-partition ``terms`` into additional lexicons by prefix, so that no word matches more than one of them."""
    mined = {f"mined_{bucket}": [] for bucket in range(MINED_LEXICONS)}
    for term in terms:
        mined[f"mined_{zlib.crc32(term[:3].encode()) % MINED_LEXICONS}"].append(term)
    return replace(
        voters,
        lexicons={
            **voters.lexicons,
            **{name: " ".join(lexicon) for name, lexicon in mined.items() if lexicon},
        },
    )


def _fit_label_model_from_docs(
    docs: DataFrame, labels: DataFrame, voters: LabelingFunctions
) -> LabelModel:
    bit_positions = np.arange(len(voters.leanings))
    with_votes = annotate(
        docs,
        lambda texts: {"votes": voters.votes(texts) @ 2**bit_positions},
        "votes long",
    )
    with_labels = skew_safe_join(
        with_votes.select("doc_id", "votes"), labels, ["doc_id"]
    ).fillna({"label": -1})
    pattern_counts = (
        with_labels.groupBy("votes", "label")
        .count()
        .toPandas()
        .sort_values(["votes", "label"])
    )
    vote_masks, known_labels, counts = pattern_counts.to_numpy(np.int64).T
    return fit_label_model(
        vote_masks[:, None] >> bit_positions & 1, counts, known_labels, voters.leanings
    )


def _extract_sparse_features(
    voters: LabelingFunctions, terms: list[str], texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in COO format (text index, feature index, value), sorted by text."""
    densities, (term_text_ids, term_ids, term_values) = voters.evidence(texts, terms)
    dense = np.column_stack([np.ones(len(texts)), densities])
    text_ids, feature_ids = np.nonzero(dense)
    values = np.minimum(
        np.append(dense[text_ids, feature_ids], term_values), MAX_DENSITY
    )
    text_ids = np.append(text_ids, term_text_ids)
    feature_ids = np.append(feature_ids, term_ids + dense.shape[1])
    order = np.argsort(text_ids, kind="stable")
    return text_ids[order], feature_ids[order], values[order]


def _extract_feature_lists(
    voters: LabelingFunctions, terms: list[str], texts: Texts
) -> dict:
    text_ids, feature_ids, values = _extract_sparse_features(voters, terms, texts)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    return {
        "numbers": as_lists(feature_ids, offsets),
        "values": as_lists(values, offsets),
    }


def _predict_probabilities(
    weights: np.ndarray,
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.bincount(text_ids, weights[feature_ids] * values) / 2)


def _fit_logistic_regression(
    training_data: pa.Table, prior_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels, L2-regularised toward ``prior_weights``.

    Uses accelerated gradient descent with adaptive restarts.
    """
    feature_ids, values, targets = (
        training_data[name].combine_chunks() for name in ("numbers", "values", "label")
    )
    text_ids = segment_ids(feature_ids.value_lengths().to_numpy())
    feature_ids = flatten_lists(feature_ids)
    values = flatten_lists(values)
    sum_by_feature = partial(np.bincount, feature_ids, minlength=len(prior_weights))
    curvature = (
        sum_by_feature(values * np.bincount(text_ids, values)[text_ids]) / 4
        + L2_PENALTY
    )
    weights = prior_weights
    lookahead = prior_weights
    momentum_steps = 0
    while True:
        errors = (
            _predict_probabilities(lookahead, text_ids, feature_ids, values)
            - targets.to_numpy()
        )
        step = (
            sum_by_feature(errors[text_ids] * values)
            + L2_PENALTY * (lookahead - prior_weights)
        ) / curvature
        if np.abs(step).max() < GRADIENT_TOLERANCE:
            return lookahead
        update = lookahead - step - weights
        momentum_steps = 0 if (step * curvature) @ update > 0 else momentum_steps + 1
        weights, lookahead = weights + update, weights + update * (
            1 + momentum_steps / (momentum_steps + 3)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: LabelingFunctions | None = None,
    sample_bytes: int = SAMPLE_BYTES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model from labeling function votes on all ``docs`` and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Lexicon mining and classifier training each use at most ``sample_bytes`` of whole texts and keep at most
    ``max_terms`` terms. Null labels are ignored, and an id with several labels takes the maximum. Where the
    corpus gives no evidence, e.g. when it is empty, the labeling functions keep their prior weights.
    """
    voters = voters or LabelingFunctions()
    if len(voters.leanings) + MINED_LEXICONS > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELING_FUNCTIONS - MINED_LEXICONS} voters can be given"
        )
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    is_toxic = (F.col("toxic").cast("int") > 0).cast("int")
    labels = labels.groupBy("doc_id").agg(F.max(is_toxic).alias("label")).dropna()

    labelled = _drop_near_duplicates(_sample_labelled_docs(docs, labels, sample_bytes))
    voters = _add_mined_lexicons(
        voters, _select_discriminative_terms(labelled, max_terms)
    )
    label_model = _fit_label_model_from_docs(docs, labels, voters)

    sample = _drop_near_duplicates(bounded_sample(docs, F.lit(0), sample_bytes))
    sample = materialise_to_parquet(
        annotate(
            sample,
            lambda texts: {"label": label_model.posterior(voters.votes(texts))},
            "label double",
        )
    )
    terms = _select_discriminative_terms(sample, max_terms)
    with_features = annotate(
        sample,
        partial(_extract_feature_lists, voters, terms),
        "numbers array<long>, values array<double>",
    )
    training_data = (
        with_features.select(
            F.xxhash64("text").alias("order"), "numbers", "values", "label"
        )
        .toArrow()
        .sort_by("order")
    )
    prior_weights = np.concatenate(
        [[-2.0], np.where(voters.leanings, 1.5, -1.0), np.zeros(len(terms))]
    )
    return ToxicityModel(
        voters,
        label_model,
        terms,
        _fit_logistic_regression(training_data, prior_weights),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, computed from the text alone.

    Null or empty texts score the same as a text with no matching features. Duplicate rows get equal scores, an
    existing ``score`` column is overwritten, other columns are preserved, and empty input returns no rows.
    """
    extract_features = partial(_extract_sparse_features, model.voters, model.terms)
    return annotate(
        docs,
        lambda texts: {
            "score": _predict_probabilities(model.weights, *extract_features(texts))
        },
        "score double",
    )
