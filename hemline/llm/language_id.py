"""Language identification by word-first backoff (Jauhiainen et al., "HeLI, a Word-Based Backoff Method", 2016).

A word found in any language profile is scored by its log frequency in each language. An out-of-vocabulary word
is scored by the mean over its known character n-grams, starting with the longest and backing off to shorter ones
only if none is known. Each text is assigned the language with the highest total score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    find,
    segment_ids,
    concat_ranges,
    mix64,
    hash_strings,
)
from hemline.llm.sampling import bounded_sample
from hemline.llm.texts import (
    Texts,
    Words,
    annotate,
    code_points,
    is_letter_or_mark,
    iter_text_chunks,
)

UNDETERMINED = "und"
SAMPLE_BYTES = 1 << 24

# Backoff order: the whole word first, then character n-grams of these lengths.
WHOLE_WORD = 0
BACKOFF = (WHOLE_WORD, 5, 4, 3, 2, 1)

# Default log10 frequency for a feature that is missing from one language but present in another.
ABSENT_LOG_FREQUENCY = -7.5


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in code-point order, and their sparse feature scores relative to ``ABSENT_LOG_FREQUENCY``.

    In ``features``, feature ``keys[i]`` has the entries ``bounds[i]:bounds[i + 1]`` of ``languages`` and ``gains``.
    """

    languages: list[str]
    features: dict[str, np.ndarray]


def _tokenise(texts: Texts) -> tuple[Words, pa.Array]:
    words = texts.words(texts.characters_where(is_letter_or_mark))
    return words, pc.utf8_lower(words.vocabulary)


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash key of each feature of this length. Words are space-padded if ``length > 1``."""
    if length == WHOLE_WORD:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padding = " " if length > 1 else ""
    sizes = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    char_codes = code_points(
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    counts = np.maximum(sizes - length + 1, 0)
    starts = concat_ranges(bounds_of(sizes)[:-1], counts)
    keys = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        keys = keys * GOLDEN_GAMMA + char_codes[starts + offset]
    return segment_ids(counts), mix64(keys).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["label"], language))
            ):
                words, vocabulary = _tokenise(texts)
                word_counts = np.bincount(words.ids)
                for length in BACKOFF:
                    word_ids, keys = _extract_features(vocabulary, length)
                    keys, feature_ids = np.unique(keys, return_inverse=True)
                    counts = np.bincount(feature_ids, word_counts[word_ids]).astype(
                        np.int64
                    )
                    columns = [
                        pa.repeat(language, len(keys)),
                        np.full(len(keys), length),
                        keys,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "length", "key", "count"])


def fit_language_profiles(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageProfiles:
    """Fit language profiles on the deduplicated ``text`` of rows with a non-null ``lang``.

    Whole texts are sampled, with ``sample_bytes`` split equally across languages, which also limits profile size.
    """
    sample_df = bounded_sample(docs, F.col("lang").cast("string"), sample_bytes)
    counts_df = sample_df.mapInArrow(
        _count_features, "lang string, length long, key long, count long"
    )
    table = (
        counts_df.groupBy("lang", "length", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("key")
    )
    languages = sorted(table["lang"].unique().to_pylist())
    language_ids = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = table["count"].to_numpy()
    group_ids = table["length"].to_numpy() * len(languages) + language_ids
    gains = np.maximum(
        np.log10(counts / np.bincount(group_ids, counts)[group_ids])
        - ABSENT_LOG_FREQUENCY,
        0,
    )
    keys, sizes = np.unique(table["key"].to_numpy(), return_counts=True)
    return LanguageProfiles(
        languages,
        {
            "keys": keys,
            "bounds": bounds_of(sizes),
            "languages": language_ids,
            "gains": gains,
        },
    )


def _score_words(
    features: dict[str, np.ndarray], language_count: int, words: pa.Array
) -> np.ndarray:
    """Score each word in each language, using the first backoff level at which the word has a known feature."""
    scores = np.zeros(language_count * len(words))
    unscored = np.arange(len(words))
    for length in BACKOFF:
        word_ids, keys = _extract_features(words.take(unscored), length)
        feature_ids = find(features["keys"], keys)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_counts = np.bincount(word_ids, minlength=len(unscored))
        sizes = features["bounds"][feature_ids + 1] - features["bounds"][feature_ids]
        entries = concat_ranges(features["bounds"][feature_ids], sizes)
        word_ids = np.repeat(word_ids, sizes)
        flat_indices = (
            features["languages"][entries] * np.int64(len(words)) + unscored[word_ids]
        )
        np.add.at(
            scores, flat_indices, features["gains"][entries] / match_counts[word_ids]
        )
        unscored = unscored[match_counts == 0]
    return scores.reshape(language_count, len(words))


def _predict_languages(
    languages: list[str], features: dict[str, np.ndarray], texts: Texts
) -> dict:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words, vocabulary = _tokenise(texts)
    sum_by_text = partial(np.bincount, words.owners, minlength=len(texts))
    totals = np.array(
        [
            sum_by_text(scores[words.ids])
            for scores in _score_words(features, len(languages), vocabulary)
        ]
    )
    word_has_letter = np.array(
        [
            word.isalpha() or any(map(str.isalpha, word))
            for word in vocabulary.to_pandas()
        ],
        bool,
    )
    text_has_letter = words.count(word_has_letter[words.ids]) > 0
    return {
        "lang_pred": np.where(
            text_has_letter,
            np.array(languages, object)[totals.argmax(axis=0)],
            UNDETERMINED,
        ),
        "score": text_has_letter / (10.0 ** (totals - totals.max(axis=0))).sum(axis=0),
    }


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, predicted from the text alone, and ``score``, its likelihood normalised over all languages.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the profiles are empty.
    Ties, e.g. for an unknown script, resolve to the first language in code-point order. Duplicate rows get identical
    results, other columns are preserved unless an output column replaces them, and an empty input produces no rows.
    """
    languages = profiles.languages
    features = docs.sparkSession.sparkContext.broadcast(profiles.features)
    return annotate(
        docs,
        lambda texts: _predict_languages(languages, features.value, texts),
        "lang_pred string, score double",
    )
