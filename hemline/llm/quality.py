"""Quality filtering: two fixed rules, then robust multivariate outlier detection per language and source.

Each text is represented by a feature vector, transformed so that typical texts are roughly normally distributed.
Outliers are identified by their Mahalanobis distance from the distribution for their language and source.
Text length is not a feature, so no text is rejected for being long.
"""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.columns import is_true
from hemline.llm.robust import (
    BLOCK_SIZE,
    Estimator,
    chi_square_quantile,
    fit_robust_estimates,
    squared_distance,
)
from hemline.llm.texts import WORD_PATTERN, Texts, Words, annotate, is_letter_or_mark
from hemline.operators.joins import skew_safe_join
from hemline.scratch import materialise_to_parquet

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SHORT_WORD_CHARACTERS = 3

# The fraction of normally distributed data that would be rejected. It is tiny because real texts have heavier tails.
OUTLIER_SHARE = 1e-7

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = ("n_lines", "n_letters", "n_capitals", "n_short_words")

# Minimum standard deviation of each transformed feature: the log of the mean word length, and the arcsine
# square root of these ratios. Repetition varies widely even among good-quality texts.
WORD_LENGTH_STDDEV = 0.06
RATIO_STDDEVS = {
    ("n_symbols", "word_chars"): 0.03,
    ("n_letters", "word_chars"): 0.08,
    ("n_capitals", "word_chars"): 0.06,
    ("n_short_words", "n_words"): 0.06,
    ("n_repeat_words", "n_words"): 0.2,
    ("n_dup_lines", "n_lines"): 0.2,
}
MIN_STDDEVS = (WORD_LENGTH_STDDEV, *RATIO_STDDEVS.values())


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    vocab_size = len(words.vocabulary)
    bigram_ids = pd.factorize(
        (words.owners[starts] * vocab_size + words.ids[starts]) * vocab_size
        + words.ids[starts + 1]
    )[0]
    trigram_ids = pd.factorize(bigram_ids * vocab_size + words.ids[starts + 2])[0]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        np.add.outer(starts[np.bincount(trigram_ids)[trigram_ids] > 1], np.arange(3))
    ] = True
    return is_repeated


def _compute_counts(texts: Texts) -> dict[str, np.ndarray]:
    words, lines = texts.split(), texts.split(b"\n")
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    has_words = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[lines.ids]
    is_duplicate = pd.Index(
        lines.owners * len(lines.vocabulary) + lines.ids
    ).duplicated()
    is_char_start = texts.character_starts()
    return {
        "n_words": words.count(),
        "word_chars": np.bincount(words.owners, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": texts.count(texts.bytes_in(SYMBOLS)),
        "n_dup_lines": lines.count(has_words & is_duplicate),
        "n_repeat_words": words.count(_flag_repeated_words(words)),
        "n_lines": lines.count(has_words),
        "n_letters": texts.count(
            is_char_start & texts.characters_where(is_letter_or_mark)
        ),
        "n_capitals": texts.count(is_char_start & texts.characters_where(str.isupper)),
        "n_short_words": words.count(word_lengths <= SHORT_WORD_CHARACTERS),
    }


def _feature_vector() -> Column:
    ratio_features = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator in RATIO_STDDEVS
    )
    return F.array(F.log(F.try_divide("word_chars", "n_words")), *ratio_features)


def _with_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    group_cols = F.to_json(F.struct("lang")).alias("pool"), F.to_json(
        F.struct("lang", "source")
    ).alias("group")
    schema = ", ".join(f"{name} long" for name in BASE_COUNTS + EXTRA_COUNTS)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return annotate(
        docs.select(*passthrough_cols, "text", *group_cols), _compute_counts, schema
    ).withColumn("base_failed", base_failed)


def _fit_estimates(docs: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the per-row counts and the robust estimate fitted for each group."""
    counts_df = materialise_to_parquet(
        _with_counts(
            docs, "doc_id", F.monotonically_increasing_id().alias("serial")
        ).drop("text")
    )
    features_df = counts_df.where(~F.col("base_failed")).withColumns(
        {"vector": _feature_vector(), "salt": F.xxhash64("serial")}
    )
    return counts_df, fit_robust_estimates(
        features_df, Estimator(MIN_STDDEVS), block_size
    )


def _with_quality_flags(
    counts_df: DataFrame, estimates_df: DataFrame, outlier_share: float
) -> DataFrame:
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance(len(MIN_STDDEVS))))
    scored_df = skew_safe_join(
        counts_df.withColumn("vector", _feature_vector()), estimates_df, ["group"]
    ).withColumn("distance", distance)
    max_distance = chi_square_quantile(1 - outlier_share, len(MIN_STDDEVS)) ** 0.5
    return scored_df.withColumn("kept", is_true(F.col("distance") <= max_distance))


def judge_quality(
    docs: DataFrame, outlier_share: float = OUTLIER_SHARE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``distance`` for each row.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty texts, and texts with over
    half their words in repeated trigrams. These are rejected, excluded from fitting and given a null distance.
    Any other text is kept unless the tail probability of its distance is below ``outlier_share``.

    A null language or source is treated as a regular group value. A source with few texts is scored against
    the medians of its language, and a group of identical texts is kept. Duplicate rows are each counted and
    get identical results. Other columns are dropped. Empty input returns no rows.
    """
    flagged_df = _with_quality_flags(*_fit_estimates(docs, block_size), outlier_share)
    return flagged_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, outlier_share: float = OUTLIER_SHARE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the rows that ``judge_quality`` marks as kept, with all their original columns.

    The counts are computed a second time, which is cheaper than shuffling the texts to join them to their flags.
    """
    _, estimates_df = _fit_estimates(docs, block_size)
    flagged_df = _with_quality_flags(
        _with_counts(docs, F.struct("*").alias("row")), estimates_df, outlier_share
    )
    return flagged_df.where("kept").select("row.*")
