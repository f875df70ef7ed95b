"""Tests for language identification with word-to-n-gram backoff, and for bounded training samples."""

from pyspark.sql import functions as F

from hemline.llm.language_id import fit_language_profiles, identify_languages
from hemline.llm.sampling import bounded_sample
from tests.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, prose


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(docs):
    training = [
        {"text": prose(seed, lang=lang), "lang": lang}
        for lang in SYLLABLES
        for seed in range(10)
    ]
    training += [
        {"text": "takorimusenpalo", "lang": "bb"},
        {"text": "qqq", "lang": None},
    ]
    expected = {
        "Takorimusenpalo!": "bb",
        "takorimusenpani": "aa",
        "xäx": "bb",
        "ЖЯЖ": "cc",
        f"{prose(77, 50)} {prose(77, 5000, 'cc')}": "cc",
        "漢字": "aa",
        "12 ́ _": "und",
        None: "und",
    }
    rows = identify_languages(
        docs(expected), fit_language_profiles(docs(training))
    ).collect()
    assert {row.text: row.lang_pred for row in rows} == expected
    assert [row.score for row in rows[-3:]] == [1 / 3, 0, 0]


def test_language_is_undetermined_without_labelled_training_data(docs):
    unlabelled_df = docs([{"text": "word", "lang": None}])
    predictions = identify_languages(
        unlabelled_df, fit_language_profiles(unlabelled_df)
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])


def test_sample_is_bounded_deterministic_and_includes_rare_labels(docs):
    df = docs([*map(prose, range(500)), *[{"text": "rare", "lang": "bb"}] * 3])
    sample = bounded_sample(df, F.col("lang"), 40_000).collect()
    assert 15_000 < sum(len(row.text) for row in sample if row.label == "aa") <= 20_000
    assert [row.text for row in sample if row.label == "bb"] == ["rare"]
    assert_same_rows(bounded_sample(df.repartition(3), F.col("lang"), 40_000), sample)
