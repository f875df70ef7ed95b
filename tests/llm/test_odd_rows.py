"""Tests that all operators and stages handle duplicate rows, null IDs, column name conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hemline.llm import stages
from hemline.llm.language_id import fit_language_profiles, identify_languages
from hemline.llm.language_model import fit_language_model, score_texts
from hemline.llm.licences import scan_licences
from hemline.llm.mixing import assign_cyclic_weights, plan_mix
from hemline.llm.pieces import PieceModel, encode_pieces
from hemline.llm.pii import find_personal_data
from hemline.llm.quality import judge_quality
from hemline.llm.simhash import near_duplicate_groups
from hemline.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm import plain
from tests.llm.corpus import prose

OPERATORS = {
    "simhash": near_duplicate_groups,
    "licences": scan_licences,
    "language model": lambda df: score_texts(df, fit_language_model(df)),
    "mixing": lambda df: plan_mix(df, assign_cyclic_weights(df)).drop(
        "taken", "copies"
    ),
    "pieces": lambda df: encode_pieces(df, PieceModel.load()),
    "personal data": find_personal_data,
    "language": lambda df: identify_languages(df, fit_language_profiles(df)),
    "quality": judge_quality,
    "toxicity": lambda df: score_toxicity(df, fit_toxicity_model(df)),
}
CONFLICTING_COLUMNS = """
    score fingerprint component_id group labels label size ticket ids spans kept distance row_key copies weight
    n_words vector lang_pred votes signature pool target""".split()

# The email address is synthetic.
ROWS = [
    {"doc_id": 5, "text": prose(1)},
    {"doc_id": 5, "text": prose(1)},
    {"doc_id": 6, "text": prose(2)},
    {"doc_id": 6, "text": prose(3) + " ada@example.org"},
    {"doc_id": None, "text": prose(4), "lang": None, "source": None},
    {"doc_id": 7, "text": None},
    {"doc_id": 8, "text": ""},
]
ALL_IDS = Counter(row["doc_id"] for row in ROWS)
EXPECTED_IDS_BY_STAGE = {
    stages.keep_sound_texts: Counter([5, 5, 6, 6, None]),
    stages.keep_one_per_group: Counter([5, 6, 6, None, 7]),
    stages.mask_texts: ALL_IDS,
    stages.mix_to_weights: None,
    stages.encode_texts: ALL_IDS,
}


@pytest.fixture(scope="module")
def awkward(docs):
    extra_columns = {
        name: F.create_map(F.lit("k"), F.lit(name)) for name in CONFLICTING_COLUMNS
    }
    return docs(ROWS).withColumns(extra_columns | {"odd.name `x`": F.lit(1)})


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_row_and_equal_results_for_duplicates(
    awkward, name
):
    result_df = OPERATORS[name](awkward)
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row.doc_id for row in rows) == ALL_IDS
    first, second = (row for row in rows if row.doc_id == 5)
    assert first == second


@pytest.mark.side_by_side
@pytest.mark.parametrize("stage", EXPECTED_IDS_BY_STAGE)
def test_stage_preserves_input_columns(spark, awkward, stage):
    result_df = stage(spark, awkward, "")
    rows = result_df.collect()
    assert result_df.dtypes == awkward.dtypes or stage is stages.encode_texts
    assert all(
        row.row_key == {"k": "row_key"} and row.n_chars == len(row.text or "")
        for row in rows
    )
    ids = Counter(row.doc_id for row in rows)
    assert (
        ids == EXPECTED_IDS_BY_STAGE[stage]
        if EXPECTED_IDS_BY_STAGE[stage]
        else ids[None] == 2 and ids <= ALL_IDS + ALL_IDS
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
def test_pipeline_produces_cleaned_mixed_and_tokenised_corpus(
    spark, corpus_folders, folder
):
    result_df = stages.run_stages(
        spark,
        corpus_folders[folder],
        [(stage.__name__, stage) for stage in EXPECTED_IDS_BY_STAGE],
    )
    rows = result_df.select(
        "doc_id",
        "text",
        "n_tokens",
        "lossless",
        F.element_at("ids", -1).alias("last_id"),
    ).collect()
    texts = {row.doc_id: row.text for row in rows}
    copy_counts = Counter(row.doc_id for row in rows)
    assert max(copy_counts.values(), default=0) == (0 if folder == "empty" else 2)
    assert len(set(map(plain.lowered, texts.values()))) == len(texts)
    assert not any(
        plain.pattern_spans(text) or len(plain.words(text)) < 40
        for text in texts.values()
    )
    assert all(row.n_tokens > 50 and row.last_id == 2 and row.lossless for row in rows)
