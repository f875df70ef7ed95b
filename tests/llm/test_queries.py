"""Tests that compare each query with a reference implementation on sample, edge-case and empty tables."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from hemline.llm import queries, sql
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.made_up import read_input_rows

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.parametrize("folder", ["sample", "odd", "empty"]),
]


def read_texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_input_rows(data_dir, "documents")
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def check_columns_and_collect(df, schema_prefix):
    """Assert that the schema of ``df`` starts with ``schema_prefix``, then collect its rows."""
    assert (
        ", ".join(map(" ".join, df.dtypes))
        .replace("bigint", "long")
        .startswith(schema_prefix)
    )
    return df.collect()


def test_simhash_groups(spark, corpus_folders, folder):
    result_df = queries.simhash_groups(spark, corpus_folders[folder])
    fingerprints = {
        doc_id: plain.fingerprint(text)
        for doc_id, text in read_texts_by_id(corpus_folders[folder]).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in plain.find_connected_components(
            fingerprints
        ).items()
    ]
    assert_same_rows(
        check_columns_and_collect(
            result_df, "doc_id long, fingerprint string, component_id long"
        ),
        expected,
    )


def test_licence_report(spark, corpus_folders, folder):
    metric_fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string"
    rows = check_columns_and_collect(
        queries.licence_report(spark, corpus_folders[folder]),
        f"doc_id long, {metric_fields}, score double",
    )
    expected = [
        (doc_id, *plain.compute_licence_metrics(text))
        for doc_id, text in read_texts_by_id(corpus_folders[folder]).items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_language_model_scores(spark, corpus_folders, folder):
    metric_fields = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    rows = check_columns_and_collect(
        queries.language_model_scores(spark, corpus_folders[folder]),
        f"doc_id long, {metric_fields}",
    )
    texts = read_texts_by_id(corpus_folders[folder])
    token_counts = Counter(
        token
        for doc_id, text in texts.items()
        if assign_fold(doc_id, 7) != 2
        for token in plain.tokens(text)
    )
    expected = [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            *plain.compute_unigram_metrics(text, token_counts),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row.score < 0 for row in rows)
    if folder == "sample":
        assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_source_mix(spark, corpus_folders, folder):
    schema_prefix = (
        "doc_id long, size long, source_size long, target double, taken long"
    )
    rows = check_columns_and_collect(
        queries.source_mix(spark, corpus_folders[folder]), schema_prefix
    )
    input_rows = read_input_rows(corpus_folders[folder], "documents")
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in input_rows:
        row["size"] = len(plain.words(row["text"]))
        source_sizes[row["source"]] += row["size"]
    targets = plain.compute_mix_targets(source_sizes)
    expected = [
        (
            row["doc_id"],
            row["size"],
            source_sizes[row["source"]],
            targets[row["source"]],
        )
        for row in input_rows
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_piece_digests(spark, corpus_folders, folder):
    result_df = queries.piece_digests(spark, corpus_folders[folder])
    reference_tokeniser = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    encoded = {
        doc_id: reference_tokeniser.encode(text or "", add_eos=True)
        for doc_id, text in read_texts_by_id(corpus_folders[folder]).items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            plain.digest(" ".join(map(str, ids))),
            plain.digest(reference_tokeniser.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    schema_prefix = (
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    assert_same_rows(check_columns_and_collect(result_df, schema_prefix), expected)


def test_personal_data_report(spark, corpus_folders, folder):
    schema_prefix = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    rows = check_columns_and_collect(
        queries.personal_data_report(spark, corpus_folders[folder]), schema_prefix
    )
    texts = read_texts_by_id(corpus_folders[folder])
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in plain.pattern_spans(texts[row.doc_id])
        ]
        counts = [
            sum(span.startswith(entity_type) for span in spans)
            for entity_type in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, plain.digest(",".join(spans)))
        assert [span for span in row.spans.split(",") if span in spans] == spans


def test_language_predictions(spark, corpus_folders, folder):
    schema_prefix = "doc_id long, held_out boolean, lang_pred string, score double"
    rows = check_columns_and_collect(
        queries.language_predictions(spark, corpus_folders[folder]), schema_prefix
    )
    docs_by_id = {
        row["doc_id"]: row
        for row in read_input_rows(corpus_folders[folder], "documents")
    }
    expected = [
        (doc_id, assign_fold(doc_id, 5) == 0, any(map(str.isalpha, row["text"] or "")))
        for doc_id, row in docs_by_id.items()
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in rows], expected
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if folder == "sample":
        is_correct = [
            row.lang_pred == docs_by_id[row.doc_id]["lang"]
            for row in rows
            if row.held_out
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_verdicts(spark, corpus_folders, folder):
    metric_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    result_df = queries.quality_verdicts(spark, corpus_folders[folder])
    rows = check_columns_and_collect(
        result_df, f"doc_id long, {metric_fields}, base_failed boolean, kept boolean"
    )
    expected = [
        (doc_id, *plain.compute_quality_metrics(text))
        for doc_id, text in read_texts_by_id(corpus_folders[folder]).items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert {(row.base_failed, row.kept) for row in rows} <= {
        (True, False),
        (False, False),
        (False, True),
    }
    if folder == "sample":
        labels = {
            row["doc_id"]: row["quality"]
            for row in read_input_rows(corpus_folders[folder], "labels")
        }
        assert all(
            row.kept == labels[row.doc_id]
            for row in rows
            if row.doc_id in labels and not row.base_failed
        )


def test_toxicity_scores(spark, corpus_folders, sample_dir, folder):
    data_dir = sample_dir if folder == "sample" else corpus_folders[folder]
    schema_prefix = "doc_id long, held_out boolean, score double, predicted int"
    rows = check_columns_and_collect(
        queries.toxicity_scores(spark, data_dir), schema_prefix
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (doc_id, assign_fold(doc_id, 3) == 1)
            for doc_id in read_texts_by_id(data_dir)
        ],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    if folder == "sample":
        labels = {
            row["doc_id"]: row["toxic"] for row in read_input_rows(data_dir, "labels")
        }
        confusion_matrix = Counter(
            (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
        )
        assert (
            confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
            and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
        )


def test_nearest_embeddings(spark, corpus_folders, folder):
    result_df = queries.nearest_embeddings(spark, corpus_folders[folder])
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_folders[folder]}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(sql.NEAREST_EMBEDDINGS).fetchall()
    assert_same_rows(
        check_columns_and_collect(
            result_df, "query_id long, rank int, vec_id long, score long"
        ),
        expected,
    )
