"""Tests for PII patterns, belief propagation and masking. All names, addresses, numbers and keys are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm.crf import Graph, Potentials, compute_marginals
from hemline.llm.pii import (
    SPANS_TYPE,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from hemline.llm.pii_examples import generate_synthetic_examples
from hemline.llm.pii_patterns import find_pattern_spans
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose

FRAGMENTS = [
    *"@.-+ ()a1",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0007",
    "4111111111111111",
    "+44 20 7946",
    "555",
]
MASKING_CASES = {
    "Dr. Quenby saw the wound. It had healed. Quenby left.": "Dr. [NAME] saw the wound. It had healed. [NAME] left.",
    "Write to ada.zorlace@example.org today. Zorlace replies.": "Write to [EMAIL] today. [NAME] replies.",
    "Ring +1 (415) 555-0132 or just 555-0132 later.": "Ring [PHONE] or just [PHONE] later.",
    "So my name is Zörba Quill. Phone: (020) 794-6095.": "So my name is [NAME]. Phone: [PHONE].",
    "password: hunter2abc and then hunter2abc again": "password: [SECRET] and then [SECRET] again",
    "é 4111-1111-1111-1111, 10.0.0.1@example.org": "é [CARD], [EMAIL]",
    "so +1 (415) 555-0132 4111111111111111 10.0.0.1 it is": "so [PHONE] [CARD] [IP] it is",
}
UNCHANGED_TEXTS = [
    "It had healed. Quenby left.",
    "The United States signed the Treaty of Paris in 1783.",
    "Licensed under the Apache License, Version 2.0.",
    "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of 2021-03-04, page 300.",
    "Der " * 500,
    *EDGE_CASE_TEXTS,
    *(prose(seed, 2000, lang) for lang in SYLLABLES for seed in range(5)),
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text.encode()) == plain.pattern_spans(text)


def test_long_character_runs_do_not_cause_quadratic_backtracking():
    assert (
        find_pattern_spans(
            b"a" * 10**6 + b"@ " + b"9" * 10**6 + b".1.1.1 +1" + b"(" * 10**6
        )
        == []
    )


@pytest.mark.parametrize(
    "edges",
    [[(0, 1), (1, 2), (1, 3)], [(0, 1), (1, 2), (2, 3), (0, 3)]],
    ids=["tree", "loop"],
)
def test_belief_propagation_matches_brute_force_marginals(edges):
    rng, (left, right) = np.random.default_rng(1), np.transpose(edges)
    potentials = Potentials(
        rng.normal(size=(3, 4)), rng.normal(size=(len(edges), 3, 3))
    )
    graph = Graph(
        np.arange(4)[None],
        np.ones((1, 4)),
        np.full(4, -1),
        left,
        right,
        np.arange(len(edges)),
    )
    expected = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = potentials.pairwise[
            graph.kinds, labels[left], labels[right]
        ].sum()
        expected[labels, range(4)] += np.exp(
            potentials.unary[labels, range(4)].sum() + pairwise_score
        )
    assert np.allclose(
        compute_marginals(potentials, graph), expected / expected.sum(axis=0), atol=0.05
    )


def test_masking_propagates_to_repeated_mentions_and_preserves_clean_texts(docs):
    masked_rows = (
        mask_personal_data(docs([*MASKING_CASES, *UNCHANGED_TEXTS]).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in masked_rows] == [
        *MASKING_CASES.values(),
        *UNCHANGED_TEXTS,
    ]


def test_detects_repeated_mention_at_end_of_long_text(docs):
    text = f"Mrs. Quenby came. {prose(1, 250_000)}. Quenby left."
    (row,) = find_personal_data(docs([text])).collect()
    assert [text[span.start : span.end] for span in row.spans] == ["Quenby", "Quenby"]


def test_precision_and_recall_on_held_out_examples(docs):
    texts, spans = zip(*generate_synthetic_examples(300, seed=1))
    rows = find_personal_data(docs([text.decode() for text in texts])).collect()
    predicted_spans = {(row.doc_id, *span) for row in rows for span in row.spans}
    expected_spans = {
        (doc_id, entity_type, len(text[:start].decode()), len(text[:end].decode()))
        for doc_id, text in enumerate(texts)
        for entity_type, start, end in spans[doc_id]
    }
    assert len(predicted_spans & expected_spans) >= 0.9 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_tagger_learns_new_pattern_from_labelled_texts(spark, docs):
    def make_example(number):
        return f"é tako ={number:021d}= rimu", [("secret", 8, 29)]

    tagger = fit_tagger(
        spark.createDataFrame(
            list(map(make_example, range(40))), f"text string, spans {SPANS_TYPE}"
        )
    )
    text, spans = make_example(777)
    assert find_personal_data(docs([text]), tagger).first().spans == spans
