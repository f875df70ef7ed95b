"""Tests for the label model and the toxicity classifier trained on its output. The abusive texts are synthetic."""

import random

import numpy as np
import pytest

from hemline.llm.label_model import fit_label_model
from hemline.llm.texts import Texts
from hemline.llm.toxicity import fit_toxicity_model, score_toxicity
from hemline.llm.toxicity_voters import LabelingFunctions
from tests.llm.corpus import prose


def make_text_with_words(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed).split()
    for word in words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.15
    false_positive_rates = np.array([0.01, 0.02, 0.005, 0.03, 0.01, 0.1])
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.7, 0.6, 0.4], false_positive_rates
    )
    votes = np.column_stack(
        [votes, votes[:, 0] ^ (rng.random(len(y_true)) < 0.002)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), -1), np.ones(7, int))
    assert model.parents[6] == 0
    assert np.allclose(model.rates[0, 1:6, 0], false_positive_rates[1:], atol=0.02)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > max(
        0.95, (votes.any(axis=1) == y_true).mean()
    )


def test_labeling_functions_normalise_by_length_and_respect_word_boundaries():
    labeling_functions = LabelingFunctions(
        {"insult": "fool idiot*"}, {"dismissal": r"\bshut up\b"}, {}
    )
    texts = ["", "IDIOTS! Fool.", "foolproof", "Shut up", "fool " + prose(1, 2000)]
    votes = labeling_functions.votes(Texts.of([text.encode() for text in texts]))
    assert votes.tolist() == [[0, 0, 0], [1, 1, 0], [0, 0, 0], [0, 0, 1], [0, 0, 0]]


@pytest.mark.side_by_side
@pytest.mark.parametrize("teacher", ["voters", "labels"])
def test_classifier_learns_toxic_terms_missing_from_lexicons(docs, table, teacher):
    lexicon_words = ["idiot", "scum", "loser"] if teacher == "voters" else []
    texts = [
        make_text_with_words(
            seed, [*lexicon_words, *["zorgle", "zorglish"] * 2] if seed < 30 else []
        )
        for seed in range(200)
    ]
    labels_df = table(
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < 30)) for doc_id in range(0, 200, 2)]
        + [(0, 0), (1, None)],
    )
    model = fit_toxicity_model(docs(texts), labels_df if teacher == "labels" else None)
    held_out_texts = [
        make_text_with_words(500, ["zorgle", "zorglish"] * 3),
        "You are a worthless idiot, shut up",
        prose(501),
        "",
        None,
    ]
    scores = [
        row.score
        for row in score_toxicity(docs(held_out_texts), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.1 and scores[3] == scores[4]
