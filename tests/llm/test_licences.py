"""Tests for fuzzy matching of licence notices and for the recall of the rare-word index."""

import random

import numpy as np

from hemline.llm.licence_templates import TEMPLATES, Template
from hemline.llm.licences import PositionalIndex, Posting, scan_licences
from hemline.llm.texts import Texts
from tests.llm.corpus import prose

MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person or company obtaining a copy of this program and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
CASES = {
    f"{prose(1, 3000)}\n# {MIT_GRANT_TEXT}": ["mit"],
    MIT_GRANT_TEXT.replace("free of charge", "for a charge"): [],
    " ".join(sorted(MIT_GRANT_TEXT.split())): [],
    "Permission is hereby granted, free of charge, to park here.": [],
    "Licensed under CC BY-NC 4.0. All\nrights reserved": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License": ["gpl", "lgpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "Komm mit. All rights": [],
    "reserved, says the MIT": [],
    "license": [],
}


def test_matches_edited_notices_but_not_reordered_words_or_changed_key_phrases(docs):
    rows = {row.text: row for row in scan_licences(docs(CASES).coalesce(1)).collect()}
    assert {text: row.labels for text, row in rows.items()} == CASES
    (match,) = rows[next(iter(CASES))].matches
    assert abs(match.start - 3000) <= 5 and 0.75 <= match.score < 1


def test_every_template_matches_its_own_text(docs):
    result_df = scan_licences(
        docs([f"{prose(1, 9)} {template.wording}." for template in TEMPLATES])
    )
    for template, row in zip(
        TEMPLATES, result_df.orderBy("doc_id").collect(), strict=True
    ):
        assert {*row.labels} - {*row.base_labels} <= {template.label} <= {*row.labels}
        assert row.score >= template.certainty


def test_rare_word_anchors_find_same_matches_as_all_words():
    rng = random.Random(3)
    vocabulary = list("abcdefgh")
    template = Template("x", "a b c a d e f b g h a c", ("d e",))
    noisy_words = [
        word if rng.random() < 0.7 else rng.choice("abcz")
        for word in template.wording.split() * 200
    ]
    index = PositionalIndex(Texts.of([" ".join(noisy_words).encode()]), vocabulary)
    posting = Posting(
        template,
        {word: word_id for word_id, word in enumerate(vocabulary)},
        np.arange(1.0, 9),
        0.75,
    )
    rare_word_matches = list(posting.matches(index))
    assert len(posting.anchors) < 4 and len(rare_word_matches) > 20
    posting.anchors = np.arange(len(posting.words))
    assert list(posting.matches(index)) == rare_word_matches
