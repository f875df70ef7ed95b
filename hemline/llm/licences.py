"""Detect licences using a positional index of rare words.

A first pass computes the document frequency of each word in the licence templates. Each template is then
indexed by its rarest words (anchors) and their positions. An anchor in a text gives a candidate start position,
the template's other words are looked up relative to that position, and key phrases must match verbatim.
Each template has enough anchors that any match with the required coverage contains at least one, so the
index finds the same matches as a brute-force search of every template at every position.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hemline.llm.arrays import segment_ids, concat_ranges
from hemline.llm.licence_templates import (
    BASE_PHRASES,
    MENTION_CONFIDENCE,
    TEMPLATES,
    Template,
)
from hemline.llm.texts import (
    Texts,
    annotate,
    clean_text,
    limit_arrow_batch_size,
    iter_text_chunks,
)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
MIN_COVERAGE = 0.75

# A word may shift by one position per this many template words, to allow for filled-in names and years.
WORDS_PER_SHIFT = 7

# A global position is text index * TEXT_STRIDE + word position. The stride keeps a match from spanning two texts.
TEXT_STRIDE = 1 << 32

REPORT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels array<string>, labels array<string>, score double, "
    "matches array<struct<label: string, start: long, end: long, score: double>>"
)


class Match(NamedTuple):
    """A template match at positions ``start:end``, weighted by the total IDF of its matched words."""

    weight: float
    label: str
    start: int
    end: int
    score: float


class PositionalIndex:
    """An inverted index from each vocabulary word to its global positions in a chunk of texts."""

    def __init__(self, texts: Texts, vocabulary: Sequence[str]):
        words = texts.lower_ascii().split(SEPARATORS)
        vocabulary_ids = pc.index_in(
            words.vocabulary, pa.array(vocabulary, pa.large_string())
        )
        ids = vocabulary_ids.fill_null(-1).to_numpy()[words.ids]
        hits = np.flatnonzero(ids >= 0)
        hits = hits[np.argsort(ids[hits], kind="stable")]
        self.word_counts = words.count()
        self.places = (
            words.owners[hits] * TEXT_STRIDE + hits - words.bounds[words.owners[hits]]
        )
        self.bounds = np.searchsorted(ids[hits], np.arange(len(vocabulary) + 1))

    def of(self, word_id: int) -> np.ndarray:
        """Return a word's global positions in ascending order."""
        return self.places[self.bounds[word_id] : self.bounds[word_id + 1]]

    def of_phrase(self, phrase: Sequence[int]) -> np.ndarray:
        """Return the global start position of each exact occurrence of ``phrase``."""
        starts = self.of(phrase[0])
        for offset, word_id in enumerate(phrase[1:], 1):
            starts = starts[
                _any_between(self.of(word_id), starts + offset, starts + offset)
            ]
        return starts


def _any_between(
    positions: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, upper_bounds, "right") > np.searchsorted(
        positions, lower_bounds
    )


def _tokenise(text: str) -> list[str]:
    return [
        word.decode()
        for word in re.findall(
            rb"[^%b]+" % re.escape(SEPARATORS), text.encode().lower()
        )
    ]


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    template_texts = [
        text
        for template in templates
        for text in (template.wording, *template.key_phrases)
    ]
    return sorted(
        {word for text in [*template_texts, *BASE_PHRASES] for word in _tokenise(text)}
    )


class Posting:
    """A template encoded as word ids and IDF weights, with the positions of its anchor words."""

    def __init__(
        self,
        template: Template,
        ids: dict[str, int],
        idf: np.ndarray,
        least_coverage: float,
    ):
        self.template = template
        self.words = np.array([ids[word] for word in _tokenise(template.wording)])
        self.key_phrases = [
            [ids[word] for word in _tokenise(phrase)] for phrase in template.key_phrases
        ]
        self.weights = idf[self.words]
        self.needed = least_coverage * self.weights.sum() - 1e-9
        rarest_first = np.argsort(-self.weights, kind="stable")
        suffix_sums = np.cumsum(self.weights[rarest_first][::-1])[::-1]
        self.anchors = rarest_first[suffix_sums >= self.needed]

    def matches(self, index: PositionalIndex) -> Iterator[Match]:
        """Yield a match for each start position that meets the coverage threshold and has all key phrases."""
        anchor_words = self.words[self.anchors]
        length = len(self.words)
        counts = index.bounds[anchor_words + 1] - index.bounds[anchor_words]
        if not counts.any():
            return
        max_shift = length // WORDS_PER_SHIFT
        candidates = (
            index.places[concat_ranges(index.bounds[anchor_words], counts)]
            - self.anchors[segment_ids(counts)]
        )
        starts = np.unique(
            np.add.outer(np.unique(candidates), np.arange(-max_shift, max_shift + 1))
        )
        weight_sums = np.zeros(len(starts))
        cursors = defaultdict(int)
        for offset, (word_id, weight) in enumerate(zip(self.words, self.weights)):
            # Each repetition of a word in the template must match a different occurrence in the text.
            next_hit = np.maximum(
                np.searchsorted(index.of(word_id), starts + offset - max_shift),
                cursors[word_id],
            )
            matched = next_hit < np.searchsorted(
                index.of(word_id), starts + offset + max_shift, "right"
            )
            weight_sums, cursors[word_id] = weight_sums + weight * matched, np.where(
                matched, next_hit + 1, cursors[word_id]
            )
        is_match = weight_sums >= self.needed
        for phrase in self.key_phrases:
            is_match &= _any_between(
                index.of_phrase(phrase),
                starts - max_shift,
                starts + length - len(phrase) + max_shift,
            )
        for start, weight in zip(
            starts[is_match].tolist(), weight_sums[is_match].tolist()
        ):
            score = self.template.certainty * round(weight / self.weights.sum(), 9)
            yield Match(weight, self.template.label, start, start + length, score)


def _resolve_overlaps(matches: list[Match], word_count: int) -> list[dict]:
    """Return one text's matches by start position, keeping the highest weight among overlaps with the same label."""
    resolved: list[Match] = []
    for match in sorted(matches, key=lambda match: (match.label, match.start)):
        if (
            not resolved
            or resolved[-1].label != match.label
            or resolved[-1].end <= match.start
        ):
            resolved.append(match)
        elif (match.weight, match.score) > (resolved[-1].weight, resolved[-1].score):
            resolved[-1] = match
    return [
        {
            "label": match.label,
            "start": max(match.start, 0),
            "end": min(match.end, word_count),
            "score": match.score,
        }
        for match in sorted(resolved, key=lambda match: match.start)
    ]


def _scan_licences(
    ids: dict[str, int], postings: Sequence[Posting], texts: Texts
) -> dict:
    index = PositionalIndex(texts, list(ids))
    mentions_by_text = [{} for _ in range(len(texts))]
    candidates = defaultdict(list)
    for phrase, label in BASE_PHRASES.items():
        for position in index.of_phrase(
            [ids[word] for word in _tokenise(phrase)]
        ).tolist():
            mentions_by_text[position // TEXT_STRIDE][position % TEXT_STRIDE] = label
    for match in (match for posting in postings for match in posting.matches(index)):
        text_id = round(match.start / TEXT_STRIDE)
        candidates[text_id].append(
            match._replace(
                start=match.start - text_id * TEXT_STRIDE,
                end=match.end - text_id * TEXT_STRIDE,
            )
        )
    matches_by_text = [
        _resolve_overlaps(candidates[text_id], count)
        for text_id, count in enumerate(index.word_counts.tolist())
    ]
    results = list(zip(mentions_by_text, matches_by_text))
    return {
        "n_words": index.word_counts,
        "n_base": [len(mentions) for mentions in mentions_by_text],
        "first_word": [min(mentions, default=None) for mentions in mentions_by_text],
        "last_word": [max(mentions, default=None) for mentions in mentions_by_text],
        "base_labels": [sorted({*mentions.values()}) for mentions in mentions_by_text],
        "labels": [
            sorted({*mentions.values(), *(match["label"] for match in matches)})
            for mentions, matches in results
        ],
        "score": [
            max(
                [
                    MENTION_CONFIDENCE * bool(mentions),
                    *(match["score"] for match in matches),
                ]
            )
            for mentions, matches in results
        ],
        "matches": matches_by_text,
    }


def _compute_idf(
    docs: DataFrame, vocabulary: list[str], templates: Sequence[Template]
) -> np.ndarray:
    """Compute each word's inverse document frequency over all documents and the templates themselves."""

    def count_doc_frequencies(texts: Texts) -> np.ndarray:
        """Return each word's document frequency, with the total number of texts appended."""
        index = PositionalIndex(texts, vocabulary)
        word_text_pairs = np.unique(
            segment_ids(np.diff(index.bounds)) * len(texts)
            + index.places // TEXT_STRIDE
        )
        return np.append(
            np.bincount(word_text_pairs // len(texts), minlength=len(vocabulary)),
            len(texts),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            count_doc_frequencies(texts)
            for batch in batches
            for _, texts in iter_text_chunks(batch["text"])
        )
        total = sum(counts, np.zeros(len(vocabulary) + 1, np.int64))
        yield pa.record_batch(
            {"word": np.flatnonzero(total), "holders": total[total > 0]}
        )

    doc_counts = count_doc_frequencies(
        Texts.of([template.wording.encode() for template in templates])
    )
    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(clean_text().alias("text"))
        .mapInArrow(aggregate_partition, "word long, holders long")
    )
    for word_id, doc_count in partial_counts.groupBy("word").sum("holders").collect():
        doc_counts[word_id] += doc_count
    return np.log1p(doc_counts[-1] / np.maximum(doc_counts[:-1], 1))


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    least_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Annotate each text with the licences it declares or mentions.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the occurrences of ``BASE_PHRASES``.
    ``matches`` lists the templates whose IDF-weighted coverage reaches ``least_coverage``, with approximate word
    spans. ``labels`` is the sorted union of the labels from both. ``score`` is the best match's coverage times
    its ``certainty``, at least 0.5 if a base phrase occurs, and 0 if no licence is found.

    A null or empty text has no words, empty lists and null positions. Duplicate rows get identical results,
    other columns are preserved unless an output column replaces them, and an empty DataFrame produces no rows.
    """
    vocabulary = _build_vocabulary(templates)
    ids = {word: word_id for word_id, word in enumerate(vocabulary)}
    idf = _compute_idf(docs, vocabulary, templates)
    postings = [Posting(template, ids, idf, least_coverage) for template in templates]
    return annotate(docs, partial(_scan_licences, ids, postings), REPORT_SCHEMA)
