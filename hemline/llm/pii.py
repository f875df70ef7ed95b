"""Finding and masking personal data with a skip-chain conditional random field.

Patterns find what its form gives away. Their spans enter the field as observed labels, and the field adds names,
secrets, and phone and card numbers that only their context gives away. Repeated and similar tokens are tied
together, so a name that is introduced once is also found where it later stands without any cue.
"""

from collections.abc import Iterable, Sequence
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.llm.crf import Potentials, fit_potentials, compute_marginals
from hemline.llm.pii_examples import generate_synthetic_examples
from hemline.llm.pii_graph import (
    EDGE_KINDS,
    FEATURE_OFFSETS,
    LABELS,
    WORD_IN_PATTERN,
    build_graph,
    label_tokens,
)
from hemline.llm.pii_patterns import (
    PREFILTER_BYTES,
    Span,
    find_adjacent_spans,
    find_pattern_spans,
)
from hemline.llm.sampling import bounded_sample
from hemline.llm.texts import Texts, annotate, temp_column_name

BUILT_IN_EXAMPLES = 900
SAMPLE_BYTES = 1 << 21

# Prior log odds that a token is not PII, and that both endpoints of each edge kind have the same label.
ORDINARY_LOG_ODDS = 7.0
AGREEMENT_LOG_ODDS = np.array([4, 5, 11, 11, 0, 0], np.float32)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def _fit_crf(examples: Iterable[tuple[bytes, Sequence[Span]]]) -> Potentials:
    encoded_texts, spans = zip(*examples)
    texts = Texts.of(encoded_texts)
    token_graph = build_graph(texts, _match_patterns(texts)[1])
    labels = np.maximum(
        label_tokens(texts, token_graph.words, spans)[token_graph.nodes], 0
    )
    unary = np.zeros((len(LABELS), FEATURE_OFFSETS[-1]), np.float32)
    unary[0, : FEATURE_OFFSETS[1]] = ORDINARY_LOG_ODDS
    prior = Potentials(
        unary, AGREEMENT_LOG_ODDS[:, None, None] * np.eye(len(LABELS), dtype=np.float32)
    )
    labels = np.where(
        token_graph.graph.observed < 0, labels, token_graph.graph.observed
    )
    return fit_potentials(
        token_graph.graph, labels, prior, EDGE_KINDS < WORD_IN_PATTERN
    )


@cache
def default_tagger() -> Potentials:
    """Return the tagger trained on the built-in examples. Training takes a few seconds and is cached per process."""
    return _fit_crf(generate_synthetic_examples(BUILT_IN_EXAMPLES))


def fit_tagger(labelled_df: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> Potentials:
    """Train a tagger on the built-in examples and up to ``sample_bytes`` of texts with fully annotated ``spans``."""
    examples = list(generate_synthetic_examples(BUILT_IN_EXAMPLES))
    for text, _, spans in sorted(
        bounded_sample(labelled_df, F.lit(0), sample_bytes, "spans").collect()
    ):
        byte_spans = [
            Span(kind, *(len(text[:offset].encode()) for offset in offsets))
            for kind, *offsets in spans or ()
        ]
        examples.append((text.encode(), byte_spans))
    return _fit_crf(examples)


def _match_patterns(texts: Texts) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's first-pass pattern spans, and those spans plus the ones from ``find_adjacent_spans``."""
    base_spans, known_spans = [], []
    for text, prefilter_hits in zip(
        texts, texts.count(texts.bytes_in(PREFILTER_BYTES))
    ):
        base_spans.append(find_pattern_spans(text) if prefilter_hits else [])
        known_spans.append(
            base_spans[-1] + find_adjacent_spans(text, base_spans[-1])
            if prefilter_hits
            else []
        )
    return base_spans, known_spans


def _find_byte_spans(
    tagger: Potentials, texts: Texts
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's first-pass pattern spans and all its detected spans, as byte offsets."""
    base_spans, known_spans = _match_patterns(texts)
    token_graph = build_graph(texts, known_spans)
    labels = np.where(
        token_graph.graph.observed < 0,
        compute_marginals(tagger, token_graph.graph).argmax(axis=0),
        0,
    )
    continues_span = token_graph.chained & (labels == np.roll(labels, 1))
    is_span_start = (labels > 0) & ~continues_span
    is_span_end = (labels > 0) & ~np.roll(continues_span, -1)
    spans = [list(text_spans) for text_spans in known_spans]
    for label, first_token, last_token in zip(
        labels[is_span_start],
        token_graph.nodes[is_span_start],
        token_graph.nodes[is_span_end],
    ):
        text_idx = token_graph.words.owners[first_token]
        start = token_graph.words.starts[first_token]
        end = token_graph.words.ends[last_token]
        text_start = texts.bounds[text_idx]
        start -= (
            start > text_start
            and texts.data[start - 1] == ord("(")
            and b")" in texts.data[start:end]
        )
        spans[text_idx].append(
            Span(LABELS[label], int(start - text_start), int(end - text_start))
        )
    return base_spans, [
        sorted(text_spans, key=lambda span: (LABELS.index(span.kind), span.start))
        for text_spans in spans
    ]


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[Span]:
    if not spans or text.isascii():
        return spans
    char_starts = np.flatnonzero(Texts.of([text]).character_starts())
    return [
        Span(kind, *np.searchsorted(char_starts, offsets).tolist())
        for kind, *offsets in spans
    ]


def _detect_pii(tagger: Potentials, texts: Texts) -> dict:
    spans_by_column = dict(
        zip(("base_spans", "spans"), _find_byte_spans(tagger, texts))
    )
    return {
        name: list(map(_to_code_point_spans, texts, spans))
        for name, spans in spans_by_column.items()
    }


def _mask_spans(text: bytes, spans: list[Span]) -> bytes | None:
    parts, pos = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]".encode()]
        pos = max(pos, end)
    return b"".join([*parts, text[pos:]]) if parts else None


def _mask_chunk(tagger: Potentials, texts: Texts) -> list[bytes | None]:
    """Return each text with its PII masked, or None if the text needs no masking."""
    return list(map(_mask_spans, texts, _find_byte_spans(tagger, texts)[1]))


def find_personal_data(docs: DataFrame, tagger: Potentials | None = None) -> DataFrame:
    """Detect PII and add ``base_spans`` (pattern matches) and ``spans`` (pattern matches plus tagger predictions).

    Each span has a ``kind`` from ``LABELS`` and a ``start`` and exclusive ``end`` in code points. Spans are sorted
    by kind and start, and spans from different patterns may overlap. Ties between labels resolve to non-PII.
    A null or empty text has no spans. Texts are processed independently, so duplicate rows get identical spans.
    Other columns are preserved unless a new column has the same name. Empty input returns no rows.
    """
    return annotate(
        docs,
        partial(_detect_pii, tagger or default_tagger()),
        f"base_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def mask_personal_data(docs: DataFrame, tagger: Potentials | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Texts without PII, including nulls, are unchanged.
    """
    tagger, masked_col = tagger or default_tagger(), temp_column_name()
    annotated_df = annotate(
        docs,
        lambda texts: {masked_col: _mask_chunk(tagger, texts)},
        f"{masked_col} string",
    )
    return annotated_df.withColumn("text", F.coalesce(masked_col, "text")).drop(
        masked_col
    )
