"""Skip-chain graph construction for a batch of texts (Sutton and McCallum, "Collective Segmentation and Labeling of
Distant Entities in Information Extraction", 2004).

Tokens are runs of letters and digits. A token with no uppercase letter or digit that is outside every pattern span
is fixed as non-PII, so it needs no node and only provides context. Chain edges connect adjacent nodes. Skip edges
connect all case-insensitive mentions of a token in a text to one hub mention, which keeps the edge count linear.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.llm.arrays import find, concat_ranges
from hemline.llm.crf import Graph
from hemline.llm.pii_patterns import PATTERNS, Span
from hemline.llm.texts import Texts, Words, is_alphanumeric

LABELS = ("ordinary", *PATTERNS, "name", "secret")

# Chain edges across a space or punctuation, skip edges between unobserved tokens, and skip edges into a pattern span.
(
    SPACED_CHAIN,
    JOINED_CHAIN,
    SAME_TOKEN,
    OTHER_CASE,
    WORD_IN_PATTERN,
    NUMBER_IN_PATTERN,
) = EDGE_KINDS = np.arange(6)

# Context cue words and gazetteers, in English, German, French and Spanish.
WORD_CLASSES = {
    "none": "",
    "title": "mr mrs ms dr prof sir madam herr frau monsieur madame mme señor señora sr sra",
    "greeting": "dear hi hello regards sincerely thanks cheers hallo lieber liebe bonjour hola",
    "naming": "name named author signed contact patient customer attn heiße nom appelle nombre llamo",
    "filler": "is was number me us at ist est",
    "phone": "phone tel telephone call fax mobile cell telefon téléphone teléfono",
    "card": "card visa mastercard amex kreditkarte tarjeta",
    "secret": "token password passwd secret key apikey bearer passwort contraseña",
    "citation": "commit sha sha1 sha256 md5 checksum hash order invoice isbn version page",
    "grammar": (
        "the a an and or but of in on to for with by from this that it he she we they you i as are be not "
        "der die das und ein eine le la les et des du un une el los las y que en de"
    ),
    "thing": "inc ltd street avenue university license team all everyone world service support united states new",
    "given name": (
        "alice amanda andrew angela anna anthony barbara brian carlos carmen carol charles charlotte christopher "
        "claire daniel david deborah elizabeth emily emma fatima françois george giulia helen isabel ivan jacques "
        "james jane javier jennifer jessica john jorge joseph josé juan julia jürgen karen kevin klaus laura linda "
        "lisa lucía luis margaret maria marie mary maría matthew michael michelle miguel mohammed monika nancy "
        "nathalie nicolas olga olivia pablo patricia paul pedro peter petra pierre priya rebecca richard robert "
        "sabine sandra sarah sophie stefan steven susan thomas ursula william wolfgang"
    ),
}
TITLE, FILLER = (list(WORD_CLASSES).index(name) for name in ("title", "filler"))
CUE_WINDOW = 3

# A token's shape is the first of these patterns that matches the whole token.
SHAPES = {
    "lower": r"[^\p{Lu}\p{N}]+",
    "capitalised": r"\p{Lu}[^\p{Lu}\p{N}]+",
    "initial": r"\p{Lu}",
    "capitals": r"\p{Lu}+",
    "mixed case": r"\P{N}+",
    **{
        f"{size} digits": rf"\p{{N}}{{{size}}}"
        for size in ("1", "2", "3", "4", "5,8", "9,12", "13,19", "20,")
    },
    "access key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "short code": r".{1,7}",
    "code": r".{8,19}",
    "long code": r".+",
}
NO_SHAPE = len(SHAPES)
ACCESS_KEY = list(SHAPES).index("access key")
IS_NUMBER = np.array([name.endswith("digits") for name in SHAPES])

# A gap between tokens is classified by the punctuation and spacing in its last GAP_BYTES; later entries take priority.
GAP_MARKS = (b" \t\r\n\"'", b"", b",;", b"()", b"-", b".", b"!?", b":", b"=")
NO_MARK, OTHER_MARK, COMMA, BRACKET, DASH, POINT, EXCLAMATION, COLON, EQUALS = range(
    len(GAP_MARKS)
)
TIGHT, SPACED, NEW_LINE = SPACINGS = range(3)
GAP_BYTES = 4
GAP_KINDS = len(GAP_MARKS) * len(SPACINGS)
MIN_SKIP_BYTES = 3

# Each feature template crosses a token's shape with these (property, relative position) pairs. A token's gap is
# the one preceding it. Shared features are weighted by 1 / the token's mention count; cue features get full weight.
SHARED_FEATURES = (
    (),
    (("class", 0),),
    (("class", 1),),
    (("also lower", 0),),
    (("gap", 0),),
    (("gap", 1),),
    (("shape", -1), ("gap", 0)),
    (("shape", 1), ("gap", 1)),
    (("shape", -1), ("shape", 1)),
    (("shape", -2), ("shape", -1)),
    (("shape", 1), ("shape", 2)),
)
CUE_FEATURES = (
    (("cue", 0),),
    (("cue", 0), ("gap", 0)),
    (("cue", 0), ("class", 0)),
    (("cue", 0), ("also lower", 0)),
    (("cue", -1), ("shape", -1)),
)
PROPERTY_SIZES = {
    "shape": NO_SHAPE + 1,
    "class": len(WORD_CLASSES),
    "cue": len(WORD_CLASSES),
    "gap": GAP_KINDS,
    "also lower": 2,
}
FEATURE_OFFSETS = np.cumsum(
    [
        0,
        *(
            NO_SHAPE * math.prod(PROPERTY_SIZES[name] for name, _ in template)
            for template in SHARED_FEATURES + CUE_FEATURES
        ),
    ]
)


@dataclass(frozen=True)
class TokenGraph:
    """A CRF graph where node ``n`` is word ``nodes[n]``; ``chained[n]`` flags a chain edge to the previous node."""

    graph: Graph
    words: Words
    nodes: np.ndarray
    chained: np.ndarray


def label_tokens(
    texts: Texts, words: Words, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return, for each token, the label of an overlapping byte span in ``spans``, or -1 if there is none."""
    flat_spans = [
        (LABELS.index(kind), text_start + start, text_start + end)
        for text_start, text_spans in zip(texts.bounds.tolist(), spans)
        for kind, start, end in text_spans
    ]
    kinds, starts, ends = np.array(flat_spans, np.int64).reshape(-1, 3).T
    first_tokens = np.searchsorted(words.ends, starts, "right")
    token_counts = np.searchsorted(words.starts, ends) - first_tokens
    labels = np.full(len(words.ids), -1)
    labels[concat_ranges(first_tokens, token_counts)] = np.repeat(kinds, token_counts)
    return labels


def _classify_shapes(vocabulary: pa.Array) -> np.ndarray:
    shapes = np.zeros(len(vocabulary), np.int64)
    is_lower_alpha = pc.and_(pc.utf8_is_lower(vocabulary), pc.utf8_is_alpha(vocabulary))
    unclassified = np.flatnonzero(~is_lower_alpha.to_numpy(zero_copy_only=False))
    # Try the access key pattern first, because a key with no digits would also match the all-uppercase shape.
    for shape, pattern in sorted(
        enumerate(SHAPES.values()), key=lambda entry: entry[0] != ACCESS_KEY
    ):
        is_match = pc.match_substring_regex(
            vocabulary.take(unclassified), f"^{pattern}$"
        ).to_numpy(zero_copy_only=False)
        shapes[unclassified[is_match]], unclassified = shape, unclassified[~is_match]
    return shapes


def _classify_words(lowercase_words: pa.Array) -> np.ndarray:
    class_by_word = {
        word: class_id
        for class_id, words in enumerate(WORD_CLASSES.values())
        for word in words.split()
    }
    indices = (
        pc.index_in(
            lowercase_words, pa.array(list(class_by_word), lowercase_words.type)
        )
        .fill_null(-1)
        .to_numpy()
    )
    return np.array([*class_by_word.values(), 0])[indices]


def _classify_gaps(
    texts: Texts, words: Words, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Classify the punctuation and spacing before each of ``tokens``. A text boundary counts as a newline."""
    mark_by_byte = np.full(256, OTHER_MARK)
    spacing_by_byte = np.full(256, TIGHT)
    for mark_id, mark_bytes in enumerate(GAP_MARKS):
        mark_by_byte[list(mark_bytes)] = mark_id
    spacing_by_byte[list(b" \t")], spacing_by_byte[list(b"\r\n")] = SPACED, NEW_LINE
    starts = words.ends.take(tokens - 1, mode="clip")
    ends = words.starts.take(tokens, mode="clip")
    positions = np.maximum(ends - np.arange(1, GAP_BYTES + 1)[:, None], starts)
    trailing_bytes = np.frombuffer(texts.data, np.uint8).take(positions, mode="clip")
    at_boundary = np.isin(tokens, words.bounds)
    return np.where(
        at_boundary, NO_MARK, mark_by_byte[trailing_bytes].max(axis=0)
    ), np.where(at_boundary, NEW_LINE, spacing_by_byte[trailing_bytes].max(axis=0))


def _values_at_offset(
    words: Words, tokens: np.ndarray, offset: int, values: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the value at ``offset`` from each of ``tokens``, or ``fill_value`` if that is outside the token's text."""
    neighbours = tokens + offset
    text_indices = words.owners[tokens]
    in_bounds = (words.bounds[text_indices] <= neighbours) & (
        neighbours < words.bounds[text_indices + 1]
    )
    return np.where(in_bounds, values.take(neighbours, mode="clip"), fill_value)


def _find_cues(
    texts: Texts, words: Words, nodes: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the class of the cue word preceding each node in the same sentence, skipping filler words."""
    cues = np.zeros(len(nodes), np.int64)
    pending = np.arange(len(nodes))
    for distance in range(1, CUE_WINDOW + 1):
        prev_classes = _values_at_offset(words, nodes[pending], -distance, classes, 0)
        pending = pending[prev_classes > 0]
        prev_classes = prev_classes[prev_classes > 0]
        mark = _classify_gaps(texts, words, nodes[pending] - distance + 1)[0]
        same_sentence = (mark != EXCLAMATION) & (
            (mark != POINT) | (prev_classes == TITLE)
        )
        cues[pending] = prev_classes * (same_sentence & (prev_classes != FILLER))
        pending = pending[same_sentence & (prev_classes == FILLER)]
    return cues


def _build_features(
    properties: dict[tuple[str, int], np.ndarray], mention_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = []
    for feature_offset, template in zip(
        FEATURE_OFFSETS, SHARED_FEATURES + CUE_FEATURES
    ):
        feature_idx = properties["shape", 0]
        for name, offset in template:
            feature_idx = feature_idx * PROPERTY_SIZES[name] + properties[name, offset]
        features.append(feature_offset + feature_idx)
    values = [mention_weights] * len(SHARED_FEATURES) + [
        properties[template[0]] > 0 for template in CUE_FEATURES
    ]
    return np.array(features), np.array(values, np.float32)


def _extract_email_domains(
    texts: Texts, known_spans: Sequence[Sequence[Span]]
) -> list[list[Span]]:
    return [
        [
            span._replace(start=text.index(b"@", span.start))
            for span in spans
            if span.kind == "email"
        ]
        for text, spans in zip(texts, known_spans)
    ]


def _group_mentions(
    keys: np.ndarray, is_unobserved: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each node, the first unobserved node with the same key and the number of such nodes."""
    unobserved_first = np.argsort(~is_unobserved, kind="stable")
    unique_keys, first_indices = np.unique(keys[unobserved_first], return_index=True)
    group_ids = np.searchsorted(unique_keys, keys)
    return (
        unobserved_first[first_indices][group_ids],
        np.bincount(group_ids, is_unobserved)[group_ids],
    )


def build_graph(texts: Texts, known_spans: Sequence[Sequence[Span]]) -> TokenGraph:
    """Build one graph for all texts, treating tokens in ``known_spans`` (byte offsets) as observed."""
    words = texts.words(texts.characters_where(is_alphanumeric))
    lowercase_vocab = pc.utf8_lower(words.vocabulary).dictionary_encode()
    lowercase_ids = lowercase_vocab.indices.to_numpy()[words.ids]
    shapes = _classify_shapes(words.vocabulary)[words.ids]
    classes = _classify_words(lowercase_vocab.dictionary)[lowercase_ids]
    observed = label_tokens(texts, words, known_spans)
    keys = words.owners * len(lowercase_vocab.dictionary) + lowercase_ids
    is_node = (shapes > 0) | (observed >= 0)
    nodes = np.flatnonzero(is_node)
    node_ids = np.arange(len(nodes))
    is_unobserved = observed[nodes] < 0

    properties = {
        ("shape", offset): _values_at_offset(words, nodes, offset, shapes, NO_SHAPE)
        for offset in range(-2, 3)
    }
    properties["cue", 0] = _find_cues(texts, words, nodes, classes)
    properties["also lower", 0] = find(np.sort(keys[~is_node]), keys[nodes]) >= 0
    for offset in (1, 0):
        mark, spacing = _classify_gaps(texts, words, nodes + offset)
        properties["gap", offset] = mark * len(SPACINGS) + spacing
        properties["class", offset] = _values_at_offset(
            words, nodes, offset, classes, 0
        )

    # An entity can continue across a plain space, a bracket, or punctuation that is not followed by a space.
    can_continue = (spacing == TIGHT) | (
        (spacing == SPACED) & np.isin(mark, (NO_MARK, BRACKET))
    )
    chained = (
        (np.diff(nodes, prepend=-2) == 1)
        & can_continue
        & is_unobserved
        & np.roll(is_unobserved, 1)
    )
    properties["cue", -1] = chained * np.roll(properties["cue", 0], 1)
    chain_targets = np.flatnonzero(chained)
    chain_kinds = np.where(spacing[chain_targets] == TIGHT, JOINED_CHAIN, SPACED_CHAIN)

    # Very short tokens repeat by chance, and domains and common words in an email address do not identify a person.
    is_generic = (
        label_tokens(texts, words, _extract_email_domains(texts, known_spans))[nodes]
        >= 0
    ) | properties["also lower", 0]
    is_linkable = (words.ends[nodes] - words.starts[nodes] >= MIN_SKIP_BYTES) & (
        is_unobserved | ~is_generic
    )
    hubs, unobserved_counts = _group_mentions(
        np.where(is_linkable, keys[nodes], -1 - node_ids), is_unobserved
    )
    skip_targets = np.flatnonzero((hubs != node_ids) & (unobserved_counts > 0))
    unobserved_edge_kinds = np.where(
        words.ids[nodes[skip_targets]] == words.ids[nodes[hubs[skip_targets]]],
        SAME_TOKEN,
        OTHER_CASE,
    )
    pattern_edge_kinds = np.where(
        IS_NUMBER[shapes[nodes[skip_targets]]], NUMBER_IN_PATTERN, WORD_IN_PATTERN
    )
    skip_kinds = np.where(
        is_unobserved[skip_targets], unobserved_edge_kinds, pattern_edge_kinds
    )

    edges = (
        np.append(chain_targets - 1, hubs[skip_targets]),
        np.append(chain_targets, skip_targets),
        np.append(chain_kinds, skip_kinds),
    )
    graph = Graph(
        *_build_features(properties, 1 / np.maximum(unobserved_counts, 1)),
        observed[nodes],
        *edges,
    )
    return TokenGraph(graph, words, nodes, chained)
