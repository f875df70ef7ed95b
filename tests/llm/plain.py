"""Brute-force Python reference implementations of the operators' exact computations, written for clarity."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import combinations

from xxhash import xxh64_intdigest

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(LOWER_ASCII)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fingerprint(text: str | None) -> int:
    doc_words = words(lowered(text))
    shingles = [
        " ".join(doc_words[start : start + 3])
        for start in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    bits = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(shingles)] for column in bits), 2
    )


def find_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    groups = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {key: min(group) for key, group in groups.items()}


def compute_licence_metrics(text: str | None) -> tuple:
    doc_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    positions = range(len(doc_words))
    matches = {
        i: label
        for label, phrase in phrases.items()
        for i in positions
        if doc_words[i : i + len(phrase)] == phrase
    }
    return (
        len(doc_words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        ",".join(sorted({*matches.values()})),
    )


def tokens(text: str | None) -> list[str | None]:
    return [*words(lowered(text)), None]


def compute_unigram_metrics(text: str | None, counts: Counter) -> tuple:
    doc_tokens, total = tokens(text), counts.total()
    score = math.fsum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1))
        for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), total, score


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]


def _is_valid_match(pii_type: str, matched_text: str) -> bool:
    digits = [int(character) for character in matched_text if character.isdigit()]
    luhn_digits = [
        digit * 2 - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(reversed(digits))
    ]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if pii_type == "card":
        return 13 <= len(digits) <= 19 and not sum(luhn_digits) % 10
    return pii_type == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        ("email", "@"): r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        ("ip", "."): r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        ("card", ""): r"[0-9]([\x20-]?[0-9])+",
        ("phone", "+"): r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return [
        (pii_type, *match.span())
        for (pii_type, required_char), pattern in patterns.items()
        if text and required_char in text
        for match in re.finditer(pattern, text)
        if _is_valid_match(pii_type, match[0])
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    counts = (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        repeated_words,
        len(doc_words) < 50 or 100 * repeated_words > 50 * len(doc_words),
    )
