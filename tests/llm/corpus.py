"""Small test corpora. All texts, names, addresses, numbers and keys are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ta ko ri mu sen pa lo ni vek a".split(),
    "bb": "sch ung ei ber zu lich ä der pf en".split(),
    "cc": "да ко ри му сен па ло ни век я".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "a b c a b c\na b c\n\n \n \na b c",
    "ÀÉ İ ß ǅ no\xa0break em\x1cfield\x85next",
    "😀 𠀀𠀁 é \x00 nul ▁mark ▁▁ <s> </s> <unk> <0x41>",
    "12345 !!! 67",
    "́",
    "  leading and trailing   ",
    "x" * 70_000,
    "7" * 20_000,
]


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng, parts = random.Random(f"{lang} {seed}"), []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        is_sentence_start = not parts or "." in parts[-1]
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])
        parts.append((word.title() if is_sentence_start else word) + separator)
    return "".join(parts).strip()


def documents(rows: Iterable[str | None | dict]) -> pa.Table:
    """Build a documents table from texts or dicts, using defaults for missing columns. IDs start at 0."""
    records = [row if isinstance(row, dict) else {"text": row} for row in rows]
    with_defaults = [
        {"doc_id": doc_id, "lang": "aa", "source": "web"} | record
        for doc_id, record in enumerate(records)
    ]
    return pa.Table.from_pylist(
        [row | {"n_chars": len(row["text"] or "")} for row in with_defaults], DOCUMENTS
    )


def make_edge_case_documents() -> pa.Table:
    """Build valid texts in three languages, edge cases, nulls, duplicates and a text exceeding a task's chunk size."""
    valid_docs = [
        {
            "text": prose(seed, lang=lang),
            "lang": lang if seed % 9 else None,
            "source": [None, "a", "B", "é"][seed % 4],
        }
        for lang in SYLLABLES
        for seed in range(20)
    ]
    licence_and_pii_texts = [
        prose(1)
        + " MIT license, Apache-LICENSE; general\npublic_license mit licenseé mit mit license",
        prose(2)
        + " é😀 ada@mail.example.org 10.0.0.255 4111 1111 1111 1111 or +1 (415) 555-0132.",
    ]
    return documents(
        [
            *EDGE_CASE_TEXTS,
            *valid_docs,
            *licence_and_pii_texts,
            prose(3),
            prose(3).upper(),
            prose(99, 200_000),
        ]
    )
