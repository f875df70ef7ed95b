"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", STOC 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before comparison, so a large group
of duplicates costs the same as a single document.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hemline.llm.hamming import build_hamming_edges
from hemline.llm.rows import row_key, resample_rows
from hemline.llm.texts import Texts, annotate
from hemline.operators.components import connected_components
from hemline.operators.joins import skew_safe_join
from hemline.scratch import materialise_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_compute_fingerprints = 42  # XXH64 seed


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_compute_fingerprints)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return bit_counts > len(hashes) // 2


def _fingerprints(shingle_words: int, texts: Texts) -> dict:
    return {
        "fingerprint": np.packbits(
            [_majority_bits(text, shingle_words) for text in texts]
        ).view("<i8")
    }


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` forms a
    single shingle, tied bits are 0, and a null or blank text has fingerprint 0.
    """
    return annotate(docs, partial(_fingerprints, shingle_words), "fingerprint long")


def _cluster_fingerprints(
    fingerprints: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Return one row per distinct ``fingerprint``, with its minimum ``id_col`` and its cluster label in ``group``."""
    deduped = materialise_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias(id_col))
    )
    components = connected_components(
        build_hamming_edges(deduped, max_distance), "fingerprint"
    )
    group = F.coalesce("component", "fingerprint").alias("group")
    return deduped.join(components, "fingerprint", "left").select(
        "fingerprint", id_col, group
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked transitively. All null and blank texts
    share a group. Rows with a null id are linked as usual but never supply the ``component_id``, which is
    null if the whole group has null ids. Duplicate rows are preserved, other columns are dropped, and
    empty input returns no rows.
    """
    fingerprints = materialise_to_parquet(
        add_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    clusters = _cluster_fingerprints(fingerprints, "doc_id", max_distance)
    component_ids = clusters.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component_lookup = skew_safe_join(clusters, component_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    return skew_safe_join(fingerprints, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the whole row.
    """
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    fingerprints = add_fingerprints(keyed_docs, shingle_words).drop("text")
    first_rows = (
        _cluster_fingerprints(fingerprints, "row_key", max_distance)
        .groupBy("group")
        .agg(F.min("row_key").alias("row_key"))
    )
    return resample_rows(docs, first_rows.withColumn("copies", F.lit(1)))
