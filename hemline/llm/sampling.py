"""Deterministic, size-bounded sampling of whole texts for training classifiers.

Texts are sampled in hash order, so the sample is independent of ids, row order and partitioning, and duplicate
texts count once.
"""

from bisect import bisect_right
from itertools import accumulate, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.texts import clean_text

# Fixed cost added to each row's text size, so that a byte budget also bounds the row count.
ROW_OVERHEAD_BYTES = 64

# Hashes are bucketed into log-scale bands that narrow towards 0, giving about 2,000 bands for any corpus size.
BANDS_PER_DOUBLING = 32


def with_sample_keys(docs: DataFrame) -> DataFrame:
    """Add ``ticket``, the text's hash, and ``size``, the bytes it counts against the budget."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    size = F.octet_length("text") + ROW_OVERHEAD_BYTES
    return docs.withColumn("text", clean_text()).withColumns(
        {"ticket": text_hash, "size": size}
    )


def sample_filter(keyed_docs: DataFrame, max_bytes: int) -> Column:
    """Build a sampling predicate that splits ``max_bytes`` equally across ``label``, which must be low-cardinality.

    A label exceeds its budget only if its first hash band alone does. Rows with a null label are never sampled.
    """
    band = F.floor(F.log2(F.col("ticket") + 1.0) * BANDS_PER_DOUBLING)
    distinct_keys = keyed_docs.select("label", "ticket", "size").dropna().distinct()
    band_sizes = sorted(
        distinct_keys.groupBy("label", band.alias("band"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    bands_by_label = {
        label: list(bands) for label, bands in groupby(band_sizes, attrgetter("label"))
    }
    cutoffs = []
    for label, bands in bands_by_label.items():
        num_in_budget = bisect_right(
            list(accumulate(row.size for row in bands)), max_bytes / len(bands_by_label)
        )
        cutoffs += [F.lit(label), F.lit(bands[max(1, num_in_budget) - 1].band)]
    return band <= F.create_map(cutoffs)[F.col("label")] if cutoffs else F.lit(False)


def bounded_sample(
    docs: DataFrame, label: Column, max_bytes: int, *extra_cols: str
) -> DataFrame:
    """Sample distinct (``text``, ``label``) pairs within ``max_bytes``. Only these and ``extra_cols`` are shuffled."""
    keyed_docs = with_sample_keys(
        docs.select("text", label.alias("label"), *extra_cols)
    )
    return (
        keyed_docs.filter(sample_filter(keyed_docs, max_bytes))
        .dropDuplicates(["label", "ticket"])
        .drop("ticket", "size")
    )
