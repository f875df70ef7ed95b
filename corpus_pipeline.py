"""Training corpus pipeline: filter, deduplicate, mask PII, mix sources and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from hemline.llm.stages import (
    encode_texts,
    keep_one_per_group,
    keep_sound_texts,
    mask_texts,
    mix_to_weights,
    run_stages,
)

STAGES = [
    ("quality_rules", keep_sound_texts),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", mask_texts),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training corpus: one row per copy of a retained document, with masked text and token IDs.

    The first stage drops null and short texts, and the second removes duplicates. Other nulls and extra
    columns pass through, and empty input produces an empty corpus.
    """
    return run_stages(spark, sf_dir, STAGES)
