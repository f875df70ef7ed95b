"""Pipeline stages that turn raw documents into training tokens, and the runner that executes them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.mixing import assign_cyclic_weights, mix_sources
from hemline.llm.pieces import PieceModel, encode_pieces
from hemline.llm.pii import mask_personal_data
from hemline.llm.quality import drop_low_quality
from hemline.llm.queries import read_corpus_table
from hemline.llm.simhash import drop_near_duplicates
from hemline.scratch import materialise_to_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mask_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and count ``n_chars`` again. Every row stays; a null text keeps its count."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate each document, including its id, to match the cyclic source weights 3, 1, 2."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text, adding token ``ids``, their byte spans, ``n_tokens`` and a ``lossless`` round-trip flag."""
    encoded = encode_pieces(docs, PieceModel.load(), round_trip=True)
    summary = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded.withColumns(summary).drop("decoded")


def run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run ``stages`` in order on the documents in ``sf_dir``, materialising each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in stages:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs
