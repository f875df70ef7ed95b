"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.language_id import fit_language_profiles, identify_languages
from hemline.llm.language_model import fit_language_model, score_texts
from hemline.llm.licences import scan_licences
from hemline.llm.mixing import assign_cyclic_weights, plan_mix
from hemline.llm.pieces import PieceModel, encode_pieces
from hemline.llm.pii import find_personal_data
from hemline.llm.pii_patterns import PATTERNS
from hemline.llm.quality import judge_quality
from hemline.llm.simhash import near_duplicate_groups
from hemline.llm.top_k import quantise, top_inner_products
from hemline.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions or declares, with the positions of the best-known names."""
    scanned = scan_licences(read_corpus_table(spark, data_dir))
    label_cols = (
        F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    )
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *label_cols, "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model fitted on the corpus with one seventh held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.totals.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count for cyclic source weights 3, 1, 2 and a budget of 150% of all words."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    return plan_mix(docs, assign_cyclic_weights(docs)).drop("row_key")


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir), PieceModel.load(model_path), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans(kind: str) -> Column:
    return (
        F.size(F.filter("base_spans", lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what patterns find, and all spans as kind:start:end."""
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(_count_spans, PATTERNS),
        F.sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on the declared languages with one fifth held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    return judge_quality(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using weak supervision, with one third of the labels held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, quantised to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)
