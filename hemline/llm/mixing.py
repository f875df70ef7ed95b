"""Mix sources to target weights using pivotal dependent rounding.

All documents in a source have the same, usually fractional, expected number of copies. Rounding each independently
would miss the target by a random amount. The pivotal method (Deville and Tillé, "Unequal Probability
Sampling Without Replacement Through a Splitting Method", 1998) instead pairs two fractions and transfers word
budget between them until one is 0 or 1. This preserves each document's expected copies and the pair's total word
count. Each node of a reduction tree leaves at most one residual fraction, which is paired at the next level.
"""

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hemline.llm.rows import repeat_rows, row_key, resample_rows
from hemline.llm.texts import WORD_PATTERN
from hemline.operators.joins import skew_safe_join
from hemline.operators.numbering import add_row_numbers
from hemline.scratch import materialise_to_parquet

BUDGET_SHARE = 1.5
MAX_COPIES = 2
FAN_IN = 1024
ROWS_PER_BATCH = 10_000


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code-point order with null last."""
    numbered = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate ``budget`` by weight, iteratively redistributing any excess over a source's capacity to the others."""
    capacity = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _apply_pivotal_step(first: dict, second: dict, random_value: float) -> None:
    """Transfer word budget between two documents until one fraction is 0 or 1, preserving both expected values."""
    total_words = (
        first["fraction"] * first["size"] + second["fraction"] * second["size"]
    )
    min_words = max(0.0, total_words - second["size"])
    max_words = min(first["size"], total_words)
    first_is_recipient = (
        random_value * (max_words - min_words)
        < first["fraction"] * first["size"] - min_words
    )
    recipient, donor = (first, second) if first_is_recipient else (second, first)
    allocated = min(recipient["size"], total_words)
    recipient["fraction"], donor["fraction"] = allocated / recipient["size"], min(
        1.0, (total_words - allocated) / donor["size"]
    )


def _round_node(rows: Iterable[dict], rng: random.Random) -> Iterator[dict]:
    """Round the rows of one tree node, leaving at most one fractional."""
    residual = None
    for row in rows:
        if not row["size"]:
            row["fraction"] = float(rng.random() < row["fraction"])
        elif residual and 0 < row["fraction"] < 1:
            _apply_pivotal_step(residual, row, rng.random())
            if not 0 < residual["fraction"] < 1:
                yield residual
                residual = None
        if 0 < row["fraction"] < 1:
            residual = row
        else:
            yield row
    if residual:
        yield residual


def _round_nodes(
    seed: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("source", "node"),
    )
    rounded = (
        row
        for node, rows in nodes
        for row in _round_node(rows, random.Random(f"{seed} {node}"))
    )
    while chunk := list(islice(rounded, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _round_fractions(rows: DataFrame, leaves: int, fan_in: int, seed: int) -> DataFrame:
    """Round by tree reduction from at most ``leaves`` nodes per source, leaving at most one residual per source.

    Large documents are paired first, so the residual tends to be a small document.
    """
    is_fractional = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    schema = rows.schema.toNullable()
    rounded_levels = []
    while True:
        sort_keys = ["source", "node", F.desc("size"), "ticket", "row_key"]
        round_level = partial(
            _round_nodes, f"{seed} {len(rounded_levels)}", to_arrow_schema(schema)
        )
        rows = materialise_to_parquet(
            rows.repartition("source", "node")
            .sortWithinPartitions(sort_keys)
            .mapInArrow(round_level, schema)
        )
        if leaves <= 1:
            return reduce(DataFrame.unionByName, rounded_levels, rows)
        rounded_levels.append(rows.where(~is_fractional))
        rows = rows.where(is_fractional).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        leaves = math.ceil(leaves / fan_in)


def _count_distinct_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Return each distinct row's ``row_key``, ``source``, ``size``, seeded hash (``ticket``) and count (``repeats``)."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    seeded_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    doc_stats = docs.select(
        row_key().alias("row_key"),
        "source",
        word_count.alias("size"),
        seeded_hash.alias("ticket"),
    )
    return materialise_to_parquet(
        doc_stats.groupBy(*doc_stats.columns).agg(F.count("*").alias("repeats"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to sample, given a ``weight`` for each ``source``.

    A budget of ``budget_share`` times the total word count is split by weight, with each source capped at
    ``max_copies`` times its own word count. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words), ``copies``, ``source`` and ``row_key``. A source's final residual is rounded to the nearest
    integer, so the source misses its target by at most half a document. A tree node holds about ``fan_in`` rows.

    Null is treated as a regular source. A source without a positive weight gets no budget, and multiple weights
    for one source are summed. Null and empty texts have size 0 and are rounded independently at random. Duplicate
    rows and rows without an id count as separate documents, and an empty DataFrame produces no rows. The result
    depends on ``seed`` but not on partitioning, row order or retries.
    """
    if fan_in < 2:
        raise ValueError("A node must join at least two rows")
    distinct_rows = _count_distinct_rows(docs, seed)
    totals = distinct_rows.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
        F.sum("repeats").alias("documents"),
    )
    weights = (
        weights.where(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialise_to_parquet(
        skew_safe_join(totals, weights, ["source"], nulls_match=True).fillna(
            {"weight": 0.0}
        )
    )
    total_words, max_doc_count = sources.agg(
        F.sum("source_size"), F.max("documents")
    ).first()
    sources = _allocate_budget(sources, budget_share * (total_words or 0), max_copies)

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Salt the hash for each duplicate of a row, otherwise all duplicates would be assigned to the same node.
    salted_hash = F.xxhash64("ticket", "turn")
    rows = repeat_rows(distinct_rows, "row_key", "repeats", "turn", distinct_rows)
    leaf_rows = skew_safe_join(rows, sources, ["source"], nulls_match=True).select(
        "row_key",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(sampling_rate).alias("whole"),
        (sampling_rate - F.floor(sampling_rate)).alias("fraction"),
        salted_hash.alias("ticket"),
        F.pmod(salted_hash, F.ceil(F.col("documents") / fan_in)).alias("node"),
    )
    rounded = _round_fractions(
        leaf_rows, math.ceil((max_doc_count or 0) / fan_in), fan_in, seed
    )
    copies = F.col("whole") + F.round("fraction").cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return rounded.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
        "row_key",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated as planned by ``plan_mix`` with these ``options``."""
    plan = plan_mix(docs, weights, **options)
    return resample_rows(
        docs, plan.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
