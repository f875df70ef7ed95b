"""Minimum-covariance-determinant estimates for many groups of any size.

The estimate is the mean and covariance of the tightest half of a group. Concentration steps find it: take the
half nearest to the current estimate, estimate again, and repeat while the determinant falls (Rousseeuw and
Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999).

No group is gathered or sampled. Each task sorts its vectors into narrow shells by distance and sums their
moments per shell; the group's innermost shells then make up the half.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.operators.joins import skew_safe_join
from hemline.scratch import materialise_to_parquet

SHELLS = 256
SHELLS_PER_DOUBLING = 16
BLOCK_SIZE = 1024

# A group is settled once a step lowers the logarithm of its determinant by less than this.
TOLERANCE = 0.01

ESTIMATE_SCHEMA = "group string, centre array<double>, whitener array<double>, log_determinant double, settled boolean"


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value below which ``share`` of a chi-square distribution lies, after Wilson and Hilferty."""
    return freedom * _wilson_hilferty_normal(freedom).inv_cdf(share) ** 3


def _wilson_hilferty_normal(freedom: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * freedom), math.sqrt(2 / (9 * freedom)))


class Estimate(NamedTuple):
    """A centre, and a matrix that turns deviations from it into independent ones of variance 1."""

    centre: np.ndarray
    whitener: np.ndarray
    log_determinant: float


@dataclass(frozen=True)
class Estimator:
    """The settings of the estimate, and its steps on arrays.

    ``least_spreads`` are added to every covariance as variances, so that it can be inverted even where most
    rows are copies or a statistic is constant. ``prior_rows`` imaginary rows at an anchor join every group,
    so a tiny group is judged by the anchor and a large one by itself.
    """

    least_spreads: Sequence[float]
    support: float = 0.5
    prior_rows: float = 4.0

    def start(self, anchor: np.ndarray) -> Estimate:
        """The estimate before any row is seen."""
        return Estimate(anchor, np.diag(1 / np.array(self.least_spreads)), math.inf)

    def shells(
        self, vectors: np.ndarray, anchor: np.ndarray, estimate: Estimate
    ) -> np.ndarray:
        """For each shell of distance, the sum of the outer products of ``[1, vector - anchor]``."""
        distances = np.square((vectors - estimate.centre) @ estimate.whitener.T).sum(
            axis=1
        )
        shell = np.minimum(
            np.log2(1 + distances) * SHELLS_PER_DOUBLING, SHELLS - 1
        ).astype(int)
        rows = np.column_stack([np.ones(len(vectors)), vectors - anchor])
        moments = np.zeros((SHELLS, rows.shape[1], rows.shape[1]))
        np.add.at(moments, shell, rows[:, :, None] * rows[:, None, :])
        return moments

    def concentrate(self, shells: np.ndarray, anchor: np.ndarray) -> Estimate:
        """The estimate from the innermost rows. Those of the last shell needed all count in part."""
        counts, size = shells[:, 0, 0], len(anchor)
        wanted = self.support * (counts.sum() + self.prior_rows) - self.prior_rows
        shares = np.clip(
            (wanted - (np.cumsum(counts) - counts)) / np.maximum(counts, 1), 0, 1
        )
        moments = np.tensordot(shares, shells, 1)
        moments /= moments[0, 0] + self.prior_rows
        shift = moments[0, 1:]
        # The inner part of a normal cloud is tighter than the whole by a known factor.
        edge = chi_square_quantile(self.support, size)
        widening = self.support / _wilson_hilferty_normal(size + 2).cdf(
            (edge / (size + 2)) ** (1 / 3)
        )
        covariance = widening * (moments[1:, 1:] - np.outer(shift, shift)) + np.diag(
            np.square(self.least_spreads)
        )
        root = np.linalg.cholesky(covariance)
        return Estimate(
            anchor + shift, np.linalg.inv(root), 2 * np.log(root.diagonal()).sum()
        )

    def settle(self, vectors: np.ndarray, anchor: np.ndarray) -> Estimate:
        """The estimate from which one more step settles a group that is at hand as a whole."""
        estimate = self.start(anchor)
        while True:
            following = self.concentrate(self.shells(vectors, anchor, estimate), anchor)
            if following.log_determinant > estimate.log_determinant - TOLERANCE:
                return estimate
            estimate = following


def _compute_shell_stats(
    estimator: Estimator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row of shells for each run of blocks of the same group."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for group, blocks in groupby(rows, lambda row: row["group"].as_py()):
        shells = 0
        for block in blocks:
            anchor = block["anchor"].values.to_numpy()
            vectors = block["vectors"].values.to_numpy().reshape(-1, len(anchor))
            if block["centre"].is_valid:
                whitener = block["whitener"].values.to_numpy().reshape(-1, len(anchor))
                estimate = Estimate(
                    block["centre"].values.to_numpy(),
                    whitener,
                    block["log_determinant"].as_py(),
                )
            elif block["blocks"].as_py() == 1:
                # The same steps as the following passes would take, without waiting for them.
                estimate = estimator.settle(vectors, anchor)
            else:
                estimate = estimator.start(anchor)
            shells += estimator.shells(vectors, anchor, estimate)
        row = {
            "group": group,
            "anchor": anchor,
            "before": estimate.log_determinant,
            "shells": shells.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _run_concentration_step(estimator: Estimator, blocks: DataFrame) -> DataFrame:
    """One concentration step for every group that has ``blocks``."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shells = 0
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shells += np.frombuffer(row["shells"].as_buffer())
        anchor = row["anchor"].values.to_numpy()
        estimate = estimator.concentrate(
            shells.reshape(SHELLS, len(anchor) + 1, -1), anchor
        )
        settled = bool(estimate.log_determinant > row["before"].as_py() - TOLERANCE)
        values = estimate._replace(whitener=estimate.whitener.ravel())._asdict()
        yield pa.RecordBatch.from_pylist(
            [{"group": row["group"].as_py(), **values, "settled": settled}]
        )

    columns = "group string, anchor array<double>, before double, shells binary"
    measured = blocks.sortWithinPartitions("group").mapInArrow(
        partial(_compute_shell_stats, estimator), columns
    )
    return measured.groupBy("group").applyInArrow(update, ESTIMATE_SCHEMA)


def fit_robust_estimates(
    rows: DataFrame, estimator: Estimator, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Each ``group``'s ``centre`` and ``whitener`` from all of its rows.

    ``rows`` have a non-null ``group``, the ``pool`` of groups whose medians are its anchor, a finite
    ``vector``, and a ``salt`` that spreads them evenly. ``block_size`` changes only cost.
    """
    medians = [
        F.median(F.round(F.col("vector")[axis], 3))
        for axis in range(len(estimator.least_spreads))
    ]
    anchors = rows.groupBy("pool").agg(F.array(*medians).alias("anchor"))
    sizes = rows.groupBy("group", "pool").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    groups = materialise_to_parquet(
        skew_safe_join(sizes, anchors, ["pool"]).drop("pool")
    )
    blocks = materialise_to_parquet(
        skew_safe_join(rows, groups, ["group"])
        .groupBy(*groups.columns, F.pmod("salt", "blocks").alias("block"))
        .agg(F.flatten(F.collect_list("vector")).alias("vectors"))
    )
    estimates = materialise_to_parquet(
        _run_concentration_step(
            estimator, blocks.withColumn("centre", F.lit(None).cast("array<double>"))
        )
    )
    while not (moving := estimates.filter(~F.col("settled"))).isEmpty():
        moved = _run_concentration_step(
            estimator, skew_safe_join(blocks, moving, ["group"], "inner")
        )
        estimates = materialise_to_parquet(
            estimates.filter("settled").unionByName(moved)
        )
    return estimates.select("group", "centre", "whitener")


def squared_distance(size: int) -> Column:
    """The squared Mahalanobis distance of a row's ``vector`` under its ``centre`` and triangular ``whitener``."""
    whitened = (
        " + ".join(
            f"whitener[{row * size + axis}] * (vector[{axis}] - centre[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(size)
    )
    return F.expr(" + ".join(f"pow({deviation}, 2)" for deviation in whitened))
