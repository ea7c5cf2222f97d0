"""Computes minimum covariance determinant (MCD) estimates for many groups at once, without sampling.

The MCD estimate is the mean and covariance of the subset of a group's points whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, Technometrics 1999) from two deterministic
initial estimates: select the points with the smallest Mahalanobis distance under the current estimate, refit, and
repeat until the determinant stops decreasing.

Each step is one aggregation. Points are pre-aggregated into narrow distance bins before the shuffle, and the refit sums
the nearest bins, so no task holds a group's points in memory. As in the regularized estimator of Boudt et al. (2020), a
fixed diagonal is added to the covariance, which keeps it invertible when most points have identical values.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    log2,
    sort_array,
    struct,
)

from bankweave.llm.arrays import lengths_to_bounds, bounds_to_segment_ids
from bankweave.llm.tasks import struct_array
from bankweave.operators.fields import union_sources
from bankweave.operators.joins import join_lookup
from bankweave.workspace import store

_ESTIMATE_DDL = (
    "struct<log_determinant: double, center: array<double>, whitening: array<double>>"
)
_BINS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.002


def fit_mcd(
    points: DataFrame, tolerances: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Return the MCD ``estimate`` for each ``group`` in a materialized table of ``group`` and ``vector``.

    ``tolerances`` gives the minimum standard deviation of each dimension, and ``support_fraction`` is the fraction of
    points to fit.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("the support must be at least a half and less than one")
    dimensions = len(tolerances)
    moments = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    moments += [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*np.tril_indices(dimensions))
    ]
    moment_sums = expr(f"array({', '.join(f'sum({moment})' for moment in moments)})")
    distance_bin = floor(_BINS_PER_DOUBLING * log2(1 + squared_distance(dimensions)))
    refit_udf = arrow_udf(
        lambda bins: _refit(bins, np.array(tolerances), support_fraction), _ESTIMATE_DDL
    )

    candidates = store(_starts(points, tolerances), moving=count_if("moving"))
    history = []
    while candidates.measures["moving"]:
        history.append(candidates.table)
        refitted_df = (
            join_lookup(
                points,
                candidates._replace(table=candidates.table.filter("moving")),
                ["group"],
            )
            .groupBy(
                "group",
                "start",
                col("estimate.log_determinant").alias("before"),
                distance_bin.alias("bin"),
            )
            .agg(moment_sums.alias("sums"))
            .groupBy("group", "start", "before")
            .agg(sort_array(collect_list(struct("bin", "sums")))["sums"].alias("bins"))
            .withColumn("estimate", refit_udf("bins"))
            .selectExpr(
                "group",
                "start",
                "estimate",
                f"estimate.log_determinant < before - {_CONVERGENCE_TOLERANCE} AS moving",
            )
        )
        candidates = store(refitted_df, moving=count_if("moving"))
    return (
        union_sources(*history, candidates.table)
        .groupBy("group")
        .agg(F.min("estimate").alias("estimate"))
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of the ``vector`` column under the ``estimate`` column."""
    terms = [
        [
            f"estimate.whitening[{i * dimensions + j}] * (vector[{j}] - estimate.center[{j}])"
            for j in range(i + 1)
        ]
        for i in range(dimensions)
    ]
    return expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in terms))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 50))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _starts(points: DataFrame, tolerances: Sequence[float]) -> DataFrame:
    """Return two initial estimates per group: median with interquartile range, and mean with standard deviation.

    Quartiles are computed on values rounded to a grid, which keeps the aggregation state small and the result
    independent of partitioning.
    """
    axes = range(len(tolerances))
    agg_templates = {
        "mean": "avg(vector[{axis}])",
        "deviation": "stddev_pop(vector[{axis}])",
        "quartiles": "percentile(rint(vector[{axis}] / {grid}D) * {grid}D, array(0.25, 0.5, 0.75))",
    }
    group_stats_df = points.groupBy("group").agg(
        *(
            expr(template.format(axis=axis, grid=tolerances[axis] / 4)).alias(
                f"{name}_{axis}"
            )
            for name, template in agg_templates.items()
            for axis in axes
        )
    )

    def build_estimate_sql(center: str, spread: str) -> str:
        scales = (
            f"1 / hypot({spread.format(i)}, {tolerances[i]})" if i == j else "0D"
            for i in axes
            for j in axes
        )
        centers = ", ".join(map(center.format, axes))
        return f"CAST(struct(double('Infinity'), array({centers}), array({', '.join(scales)})) AS {_ESTIMATE_DDL})"

    robust_sql = build_estimate_sql(
        "quartiles_{0}[1]", "(quartiles_{0}[2] - quartiles_{0}[0]) / 1.349"
    )
    classical_sql = build_estimate_sql("mean_{0}", "deviation_{0}")
    return group_stats_df.selectExpr(
        "group",
        f"posexplode(array({robust_sql}, {classical_sql})) AS (start, estimate)",
        "true AS moving",
    )


def _refit(bins: pa.Array, tolerances: np.ndarray, support_fraction: float) -> pa.Array:
    """Fit one estimate per list of bins, which must be sorted by ascending distance.

    The bin that crosses the support cutoff is weighted proportionally.
    """
    dimensions = len(tolerances)
    bounds = lengths_to_bounds(bins.value_lengths().to_numpy())
    moment_sums = bins.flatten().flatten().to_numpy().reshape(bounds[-1], -1)
    candidate_ids = bounds_to_segment_ids(bounds)
    cumulative_counts = lengths_to_bounds(moment_sums[:, 0])
    remaining_support = support_fraction * np.diff(cumulative_counts[bounds])[
        candidate_ids
    ] - (cumulative_counts[:-1] - cumulative_counts[bounds[candidate_ids]])
    totals = np.add.reduceat(
        moment_sums * np.clip(remaining_support / moment_sums[:, 0], 0, 1)[:, None],
        bounds[:-1],
    )
    centers, second_moments = np.hsplit(totals[:, 1:] / totals[:, :1], [dimensions])

    rows, columns = np.tril_indices(dimensions)
    covariances = np.empty((len(bins), dimensions, dimensions))
    covariances[:, rows, columns] = covariances[:, columns, rows] = (
        second_moments - centers[:, rows] * centers[:, columns]
    )
    # Trimming shrinks the covariance of normally distributed data by a known factor, so correct for it.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    covariances = consistency_factor * covariances + np.diag(tolerances**2)
    return struct_array(
        log_determinant=np.linalg.slogdet(covariances).logabsdet,
        center=list(centers),
        whitening=list(
            np.linalg.inv(np.linalg.cholesky(covariances)).reshape(len(bins), -1)
        ),
    )
