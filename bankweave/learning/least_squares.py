"""Ordinary least squares in a single aggregation. Unlike MLlib's solver, it reports when no unique solution exists."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

# A standard deviation this small relative to the mean is floating-point noise in a constant column.
RELATIVE_TOLERANCE = 1e-13
_COLLINEARITY_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """A fitted linear model. If ``unique`` is false, it is the minimum-norm solution on standardized predictors."""

    observations: int
    intercept: float
    coefficients: dict[str, float]
    unique: bool
    r_squared: float | None

    def prediction(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> LinearFit:
    """Fit an unweighted, unregularized linear model with an intercept.

    Only the row count, means and covariances are collected to the driver.
    """
    columns = [*predictors, target]
    covariances = array(
        *(covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
    )
    count, means, upper_triangle = df.agg(
        F.count("*"), array(*map(avg, columns)), covariances
    ).first()
    if not count:
        return LinearFit(0, 0.0, dict.fromkeys(predictors, 0.0), False, None)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = covariance.T[
        np.triu_indices(len(columns))
    ] = upper_triangle
    stddev = np.sqrt(covariance.diagonal().clip(min=0))
    has_variance = stddev > RELATIVE_TOLERANCE * np.abs(means)
    scale = np.where(has_variance, stddev, np.inf)
    correlation = covariance / np.outer(scale, scale)

    standardized, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], rcond=_COLLINEARITY_TOLERANCE
    )
    weights = standardized * stddev[-1] / scale[:-1]
    return LinearFit(
        observations=count,
        intercept=float(means[-1] - weights @ means[:-1]),
        coefficients=dict(zip(predictors, weights.tolist())),
        unique=bool(rank == len(predictors) < count),
        r_squared=(
            float(standardized @ correlation[:-1, -1]) if has_variance[-1] else None
        ),
    )
