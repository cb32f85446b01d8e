"""Single-pass ordinary least squares regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from barmill.functions.formulas import literal

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """Result of a least squares fit.

    `weights` maps "intercept" and each feature to its coefficient, or is None if the fit is not unique.
    """

    n_examples: int
    weights: dict[str, float] | None = None
    r_squared: float | None = None


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], target: str
) -> LinearFit:
    """Fit a linear model with an intercept.

    Spark aggregates the covariances, leaving a small linear system to solve on the driver. Unlike a
    general solver, this returns no weights for collinear features instead of picking one solution.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(columns, 2))
    n, means, has_variance, upper_triangle = examples.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({x}, {y})' for x, y in pairs)})",
    ).collect()[0]
    if n <= len(features) or not all(has_variance[:-1]):
        return LinearFit(n)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return LinearFit(n)

    target_covariance = covariance[:-1, -1]
    slopes = np.linalg.solve(correlation, target_covariance / stddevs) / stddevs
    intercept = float(means[-1] - slopes @ means[:-1])
    r_squared = (
        float(slopes @ target_covariance / covariance[-1, -1])
        if has_variance[-1]
        else None
    )
    weights = {
        "intercept": intercept,
        **dict(zip(features, slopes.tolist(), strict=True)),
    }
    return LinearFit(n, weights, r_squared)


def linear_score_sql(weights: dict[str, float]) -> str:
    """Return SQL for the intercept plus the weighted sum of the feature columns."""
    terms = (
        literal(weight) if term == "intercept" else f"{literal(weight)} * {term}"
        for term, weight in weights.items()
    )
    return f"({' + '.join(terms)})"
