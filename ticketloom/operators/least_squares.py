"""Ordinary least squares with group fixed effects (one intercept per group)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns

# Predictors are treated as collinear if their correlation matrix has a singular value below this.
_RANK_TOLERANCE = 1e-12


def slopes_within_groups(
    observations: DataFrame, outcome: str, predictors: Sequence[str], group_col: str
) -> tuple[list[float] | None, int]:
    """Return the predictors' slopes (None if there is no unique solution) and the observation count.

    Demeaning within each group eliminates the intercepts (Frisch-Waugh-Lovell), so a single pass
    yields a matrix whose size depends only on ``predictors``, not on the number of groups.
    """
    pairs = [
        (predictor, other)
        for predictor in predictors
        for other in (*predictors, outcome)
    ]
    scatter = {
        f"scatter_{i}": _centred_cross_product(*pair) for i, pair in enumerate(pairs)
    }
    count, *sums = (
        observations.groupBy(group_col)
        .agg(*aliased_columns(size="count(*)", **scatter))
        .agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in ("size", *scatter)}
            )
        )
        .first()
    )
    moments = np.reshape(sums, (len(predictors), -1))
    xtx, xty = moments[:, :-1], moments[:, -1]
    scale = np.sqrt(xtx.diagonal())
    if not scale.all():
        return None, count
    correlations = xtx / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlations, tol=_RANK_TOLERANCE) < len(predictors):
        return None, count
    return (np.linalg.solve(correlations, xty / scale) / scale).tolist(), count


def _centred_cross_product(a: str, b: str) -> str:
    """Build the SQL aggregate for the centred cross product of two columns.

    It is exactly 0 if either is constant, avoiding rounding error from merging partial aggregates.
    """
    return f"if(min({a}) = max({a}) OR min({b}) = max({b}), 0, covar_pop({a}, {b}) * count(*))"
