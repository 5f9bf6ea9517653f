"""Least squares with a few features: Spark aggregates the normal equations in one pass and NumPy solves them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

# Features are considered collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_ridge(
    df: DataFrame,
    features: Sequence[Column],
    target: Column,
    weight: Column | float = 1.0,
    penalty: float = 1.0,
) -> Column:
    """Fit a ridge regression and return a prediction expression for any DataFrame with the same features.

    Features must not be null. ``penalty`` shrinks the coefficients towards 0, so small samples give a
    conservative fit and empty input predicts 0.
    """
    terms, pairs = _alias_terms(features, target)
    sums = (
        df.select(lit(weight).alias("weight"), *terms)
        .agg(*(expr(f"sum(weight * {left} * {right})") for left, right in pairs))
        .first()
    )
    gram, moments = _build_normal_equations(sums, len(features))
    coefficients = np.linalg.solve(gram + penalty * np.eye(len(features)), moments)
    return sum(
        (
            feature * coefficient
            for feature, coefficient in zip(features, coefficients.tolist())
        ),
        lit(0.0),
    )


def fit_fixed_effects(
    df: DataFrame, group_col: str, features: Sequence[Column], target: Column
) -> tuple[list[float] | None, int]:
    """Fit a model with one intercept per group. Return the coefficients (None if not unique) and the row count.

    Fitting the intercepts is equivalent to demeaning within each group, so only per-group covariances
    are needed. Covariances involving a constant term are set to 0, since they are only rounding noise.
    """
    terms, pairs = _alias_terms(features, target)
    comoment_template = "if(min({0}) < max({0}) AND min({1}) < max({1}), covar_pop({0}, {1}) * count(*), 0) AS {0}_{1}"
    comoments = [expr(comoment_template.format(*pair)) for pair in pairs]
    group_stats_df = (
        df.select(group_col, *terms)
        .groupBy(group_col)
        .agg(count("*").alias("rows"), *comoments)
        .drop(group_col)
    )
    row_count, *sums = group_stats_df.groupBy().sum().first()
    gram, moments = _build_normal_equations(sums, len(features))
    scale = np.sqrt(np.diag(gram))
    if not scale.all():
        return None, row_count or 0
    correlation = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None, row_count
    return (np.linalg.solve(correlation, moments / scale) / scale).tolist(), row_count


def _alias_terms(
    features: Sequence[Column], target: Column
) -> tuple[list[Column], list[tuple[str, str]]]:
    terms = {
        f"x{index}": term.cast("double")
        for index, term in enumerate([*features, target])
    }
    return [term.alias(name) for name, term in terms.items()], list(
        combinations_with_replacement(terms, 2)
    )


def _build_normal_equations(
    sums: Sequence[float | None], num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((num_features + 1, num_features + 1))
    matrix[np.triu_indices(num_features + 1)] = [value or 0.0 for value in sums]
    matrix += np.triu(matrix, 1).T
    return matrix[:-1, :-1], matrix[:-1, -1]
