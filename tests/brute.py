"""Brute-force reference implementations, written from each method's definition. For small inputs only."""

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import read_pandas


def scored(data_dir: str, *required_cols: str) -> pd.DataFrame:
    """Join policies to the latest predictions, requiring finite, positive exposure, frequency and ``required_cols``."""
    predictions = read_pandas(data_dir, "predictions")
    latest_predictions = predictions[
        predictions.prediction_date == predictions.prediction_date.max()
    ]
    df = latest_predictions.merge(
        read_pandas(data_dir, "motor_policies"), on="policy_id"
    )
    values = df[["exposure_years", "freq_pred", *required_cols]]
    df = df[((values > 0) & np.isfinite(values)).all(axis=1)]
    return df.assign(expected=df.freq_pred * df.exposure_years)


def poisson_cdf(count: int, mean: float) -> float:
    """Return P(N <= count) for a Poisson distribution with the given mean."""
    return math.fsum(
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(count + 1)
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the recurrence on degrees of freedom."""
    half_stat, is_odd = statistic / 2, dof % 2
    terms = (
        math.exp(
            (k + is_odd / 2) * math.log(half_stat)
            - half_stat
            - math.lgamma(k + is_odd / 2 + 1)
        )
        for k in range(dof // 2)
    )
    return is_odd * math.erfc(math.sqrt(half_stat)) + math.fsum(terms)


def deviances(y: Sequence[float], mu: Sequence[float], power: float = 1) -> np.ndarray:
    """Compute Tweedie unit deviances."""
    y, mu = np.broadcast_arrays(np.asarray(y, float), np.asarray(mu, float))
    if power == 1:
        return 2 * (y * np.log(np.where(y > 0, y, 1) / np.where(y > 0, mu, 1)) - y + mu)
    if power == 2:
        return 2 * (y / mu - 1 - np.log(y / mu))
    return 2 * (
        y ** (2 - power) / (1 - power) / (2 - power)
        - y * mu ** (1 - power) / (1 - power)
        + mu ** (2 - power) / (2 - power)
    )


def build_design_matrix(
    df: pd.DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    interactions: Sequence = (),
) -> pd.DataFrame:
    """Build ``(feature, level)`` columns: intercept, dummies (first level dropped), numeric terms and interactions."""
    terms = {("intercept", "base"): np.ones(len(df))}
    for name in categorical_cols:
        levels = (
            df[name] if df[name].dtype == object else df[name].astype(int).astype(str)
        )
        terms |= {
            (name, level): (levels == level).to_numpy(float)
            for level in sorted(set(levels))[1:]
        }
    terms |= {(name, "continuous"): df[name].to_numpy(float) for name in numeric_cols}
    interaction_terms = {
        (f"{a}:{b}", f"{i}:{j}"): terms[a, i] * terms[b, j]
        for a, i in terms
        for b, j in terms
        if (a, b) in interactions
    }
    return pd.DataFrame(terms | interaction_terms)


class LinearFit(NamedTuple):
    """A generalised linear model fitted to individual rows."""

    coefficients: pd.Series
    errors: pd.Series
    mean: np.ndarray


def glm(
    design_matrix: pd.DataFrame,
    y: Sequence[float],
    power: float | None,
    weight=1.0,
    offset=0.0,
) -> LinearFit:
    """Fit a log-link Tweedie GLM by Fisher scoring, or a logistic regression if ``power`` is None."""
    x, y, weight, offset = (
        np.asarray(values, float) for values in (design_matrix, y, weight, offset)
    )
    mu = (y + y.mean()) / 2
    eta = np.log(mu) if power else np.log(mu / (1 - mu))
    for _ in range(40):
        dmu_deta = mu if power else mu * (1 - mu)
        variance = mu**power if power else dmu_deta
        sqrt_weight = np.sqrt(weight / variance) * dmu_deta
        beta = np.linalg.lstsq(
            x * sqrt_weight[:, None],
            sqrt_weight * (eta - offset + (y - mu) / dmu_deta),
            rcond=1e-13,
        )[0]
        eta = np.maximum(x @ beta + offset, -30)
        mu = np.exp(eta) if power else 1 / (1 + np.exp(-eta))
    dispersion = (
        np.sum(weight * (y - mu) ** 2 / variance) / (len(y) - len(beta))
        if power not in (1, None)
        else 1
    )
    std_errors = np.sqrt(
        dispersion * (np.linalg.pinv(x * sqrt_weight[:, None]) ** 2).sum(axis=1)
    )
    return LinearFit(
        pd.Series(beta, design_matrix.columns),
        pd.Series(std_errors, design_matrix.columns),
        mu,
    )


def fit_poisson_glm(
    df: pd.DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    interactions: Sequence = (),
) -> LinearFit:
    """Fit a Poisson claim count model with a log-exposure offset."""
    return glm(
        build_design_matrix(df, categorical_cols, numeric_cols, interactions),
        df.claim_count,
        1,
        offset=np.log(df.exposure_years),
    )


def fit_isotonic(totals: Sequence[float], weights: Sequence[float]) -> np.ndarray:
    """Fit a weighted, non-decreasing isotonic regression to ``totals / weights`` using the max-min formula."""
    cum_totals = np.cumsum([0, *totals])
    cum_weights = np.cumsum([0, *weights])
    n = len(totals)
    means = [
        (cum_totals[start + 1 :] - cum_totals[start])
        / (cum_weights[start + 1 :] - cum_weights[start])
        for start in range(n)
    ]
    return np.array(
        [
            max(means[start][i - start :].min() for start in range(i + 1))
            for i in range(n)
        ]
    )


def lorenz_gini(
    score: Sequence[float], x: Sequence[float], y: Sequence[float]
) -> float:
    """Return the Gini coefficient: 1 minus twice the trapezoidal area under the Lorenz curve of ``y`` against ``x``."""
    _, score_rank = np.unique(score, return_inverse=True)
    cum_x, cum_y = (
        np.cumsum([0, *np.bincount(score_rank, np.asarray(values, float))])
        for values in (x, y)
    )
    return (
        1 - 2 * np.trapezoid(cum_y, cum_x) / (cum_x[-1] * cum_y[-1])
        if cum_y[-1]
        else math.nan
    )


def _evaluate_split(df: pd.DataFrame, split: dict) -> np.ndarray:
    values = df[split["feature"]]
    return (
        values == split["category"]
        if split["category"] is not None
        else values > split["threshold"]
    ).to_numpy()


def coalition_value(
    trees: pd.DataFrame, df: pd.DataFrame, coalition: Sequence[str]
) -> np.ndarray:
    """Compute the expected log rate given only the features in ``coalition``, by traversing every tree."""

    def traverse(tree, depth: int, leaves: np.ndarray) -> np.ndarray:
        if depth == len(tree.splits):
            return np.full(len(df), tree.leaf_values[leaves[0]])
        branches = [leaves[(leaves >> depth) % 2 == bit] for bit in (0, 1)]
        false_values, true_values = (
            traverse(tree, depth + 1, branch) for branch in branches
        )
        if tree.splits[depth]["feature"] in coalition:
            return np.where(
                _evaluate_split(df, tree.splits[depth]), true_values, false_values
            )
        weights = [tree.leaf_weights[branch].sum() for branch in branches]
        return np.average(
            [false_values, true_values],
            axis=0,
            weights=weights if sum(weights) else None,
        )

    return sum(
        traverse(tree, 0, np.arange(len(tree.leaf_values)))
        for tree in trees.itertuples()
    )


def subsets(features: Sequence[str]) -> list[frozenset]:
    """Return every coalition, i.e. the power set of ``features``."""
    return [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]


def compute_shapley_values(
    coalition_values: dict[frozenset, np.ndarray], features: Sequence[str]
) -> pd.DataFrame:
    """Return each feature's weighted mean marginal contribution as a ``phi_<feature>`` column."""
    n = len(features)
    weights = [
        math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
        for size in range(n)
    ]
    return pd.DataFrame(
        {
            f"phi_{f}": sum(
                weights[len(s)] * (coalition_values[s | {f}] - coalition_values[s])
                for s in coalition_values
                if f not in s
            )
            for f in features
        }
    )


def snap_points(points: np.ndarray, tolerance: float) -> dict[tuple, tuple]:
    """Map each point to the smallest point in its connected component, linking points within ``tolerance``."""
    points = np.unique(points, axis=0)
    point_to_root = {}
    for root in map(tuple, points.tolist()):
        stack = [root]
        while stack:
            if (point := stack.pop()) not in point_to_root:
                point_to_root[point] = root
                stack += map(
                    tuple,
                    points[
                        ((points - point) ** 2).sum(axis=1) <= tolerance**2
                    ].tolist(),
                )
    return point_to_root
