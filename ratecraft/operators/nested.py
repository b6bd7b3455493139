"""Two-level partial pooling for groups nested within parents, such as districts within postcode areas.

ln(rate) = alpha + parent effect + group effect, with the priors from ``hierarchical`` on alpha and both
standard deviations. With a Gaussian approximation to the claim likelihood, the model reduces to a few
sums per parent, so it runs as ordinary aggregations and tolerates any skew in groups per parent.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, log, posexplode, struct

from ratecraft.functions.columns import double_array_literal, weighted_mean
from ratecraft.operators.hierarchical import (
    ALPHA_PRIOR_SCALE,
    SIGMA_PRIOR_SCALE,
    overall_log_rate,
)
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.posterior import (
    MAX_REFINEMENTS,
    Axis,
    GridPosterior,
    explore,
    first_stand_ins,
    has_settled,
    refine_stand_ins,
)
from ratecraft.session import materialise

_GRID_SIZE = 20


@dataclass(frozen=True)
class NestedFit:
    """A fitted nested model.

    ``groups`` holds the posterior ``mean``, mixture ``components`` and ``parent_mean`` of each group's log rate.
    """

    groups: DataFrame
    parent_sigma: float
    group_sigma: float
    converged: bool
    refinements: int


def fit_nested(groups: DataFrame, group: str, parent: str) -> NestedFit:
    """Fit the model to one row per group, with ``claims`` and a positive ``exposure``."""
    groups = groups.select(group, parent, "claims", "exposure")
    centre = overall_log_rate(groups)
    state = materialise(first_stand_ins(groups, centre))
    axes = dict.fromkeys(["parent_sigma", "group_sigma"], Axis(0, 1, least=0))
    for refinements in range(1, MAX_REFINEMENTS + 1):
        model = _GaussianModel(
            state.select(*groups.columns, "precision", "observation"), parent, centre
        )
        posterior = explore(model.log_density, axes, _GRID_SIZE)
        state = materialise(refine_stand_ins(model.marginals(posterior)))
        axes = posterior.axes
        converged = has_settled(state)
        if converged:
            break
    sigmas = posterior.mean("parent_sigma"), posterior.mean("group_sigma")
    return NestedFit(state, *sigmas, converged and posterior.converged, refinements)


class _GaussianModel:
    """The model with fixed pseudo-observations, on a grid of parent sigmas (rows ``i``) by group sigmas (``j``)."""

    def __init__(self, groups: DataFrame, parent: str, centre: float):
        self.groups = groups
        self.parent = parent
        self.centre = centre
        self.alpha_mean = self.alpha_variance = np.zeros(0)

    def log_density(
        self, parent_sigma: np.ndarray, group_sigma: np.ndarray
    ) -> np.ndarray:
        """Return the log posterior of the sigmas. As a side effect, store alpha's posterior at each grid point."""
        weight = col("weight") * col("shrinkage")
        level = col("level")
        log_lik = col("fit") + (log("shrinkage") - weight * level * level) / 2
        parents = self._parents(parent_sigma, group_sigma)
        sums = np.zeros((3, *parent_sigma.shape))
        for i, j, *values in (
            parents.groupBy("i", "j")
            .agg(F.sum(weight), F.sum(weight * level), F.sum(log_lik))
            .collect()
        ):
            sums[:, i, j] = values
        self.alpha_variance = 1 / (sums[0] + ALPHA_PRIOR_SCALE**-2)
        self.alpha_mean = sums[1] * self.alpha_variance
        log_prior = -(parent_sigma**2 + group_sigma**2) / (2 * SIGMA_PRIOR_SCALE**2)
        return (
            log_prior
            + sums[2]
            + (sums[1] * self.alpha_mean + np.log(self.alpha_variance)) / 2
        )

    def marginals(self, posterior: GridPosterior) -> DataFrame:
        """Return each group's marginal posterior log rate as a mixture over the grid last passed to ``log_density``."""

        def lookup_grid(values: np.ndarray) -> Column:
            return double_array_literal(values.ravel())[
                col("i") * _GRID_SIZE + col("j")
            ]

        mass = lookup_grid(np.maximum(posterior.weights, 1e-30))
        shrinkage = col("shrinkage")
        grid_points = self._parents(**posterior.values).select(
            self.parent,
            "j",
            mass.alias("mass"),
            (
                shrinkage * lookup_grid(self.alpha_mean)
                + (1 - shrinkage) * col("level")
            ).alias("m"),
            (
                shrinkage * col("parent_variance")
                + shrinkage * shrinkage * lookup_grid(self.alpha_variance)
            ).alias("v"),
        )
        raw_moments = {
            "first": "m",
            "second": "m * m + v",
            "third": "m * (m * m + 3 * v)",
        }
        parents = grid_points.groupBy(self.parent, "j").agg(
            F.sum("mass").alias("weight"),
            *(weighted_mean(expr(m), "mass").alias(n) for n, m in raw_moments.items()),
        )
        # A group's skewness is the part inherited from its parent plus that of its own Poisson likelihood.
        components = (
            lookup_join(
                self._groups(posterior.values["group_sigma"]),
                parents,
                [self.parent, "j"],
            )
            .selectExpr("*", "1 / (1 + precision * group_variance) as borrowed")
            .selectExpr(
                "*",
                f"{self.centre!r}d + borrowed * first + (1 - borrowed) * level as mean",
                "borrowed * (borrowed * (second - first * first) + group_variance) as variance",
                "pow(borrowed, 3) * (third - 3 * first * second + 2 * pow(first, 3)) as inherited",
            )
            .selectExpr(
                "*",
                "inherited / pow(variance, 1.5) - precision * pow(variance, 1.5) as skewness",
            )
        )
        return components.groupBy(*self.groups.columns).agg(
            expr("sum(weight * mean) as mean"),
            expr(
                "sum(weight * (mean * mean + variance)) - pow(sum(weight * mean), 2) as variance"
            ),
            (self.centre + expr("sum(weight * first)")).alias("parent_mean"),
            collect_list(struct("weight", "mean", "variance", "skewness")).alias(
                "components"
            ),
        )

    def _groups(self, group_sigma: np.ndarray) -> DataFrame:
        variances = posexplode(double_array_literal(group_sigma[0] ** 2)).alias(
            "j", "group_variance"
        )
        return self.groups.select(
            "*", (col("observation") - self.centre).alias("level"), variances
        )

    def _parents(self, parent_sigma: np.ndarray, group_sigma: np.ndarray) -> DataFrame:
        """Aggregate groups by parent and grid point to a mean ``level``, total ``weight`` and log-likelihood term."""
        weight = 1 / (1 / col("precision") + col("group_variance"))
        level = col("level")
        sum_squares = F.sum(weight * level * level) - F.sum(
            weight * level
        ) ** 2 / F.sum(weight)
        return (
            self._groups(group_sigma)
            .groupBy(self.parent, "j")
            .agg(
                F.sum(weight).alias("weight"),
                (F.sum(weight * level) / F.sum(weight)).alias("level"),
                ((F.sum(log(weight)) - sum_squares) / 2).alias("fit"),
            )
            .select(
                "*",
                posexplode(double_array_literal(parent_sigma[:, 0] ** 2)).alias(
                    "i", "parent_variance"
                ),
            )
            .withColumn("shrinkage", 1 / (1 + col("weight") * col("parent_variance")))
        )
