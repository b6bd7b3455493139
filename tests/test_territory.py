"""Test graph operations, the spatial field and smoothed factors against dense reference implementations."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from ratecraft.operators.components import symmetrise_edges, with_component
from tests.support import read_pandas


def queen_adjacency(sectors):
    dy, dx = (
        np.abs(np.subtract.outer(*[sectors[axis].to_numpy()] * 2))
        for axis in ("grid_row", "grid_col")
    )
    return (np.maximum(dy, dx) == 1).astype(float)


def icar_covariance_and_scale(adjacency):
    """Return the sum-to-zero ICAR covariance matrix and the geometric mean of its diagonal."""
    covariance = np.linalg.pinv(
        np.diag(adjacency.sum(axis=1)) - adjacency, rcond=1e-10, hermitian=True
    )
    return covariance, math.exp(np.log(np.diag(covariance)).mean())


def read_sector_experience(data_dir):
    policies = read_pandas(data_dir, "motor_policies").query("exposure_years > 0")
    totals = policies.groupby("postcode_sector")[
        ["claim_count", "exposure_years"]
    ].sum()
    sectors = (
        read_pandas(data_dir, "sectors")
        .join(totals, "postcode_sector")
        .fillna({"claim_count": 0, "exposure_years": 0})
    )
    expected = (
        sectors.exposure_years
        * sectors.claim_count.sum()
        / sectors.exposure_years.sum()
    )
    return sectors.assign(
        expected=expected, log_oe=np.log((sectors.claim_count + 0.5) / (expected + 0.5))
    )


def exact_smoothing(adjacency, claims, exposure, covariates):
    """Estimate the joint posterior of all effects by importance sampling over a grid of sigma and rho."""
    rng, (icar_cov, scale), n = (
        np.random.default_rng(0),
        icar_covariance_and_scale(adjacency),
        len(claims),
    )
    design = np.column_stack([np.eye(n), np.ones(n), *covariates])
    draws, log_weights = [], []
    mode = np.zeros(design.shape[1])
    mode[n] = math.log(claims.sum() / exposure.sum())
    for sigma in np.arange(0.02, 1.2, 0.04):
        for rho in np.sin((np.arange(10) + 0.5) * math.pi / 20) ** 2:
            prior_precision = np.eye(len(mode))
            prior_precision[:n, :n] = np.linalg.inv(
                sigma**2 * (rho * icar_cov / scale + (1 - rho) * np.eye(n))
            )
            for _ in range(8):
                mean = exposure * np.exp(design @ mode)
                hessian = prior_precision + design.T * mean @ design
                mode = mode + np.linalg.solve(
                    hessian, design.T @ (claims - mean) - prior_precision @ mode
                )
            z = rng.normal(size=(400, len(mode)))
            cholesky_factor = np.linalg.cholesky(hessian)
            x = mode + z @ np.linalg.inv(cholesky_factor)
            log_lik = x @ design.T @ claims - np.exp(x @ design.T) @ exposure
            log_norm = (
                np.linalg.slogdet(prior_precision)[1] / 2
                - np.log(np.diag(cholesky_factor)).sum()
            )
            log_weights.append(
                log_lik
                + log_norm
                + ((z**2).sum(axis=1) - (x @ prior_precision * x).sum(axis=1)) / 2
            )
            draws.append(
                np.column_stack(
                    [
                        x[:, :n] - x[:, :n].mean(axis=1, keepdims=True),
                        x[:, -1],
                        np.tile([sigma, rho], (400, 1)),
                    ]
                )
            )
    draws = np.concatenate(draws)
    weights = np.exp(np.concatenate(log_weights) - np.max(log_weights))
    means = np.average(draws, axis=0, weights=weights)
    bounds = np.quantile(
        draws[:, :n], [0.025, 0.975], axis=0, weights=weights, method="inverted_cdf"
    )
    return np.exp([means[:n], *bounds]), means[n:]


def test_connected_components_of_long_chains_and_star(spark, as_if_large):
    node_ids = np.random.default_rng(0).permutation(400)
    chains = [node_ids[:200], node_ids[200:260]]
    star = node_ids[260:395]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (star[0], leaf) for leaf in star[1:]
    ]
    edges_df = symmetrise_edges(
        spark.createDataFrame(pd.DataFrame(edges, columns=["node", "neighbour"]))
    )
    actual = {
        row.id: row[1:]
        for row in with_component(spark.range(400), "id", edges_df).collect()
    }
    components = [*chains, star, *node_ids[395:].reshape(-1, 1)]
    assert actual == {
        node: (component.min(), len(component))
        for component in components
        for node in component
    }


def gaussian_smoothing(icar_cov, claims, fitted):
    """Return the posterior means and standard deviations of the effects.

    Uses a quadratic approximation of the Poisson log-likelihood around ``fitted``.
    """
    working_response = np.log(fitted) + claims / fitted - 1
    sqrt_w = np.sqrt(fitted)
    log_weights, moments = [], []
    for rho in np.sin((np.arange(12) + 0.5) * math.pi / 24) ** 2:
        eigvals, eigvecs = np.linalg.eigh(
            sqrt_w[:, None]
            * (rho * icar_cov + (1 - rho) * np.eye(len(sqrt_w)))
            * sqrt_w
        )
        scores = eigvecs.T @ (sqrt_w * (working_response - working_response.mean()))
        squared_eigvecs = eigvecs**2
        for sigma in np.arange(0.08, 0.2, 0.004):
            shrinkage_factor = 1 - 1 / (1 + sigma**2 * eigvals)
            mean = eigvecs @ (shrinkage_factor * scores) / sqrt_w
            log_weights.append(
                (
                    np.log(1 - shrinkage_factor).sum()
                    - (1 - shrinkage_factor) @ scores**2
                )
                / 2
            )
            moments.append(
                [mean, mean**2 + squared_eigvecs @ shrinkage_factor / fitted]
            )
    mean, second_moment = np.average(
        moments, axis=0, weights=np.exp(log_weights - np.max(log_weights))
    )
    return mean, np.sqrt(second_moment - mean**2)
