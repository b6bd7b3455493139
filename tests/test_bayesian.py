"""Test the hierarchical models against exact posteriors computed by brute-force integration on dense grids."""

import math

import numpy as np
import pytest
from pytest import approx
from ratecraft.plans.credibility import bayesian
from ratecraft.plans.credibility.classical import buhlmann_straub
from tests.support import assert_same_rows, read_pandas

SIGMAS = np.arange(0.01, 1.3, 0.02)
SIGMA_PRIOR = np.exp(-((SIGMAS / 0.3) ** 2) / 2)


class Districts:
    """District totals and a dense log-rate grid, with each normal prior discretised as a matrix."""

    def __init__(self, data_dir):
        policies = read_pandas(data_dir, "motor_policies").query("exposure_years > 0")
        policies_with_sectors = policies.merge(
            read_pandas(data_dir, "sectors"), on="postcode_sector"
        )
        by_district = policies_with_sectors.groupby(
            ["postcode_district", "postcode_area"], as_index=False
        )
        totals = by_district[["claim_count", "exposure_years"]].sum()
        self.data_dir = data_dir
        self.names = totals.postcode_district
        self.areas = totals.postcode_area.to_numpy()
        self.claims = totals.claim_count.to_numpy()
        self.exposure = totals.exposure_years.to_numpy()
        offsets = np.arange(-3.5, 3.5, 0.01)
        self.log_rates = math.log(self.claims.sum() / self.exposure.sum()) + offsets
        kernels = np.exp(
            -((np.subtract.outer(offsets, offsets) / SIGMAS[:, None, None]) ** 2) / 2
        )
        self.kernels = kernels / kernels.sum(axis=2, keepdims=True)
        self.alpha_prior = np.exp(-((offsets / 0.5) ** 2) / 2)

    def likelihoods(self, shape=None):
        """Return the likelihood matrix, with one row per log rate and one column per district."""
        y = self.claims
        mu = np.outer(np.exp(self.log_rates), self.exposure)
        lgamma = np.vectorize(math.lgamma)
        if shape is None:
            return np.exp(y * np.log(mu) - mu - lgamma(y + 1))
        log_binom_coef = lgamma(y + shape) - math.lgamma(shape) - lgamma(y + 1)
        return np.exp(
            log_binom_coef
            + y * np.log(mu / (mu + shape))
            + shape * np.log(shape / (mu + shape))
        )

    def pooled(self, shape=None):
        """Return district marginal likelihoods and the unnormalised log posterior on the (sigma, alpha) grid."""
        marginals = self.kernels @ self.likelihoods(shape) + 1e-300
        return marginals, np.log(marginals).sum(axis=2) + np.log(
            np.outer(SIGMA_PRIOR, self.alpha_prior)
        )

    def summaries(self, masses):
        """Return the rate's geometric mean, 5th and 95th percentiles and standard deviation per column of `masses`."""
        masses, rates = masses / masses.sum(axis=0), np.exp(self.log_rates)
        bounds = [
            np.interp([0.05, 0.95], column.cumsum() - column / 2, rates)
            for column in masses.T
        ]
        return np.array(
            [
                np.exp(self.log_rates @ masses),
                *np.transpose(bounds),
                np.sqrt(rates**2 @ masses - (rates @ masses) ** 2),
            ]
        )


def normalise_log_weights(log_weights):
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


@pytest.fixture(scope="module", params=["odd", "small", "medium"])
def districts(request):
    return Districts(request.getfixturevalue(request.param))


def test_pooled_rates(spark, districts):
    marginals, log_posterior = districts.pooled()
    weights = normalise_log_weights(log_posterior)
    masses = districts.likelihoods() * np.tensordot(
        districts.kernels, weights[..., None] / marginals, axes=([0, 1], [0, 1])
    )
    actual = (
        bayesian.credibility_release(spark, districts.data_dir)
        .toPandas()
        .set_index("postcode_district")
        .loc[districts.names]
    )
    assert actual[
        ["posterior_rate", "lower_90", "upper_90", "posterior_sd"]
    ].to_numpy().T == approx(districts.summaries(masses), rel=0.02)
    assert actual.grand_rate.to_numpy() == approx(
        math.exp(weights.sum(axis=0) @ districts.log_rates), rel=0.002
    )
    assert actual.shrinkage.between(0, 1).all()


def test_nested_rates(spark, districts):
    kernels = districts.kernels[::2]
    likelihoods = districts.likelihoods()
    areas, area_idx = np.unique(districts.areas, return_inverse=True)
    district_lik = kernels @ (likelihoods / likelihoods.max(axis=0)) + 1e-40
    area_lik = np.stack(
        [
            district_lik[..., area_idx == area].prod(axis=2)
            for area in range(len(areas))
        ],
        axis=2,
    )
    area_marginals = kernels[:, None] @ area_lik[None] + 1e-300
    prior = np.multiply.outer(
        np.outer(SIGMA_PRIOR[::2], SIGMA_PRIOR[::2]), districts.alpha_prior
    )
    weights = normalise_log_weights(np.log(area_marginals).sum(axis=3) + np.log(prior))
    area_masses = area_lik * (
        kernels.transpose(0, 2, 1)[:, None] @ (weights[..., None] / area_marginals)
    ).sum(axis=0)
    masses = likelihoods * np.tensordot(
        kernels, area_masses[..., area_idx] / district_lik, axes=([0, 1], [0, 1])
    )

    actual = (
        bayesian.nested_rates(spark, districts.data_dir)
        .toPandas()
        .set_index("postcode_district")
        .loc[districts.names]
    )
    assert actual[["posterior_rate", "lower_90", "upper_90"]].to_numpy().T == approx(
        districts.summaries(masses)[:3], rel=0.04
    )
    assert actual.area_rate.to_numpy() == approx(
        districts.summaries(area_masses.sum(axis=0))[0][area_idx], rel=0.02
    )
    sigmas = (
        weights.sum(axis=(1, 2)) @ SIGMAS[::2],
        weights.sum(axis=(0, 2)) @ SIGMAS[::2],
    )
    assert (actual.sigma_area.iloc[0], actual.sigma_district.iloc[0]) == approx(
        sigmas, abs=0.02
    )


def test_posterior_predictive_check(spark, districts):
    rng = np.random.default_rng(0)
    weights = normalise_log_weights(districts.pooled()[1])
    likelihoods = districts.likelihoods()
    replicates = []
    for sigma, alpha in zip(
        *np.unravel_index(
            rng.choice(weights.size, 4000, p=weights.ravel()), weights.shape
        )
    ):
        cumulative = (districts.kernels[sigma, alpha][:, None] * likelihoods).cumsum(
            axis=0
        )
        sampled_idx = (
            cumulative < cumulative[-1] * rng.random(len(districts.claims))
        ).sum(axis=0)
        replicates.append(
            rng.poisson(districts.exposure * np.exp(districts.log_rates[sampled_idx]))
        )
    replicates = np.array(replicates)
    claims = districts.claims
    is_thin = districts.exposure < 100
    low, high = np.quantile(replicates, [0.05, 0.95], axis=0)

    actual = bayesian.predictive_check(spark, districts.data_dir).first()
    assert (*actual[:3], actual.n_thin) == approx(
        (len(claims), claims.sum(), claims.var() / claims.mean(), is_thin.sum())
    )
    assert actual.p_total == approx(
        np.mean(replicates.sum(axis=1) >= claims.sum()), abs=0.05
    )
    assert actual.p_vmr == approx(
        np.mean(
            replicates.var(axis=1) / replicates.mean(axis=1) >= actual.observed_vmr
        ),
        abs=0.05,
    )
    assert actual.thin_coverage == approx(
        ((low <= claims) & (claims <= high))[is_thin].mean(),
        abs=0.02 + 1 / is_thin.sum(),
    )


def test_leave_one_out_comparison(spark, districts):
    def compute_loo_elpd(shapes, log_priors):
        """Return each district's log ratio of full-data evidence to leave-one-out evidence."""
        full_log_evidence, loo_log_evidence = [], []
        for shape, log_prior in zip(shapes, log_priors):
            marginals, log_posterior = districts.pooled(shape)
            full_log_evidence.append(
                log_prior + np.logaddexp.reduce(log_posterior, axis=None)
            )
            loo_log_evidence.append(
                log_prior
                + np.logaddexp.reduce(
                    (log_posterior[..., None] - np.log(marginals)).reshape(
                        -1, marginals.shape[2]
                    )
                )
            )
        return np.logaddexp.reduce(full_log_evidence) - np.logaddexp.reduce(
            loo_log_evidence
        )

    shapes = np.arange(0.15, 9, 0.3)
    poisson = compute_loo_elpd([None], [0])
    negbin = compute_loo_elpd(shapes, -(shapes**2) / 2)
    actual = bayesian.compare_count_models(spark, districts.data_dir).first()
    assert (actual.poisson_elpd, actual.negbin_elpd) == approx(
        (poisson.sum(), negbin.sum()), rel=0.005
    )
    assert actual.diff_se == approx(
        math.sqrt(len(poisson) * (poisson - negbin).var()), rel=0.05
    )
    assert actual.winner == (
        "tie"
        if abs(actual.elpd_diff) <= 2 * actual.diff_se
        else "poisson" if actual.elpd_diff > 0 else "negbin"
    )


def test_method_comparison_matches_published_rates(spark, odd):
    comparison_df = bayesian.credibility_method_comparison(spark, odd)
    published_df = buhlmann_straub(spark, odd).join(
        bayesian.credibility_release(spark, odd), "postcode_district"
    )
    columns = "postcode_district", "classical_rate", "posterior_rate"
    assert_same_rows(
        comparison_df.select(*columns),
        published_df.withColumnRenamed("estimate", "classical_rate").select(*columns),
    )
