"""Interaction detection using neural networks trained on GLM residuals."""

from collections.abc import Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from ratecraft.functions.columns import map_levels, all_finite_positive
from ratecraft.functions.draws import uniform
from ratecraft.operators.design import Design
from ratecraft.operators.families import Response
from ratecraft.operators.features import cap_large_losses
from ratecraft.operators.glm import fit_glms, build_rating_cells
from ratecraft.operators.networks import NetworkSettings, TrainedNetwork, train_networks
from ratecraft.operators.ordering import top
from ratecraft.plans.attribution.explanations import shapley_interactions
from ratecraft.plans.inputs import load_exposed_policies
from ratecraft.plans.interactions.testing import (
    FACTORS,
    NUMBERS,
    filter_fully_banded,
    pair_tests,
)
from ratecraft.session import materialise, create_local_df, spread
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table

PAIR_KEYS = ["feature_a", "feature_b"]
# Minimum holdout deviance reduction to rule out bias from selecting the best epoch: a likelihood ratio of about 400.
MIN_GAIN = 12.0

# Maps each feature of the approved boosted model to its banded equivalent.
BANDED_NAMES = {
    "area_band": "area_band",
    "ncd_years": "ncd_years",
    "conviction_points": "convicted",
    "vehicle_group": "vehicle_band",
    "driver_age": "age_band",
    "annual_mileage": "mileage_band",
}


def _build_cells_with_holdout(
    policies: DataFrame,
    response: Response,
    settings: NetworkSettings,
    factors: Sequence[str] = FACTORS,
    numeric_cols: Sequence[str] = NUMBERS,
) -> DataFrame:
    """Build rating cells with a random 20% of policies held out for early stopping."""
    flagged = policies.withColumn(
        "held_out", uniform("policy_id", "early stopping", settings.seed) < 0.2
    )
    return build_rating_cells(
        flagged, response, factors, numeric_cols, keep=["held_out"]
    )


def _rank_interactions(
    spark: SparkSession, networks: list[TrainedNetwork]
) -> DataFrame:
    network_strengths = [network.pair_strengths() for network in networks]
    mean_strengths = {
        pair: fmean(strengths[pair] for strengths in network_strengths)
        for pair in network_strengths[0]
    }
    ranked = sorted(mean_strengths, key=lambda pair: (-mean_strengths[pair], pair))
    rows = [
        (*pair, mean_strengths[pair], rank) for rank, pair in enumerate(ranked, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "feature_a string, feature_b string, strength double, strength_rank int",
    )


def _with_suggestions(pairs: DataFrame, rank_col: str, n_suggested: int) -> DataFrame:
    """Flag the top ``n_suggested`` pairs that pass the likelihood ratio test as ``suggested``."""
    top_ranks = [
        rank
        for (rank,) in pairs.filter("recommended")
        .select(rank_col)
        .orderBy(rank_col)
        .take(n_suggested)
    ]
    return pairs.withColumn("suggested", col(rank_col).isin(top_ranks))


def interaction_detection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    settings: NetworkSettings = NetworkSettings(),
    n_suggested: int = 3,
) -> DataFrame:
    """Rank the frequency model's missing interactions, test their significance, and refit with the top pairs.

    Writes the training history, the ranked pairs, fit statistics for both models, and each policy's
    expected claims under both.
    """
    run = Run.start(spark, "interaction_detection_run", out_dir, run_date)
    policies = filter_fully_banded(load_exposed_policies(spark, data_dir))
    response = Response.frequency()
    cells = _build_cells_with_holdout(policies, response, settings)
    base_model, lr_tests = pair_tests(cells, response)
    networks = train_networks(cells, base_model, settings)
    history = [
        (n, epoch, *deviances)
        for n, network in enumerate(networks, 1)
        for epoch, deviances in enumerate(network.history)
    ]
    schema = (
        "network_no int, epoch int, train_deviance double, held_out_deviance double"
    )
    run.publish("deviance_history", create_local_df(spark, history, schema))

    pairs = _rank_interactions(spark, networks).join(
        lr_tests.drop("p_value"), PAIR_KEYS
    )
    pairs = run.publish(
        "interactions", _with_suggestions(pairs, "strength_rank", n_suggested)
    )
    suggested = [
        tuple(pair)
        for pair in pairs.filter("suggested")
        .orderBy("strength_rank")
        .select(*PAIR_KEYS)
        .take(n_suggested)
    ]
    (refitted,) = (
        fit_glms(cells, response.family, [base_model.design.crossed(*suggested)])
        if suggested
        else [base_model]
    )
    run.record(
        "model_comparison",
        suggested=suggested,
        base=base_model.summary(),
        refitted=refitted.summary(),
    )
    refitted.save(spark, run.path("refitted_model.json"))
    models = {"base_expected_claims": base_model, "refitted_expected_claims": refitted}
    expected_cols = (
        (model.predict() * col("exposure_years")).alias(name)
        for name, model in models.items()
    )
    run.publish("expected_claims", policies.select("policy_id", *expected_cols))
    return pairs


def unbanded_interaction_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NetworkSettings = NetworkSettings(absorb_main_effects=True),
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Screen for claim frequency interactions without banding the numeric features.

    Univariate networks first fit each feature's main effect, reducing holdout deviance by ``curve_gain``.
    ``interaction_gain`` is the further reduction from the main networks, and ``pair_gain`` is the reduction
    attributed to one pair. Network weights yield a ranking even when there are no interactions, so a pair is
    flagged as ``raised`` only if both ``pair_gain`` and ``interaction_gain`` are at least ``min_gain``.
    """
    factors = ["area_band"]
    numeric_cols = ["driver_age", "vehicle_group", "annual_mileage", *NUMBERS]
    # Round mileage to the nearest thousand so that the cell count does not grow with portfolio size.
    rounded_mileage = F.round("annual_mileage", -3)
    response = Response.frequency()
    policies = filter_fully_banded(load_exposed_policies(spark, data_dir)).withColumn(
        "annual_mileage", rounded_mileage
    )
    cells = materialise(
        spread(
            _build_cells_with_holdout(
                policies, response, settings, factors, numeric_cols
            )
        )
    )
    (base_model,) = fit_glms(
        cells, response.family, [Design.learn(cells, factors, numeric_cols)]
    )
    networks = train_networks(cells, base_model, settings)
    curve_gain, interaction_gain = map(
        fmean, zip(*(network.gains for network in networks))
    )
    pair_gains = {
        pair: fmean(network.pair_gains[pair] for network in networks)
        for pair in networks[0].pair_gains
    }
    rows = [
        (*pair, gain, curve_gain, interaction_gain) for pair, gain in pair_gains.items()
    ]
    schema = "feature_a string, feature_b string, pair_gain double, curve_gain double, interaction_gain double"
    pairs = _rank_interactions(spark, networks).join(
        create_local_df(spark, rows, schema), PAIR_KEYS
    )
    return pairs.withColumn(
        "raised", least("pair_gain", "interaction_gain") >= min_gain
    )


def severity_interaction_ranking(
    spark: SparkSession, data_dir: str, *, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Rank pairwise severity interactions using networks trained on the residuals of a Gamma GLM.

    Claim costs are noisy, so ``held_out_gain_pct`` reports the networks' reduction in holdout
    deviance. If it is not clearly positive, the ranking reflects noise.
    """
    claims = read_table(spark, data_dir, "motor_policies").filter(
        all_finite_positive("claim_count", "incurred")
    )
    response = Response.severity("incurred_capped")
    cells = _build_cells_with_holdout(
        cap_large_losses(filter_fully_banded(claims)), response, settings
    )
    (base_model,) = fit_glms(
        cells, response.family, [Design.learn(cells, FACTORS, NUMBERS)]
    )
    networks = train_networks(cells, base_model, settings)
    gain_pct = 100 * fmean(network.held_out_gain for network in networks)
    return _rank_interactions(spark, networks).withColumn(
        "held_out_gain_pct", lit(gain_pct)
    )


def consensus_interaction_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: NetworkSettings = NetworkSettings(),
    n_suggested: int = 5,
) -> DataFrame:
    """Rank factor pairs by their mean rank across the residual networks and the approved boosted model.

    The two methods have different failure modes, so a pair that both rank highly is more reliable.
    ``suggested`` flags the top-ranked pairs that also pass the likelihood ratio test.
    """
    response = Response.frequency()
    cells = _build_cells_with_holdout(
        filter_fully_banded(load_exposed_policies(spark, data_dir)), response, settings
    )
    base_model, lr_tests = pair_tests(cells, response)
    network_ranks = _rank_interactions(
        spark, train_networks(cells, base_model, settings)
    ).toDF(*PAIR_KEYS, "network_strength", "network_rank")
    banded_names = [map_levels(key, BANDED_NAMES) for key in PAIR_KEYS]
    shapley_ranks = shapley_interactions(spark, data_dir).select(
        least(*banded_names), greatest(*banded_names), "strength", "strength_rank"
    )
    pairs = network_ranks.join(
        shapley_ranks.toDF(*PAIR_KEYS, "shapley_strength", "shapley_rank"), PAIR_KEYS
    )
    pairs = pairs.withColumn(
        "mean_rank", (col("network_rank") + col("shapley_rank")) / 2
    )
    ranked = top(
        pairs,
        [col("mean_rank"), col("network_rank")],
        lr_tests.count(),
        "consensus_rank",
    )
    return _with_suggestions(
        ranked.join(lr_tests.select(*PAIR_KEYS, "p_value", "recommended"), PAIR_KEYS),
        "consensus_rank",
        n_suggested,
    )
