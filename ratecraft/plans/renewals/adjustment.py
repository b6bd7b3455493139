"""Estimate the price effect with flexible confounder adjustment, and test for heterogeneity across customers.

Additive confounder models miss interactions, such as young drivers on comparison sites, that affect both price and
retention. This residual confounding biases the estimated price effect. Random forests capture such interactions.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from ratecraft.functions.columns import map_levels, explode_alternatives, all_not_null
from ratecraft.operators import causal, heterogeneity
from ratecraft.operators.causal_forest import CausalForestConfig
from ratecraft.operators.crossfitting import ForestConfig
from ratecraft.operators.design import CONTINUOUS, Design
from ratecraft.plans.renewals.elasticity import Study
from ratecraft.plans.renewals.offers import (
    CATEGORICAL_CONFOUNDERS,
    NUMERIC_CONFOUNDERS,
    deduplicate_offers,
)
from ratecraft.session import materialise, union_all
from ratecraft.sources.outputs import Run

N_QUINTILES = 5


def price_effect(
    offers: DataFrame,
    factors: Sequence[str] = CATEGORICAL_CONFOUNDERS,
    numbers: Sequence[str] = NUMERIC_CONFOUNDERS,
    price: str = "log_price_change",
    outcome: str = "renewed",
    adjustments: Sequence[str] = ("flexible",),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Estimate the average price effect in ``offers``. Return ``adjustment`` and the ``causal.average_effect`` columns.

    'additive' adjusts for the confounders by least squares, and 'flexible' adds random forests. Pass both to check
    sensitivity to the additivity assumption. Incomplete rows are dropped and the rest are deduplicated on ``offer_id``.
    """
    required_columns = [*factors, *numbers, price, outcome]
    valid_offers = materialise(
        deduplicate_offers(
            offers.filter(all_not_null(*required_columns)), *required_columns
        )
    )
    design = Design.learn(valid_offers, factors, numbers)
    experiment = causal.prepare_experiment(
        valid_offers, price, outcome, "offer_id", design
    )
    effects = {
        name: causal.average_effect(
            causal.residualise(experiment, design, name, forest)
        )
        for name in adjustments
    }
    return union_all(
        effect.select(lit(name).alias("adjustment"), "*")
        for name, effect in effects.items()
    )


def forest_elasticity_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    forest: ForestConfig = ForestConfig(),
    honesty: CausalForestConfig = CausalForestConfig(),
) -> DataFrame:
    """Publish each customer's price sensitivity, estimated by an additive model with a causal forest correction.

    ``departs`` flags offers whose ``additive_cate`` is outside the 95% confidence interval. A cluster of them indicates
    a segment that the additive model misprices. Also writes the mean effect and its confidence interval for every
    two-way combination of feature levels, and the forest's feature importances. If price is constant, all effects are 0.
    """
    run = Run.start(spark, "forest_elasticity_release", out_dir, run_date)
    study = Study.of(spark, data_dir)
    residuals = study.residuals(forest)
    model = study.causal_forest(residuals, honesty)
    ate_summary = causal.average_effect(residuals).first().asDict()
    run.record(
        "forest",
        **ate_summary,
        **asdict(honesty),
        importances=model.correction.importances() if model else {},
    )

    effects = model or causal.NO_EFFECT
    segment_keys = ["feature_1", "level_1", "feature_2", "level_2"]
    feature_pairs = (
        dict(
            zip(
                segment_keys,
                (
                    feature_1,
                    col(feature_1).cast("string"),
                    feature_2,
                    col(feature_2).cast("string"),
                ),
            )
        )
        for feature_1, feature_2 in combinations(study.design.levels, 2)
    )
    segments = study.offers.select("*", explode_alternatives(feature_pairs))
    run.publish(
        "segment_effects",
        effects.per_group(segments, segment_keys, "mean_effect", "n_offers"),
    )

    additive = model.additive if model else causal.NO_EFFECT
    offers = study.offers.withColumn(
        "additive_cate", additive.design.linear_predictor(additive.coefficients)
    )
    scored = effects.per_row(offers, "cate")
    flags = (
        "upper_ci < 0 as significant",
        "additive_cate",
        "additive_cate not between lower_ci and upper_ci as departs",
    )
    return run.publish(
        "customer_effects",
        scored.selectExpr("offer_id", "cate", "lower_ci", "upper_ci", *flags),
    )


def elasticity_heterogeneity_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    significance: float = 0.05,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Test whether predicted differences in price sensitivity are confirmed on held-out offers.

    Each offer's ``predicted_effect`` is an out-of-fold prediction from the ``dml_cate`` model. Offers are ranked
    by it into quintiles, most sensitive first, and each quintile's average effect is estimated with flexible
    adjustment. Prices should differ by customer only if the last quintile's effect is significantly above the
    first's. Writes the quintile effects, the test result, and a profile of the first and last quintiles.
    """
    run = Run.start(spark, "elasticity_heterogeneity_test", out_dir, run_date)
    study = Study.of(spark, data_dir)
    out_of_fold_effect = heterogeneity.out_of_fold_effect(study.rows, study.design)
    predictions = materialise(
        study.unbanded_rows.withColumn("predicted_effect", out_of_fold_effect)
    )
    residuals = causal.residualise(predictions, study.confounders, "flexible", forest)
    ranked = heterogeneity.with_ntile(
        residuals, ["predicted_effect", "offer_id"], N_QUINTILES, "quintile"
    )

    mean_predictions = ranked.groupBy("quintile").agg(
        avg("predicted_effect").alias("mean_predicted_effect")
    )
    effects = causal.average_effect(ranked, ["quintile"]).join(
        mean_predictions, "quintile"
    )
    quintiles = {
        row.quintile: row for row in run.publish("quintile_effects", effects).collect()
    }
    ate_difference, p_value = heterogeneity.ate_difference_test(
        quintiles.get(1), quintiles.get(N_QUINTILES)
    )
    heterogeneous = None if p_value is None else p_value < significance
    run.record(
        "test",
        gap=ate_difference,
        p_value=p_value,
        significance=significance,
        heterogeneous=heterogeneous,
    )

    def lookup_quintile_metric(metric: str) -> Column:
        return map_levels(
            "quintile", {quintile: row[metric] for quintile, row in quintiles.items()}
        ).cast("double")

    run.publish(
        "customer_profile",
        _profile_outer_quintiles(
            ranked.withColumn("n_offers", lookup_quintile_metric("n_rows"))
        ),
    )
    return ranked.select(
        "offer_id",
        "predicted_effect",
        "quintile",
        lookup_quintile_metric("ate").alias("group_effect"),
        lookup_quintile_metric("se").alias("group_se"),
        lit(ate_difference).cast("double").alias("gap"),
        lit(p_value).cast("double").alias("p_value"),
        lit(heterogeneous).cast("boolean").alias("heterogeneous"),
    )


def _profile_outer_quintiles(ranked: DataFrame) -> DataFrame:
    """Profile the first and last quintiles. ``value`` is a numeric confounder's mean or a level's share of offers."""
    numeric_entries = [
        {"feature": name, "factor_level": CONTINUOUS, "value": col(name)}
        for name in NUMERIC_CONFOUNDERS
    ]
    level_entries = [
        {"feature": name, "factor_level": col(name), "value": 1}
        for name in CATEGORICAL_CONFOUNDERS
    ]
    segment = map_levels(
        "quintile", {1: "most_sensitive", N_QUINTILES: "least_sensitive"}
    ).alias("segment")
    unpivoted = ranked.select(
        segment, "n_offers", explode_alternatives(numeric_entries + level_entries)
    ).dropna(subset="segment")
    return unpivoted.groupBy("segment", "feature", "factor_level").agg(
        expr("sum(value) / max(n_offers) as value")
    )
