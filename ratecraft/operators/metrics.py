"""Discrimination and calibration metrics for model predictions, computed for any number of groups at once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from ratecraft.functions.columns import explode_alternatives, weighted_mean
from ratecraft.functions.deviance import GAMMA, unit_deviance
from ratecraft.functions.distributions import chi_square_tail
from ratecraft.operators.families import Response
from ratecraft.operators.isotonic import isotonic_blocks
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import mid_rank, running_totals, sums_by_quantile_bin
from ratecraft.session import materialise

PROMOTE_FROM_LIFT, KEEP_UP_TO_LIFT = 0.03, 0.01


def lorenz_steps(
    df: DataFrame,
    score: str,
    x: Column,
    y: Column,
    by: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Return running totals of ``x`` and ``y`` over the distinct scores, which are the vertices of a Lorenz curve."""
    return running_totals(
        df, [score], by, {"x": x.cast("double"), "y": y.cast("double")} | sums
    )


def roc_steps(
    df: DataFrame,
    rates: Sequence[str],
    claims: str,
    exposure: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``lorenz_steps`` of policies with claims against those without, for each ``model`` in ``rates``.

    Their ``gini`` is 2 * AUC - 1, with ties counting half. The steps also include exposure and Poisson deviance.
    """
    stacked = df.select(
        *by,
        claims,
        exposure,
        explode_alternatives({"model": name, "rate": col(name)} for name in rates),
    )
    has_claim = col(claims) > 0
    deviance = unit_deviance(claims, col("rate") * col(exposure))
    return lorenz_steps(
        stacked,
        "rate",
        ~has_claim,
        has_claim,
        [*by, "model"],
        exposure=col(exposure),
        deviance=deviance,
    )


def roc_points(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert ``roc_steps`` to false and true positive rates, predicting a claim at or above each rate threshold."""
    return steps.select(
        *by,
        "model",
        col("rate").alias("threshold"),
        (1 - try_divide("x_before", "x_total")).alias("false_positive_rate"),
        (1 - try_divide("y_before", "y_total")).alias("true_positive_rate"),
    )


def gini() -> Column:
    """Aggregate ``lorenz_steps`` to a Gini coefficient (1 - 2 * area under the curve), null if an axis sums to zero."""
    area = F.sum(col("x") * (col("y_before") + col("y") / 2))
    return 1 - 2 * try_divide(area, F.sum("x") * F.sum("y"))


def compare_models(
    steps: DataFrame, champion: str, challenger: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise ``roc_steps`` as each model's deviance per policy-year and Gini, plus lift and a promotion decision."""
    per_model = steps.groupBy(*by, "model").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("deviance") / F.sum("exposure")).alias("deviance"),
        gini().alias("gini"),
    )
    pivoted = per_model.groupBy(*by).agg(
        F.max("n_rows").alias("n_rows"),
        *(
            F.max(when(col("model") == model, col(metric))).alias(f"{model}_{metric}")
            for metric in ("deviance", "gini")
            for model in (champion, challenger)
        ),
    )
    lift = col(f"{challenger}_gini") - col(f"{champion}_gini")
    decision = when(F.round(lift, 12) >= PROMOTE_FROM_LIFT, "promote").when(
        F.round(lift, 12) <= KEEP_UP_TO_LIFT, "keep"
    )
    return pivoted.withColumns(
        {"gini_lift": lift, "decision": decision.when(lift.isNotNull(), "review")}
    )


def severity_error_metrics(
    df: DataFrame, predicted: str, claims: str, cost: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return unweighted RMSE, MAE and bias, and claim-weighted Gamma deviance, for a predicted cost per claim."""
    y = col(cost) / col(claims)
    mu = col(predicted)
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        sqrt(avg((y - mu) ** 2)).alias("rmse"),
        avg(F.abs(y - mu)).alias("mae"),
        (avg(mu) / avg(y) - 1).alias("mean_bias"),
        F.sum(col(claims) * unit_deviance(y, mu, GAMMA)).alias("gamma_deviance"),
    )


def lift_by_decile(
    df: DataFrame, rate: str, claims: str, exposure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return observed and predicted rates by prediction decile, with a chi-square goodness-of-fit test."""
    sums = {
        "exposure": col(exposure),
        "actual": col(claims),
        "expected": col(rate) * col(exposure),
    }
    group_window = Window.partitionBy(*by)
    chi2 = F.sum((col("actual") - col("expected")) ** 2 / col("expected")).over(
        group_window
    )
    lift_table = sums_by_quantile_bin(df, rate, sums, by).select(
        *by,
        col("bin_no").alias("decile"),
        "n_rows",
        *sums,
        (col("actual") / col("exposure")).alias("observed_rate"),
        (col("expected") / col("exposure")).alias("predicted_rate"),
        chi2.alias("chi2"),
        count("*").over(group_window).alias("degrees"),
    )
    return lift_table.withColumn("p_value", chi_square_tail("chi2", "degrees")).drop(
        "degrees"
    )


def double_lift_table(
    df: DataFrame, champion: str, challenger: str, claims: str, exposure: str
) -> DataFrame:
    """Return observed and predicted rates by decile of the challenger/champion ratio. Ties share their mean rank."""
    weight = col(exposure)
    sums = {
        "observed": col(claims),
        "champion": col(champion) * weight,
        "challenger": col(challenger) * weight,
    }
    ratios = df.withColumn("ratio", col(challenger) / col(champion))
    decile = least(floor(10 * mid_rank() / col("n_total")), lit(9)).cast("int") + 1
    return (
        running_totals(ratios, ["ratio"], sums=sums | {"exposure": weight})
        .groupBy(decile.alias("decile"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("exposure").alias("exposure"),
            F.min("ratio").alias("lowest_ratio"),
            (F.sum(col("n") * col("ratio")) / F.sum("n")).alias("mean_ratio"),
            *((F.sum(name) / F.sum("exposure")).alias(f"{name}_rate") for name in sums),
        )
    )


def decompose_deviance(
    df: DataFrame, rate: str, claims: str, exposure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the Murphy decomposition of Poisson deviance per policy-year and a verdict for each group with claims.

    Global miscalibration can be removed by rescaling the predictions (RECALIBRATE). Local
    miscalibration can only be removed by isotonic regression on them (REFIT).
    """
    cells = materialise(Response.frequency(claims, exposure).cells(df, [*by, rate]))
    total, weight = col("total"), col("weight")

    def loss_at_observed_rate(claim_count: Column, years: Column) -> Column:
        return when(
            claim_count > 0, claim_count - claim_count * log(claim_count / years)
        ).otherwise(0.0)

    isotonic_losses = (
        isotonic_blocks(cells, rate, total, weight, by)
        .groupBy(*by)
        .agg(
            F.sum(loss_at_observed_rate(total, weight)).alias("remapped"),
            (count("*") > 1).alias("discriminates"),
        )
    )
    actual = F.sum(total)
    expected = F.sum(weight * col(rate))
    log_term = F.sum(total * log(rate))
    losses = cells.groupBy(*by).agg(
        actual.alias("actual"),
        F.sum(weight).alias("exposure"),
        F.sum("least_loss").alias("least"),
        loss_at_observed_rate(actual, F.sum(weight)).alias("flat"),
        (expected - log_term).alias("predicted"),
        (loss_at_observed_rate(actual, expected) - log_term).alias("rescaled"),
    )

    def deviance_reduction(before: str, after: str) -> Column:
        return 2 * (col(before) - col(after)) / col("exposure")

    is_calibrated = (
        deviance_reduction("predicted", "remapped")
        < 0.01 * deviance_reduction("flat", "least")
    ) & col("discriminates")
    global_dominates = deviance_reduction(
        "predicted", "rescaled"
    ) >= deviance_reduction("rescaled", "remapped")
    return lookup_join(losses.filter(col("actual") > 0), isotonic_losses, by).select(
        *by,
        deviance_reduction("predicted", "least").alias("deviance"),
        deviance_reduction("flat", "least").alias("uncertainty"),
        when(col("discriminates"), deviance_reduction("flat", "remapped"))
        .otherwise(0.0)
        .alias("discrimination"),
        deviance_reduction("predicted", "rescaled").alias("global_mcb"),
        deviance_reduction("rescaled", "remapped").alias("local_mcb"),
        when(is_calibrated, "OK")
        .when(global_dominates, "RECALIBRATE")
        .otherwise("REFIT")
        .alias("verdict"),
    )


def correlations(
    df: DataFrame,
    features: Mapping[str, Column],
    target: str,
    cell_keys: Sequence[Column] = (),
    derive_columns: Callable[[DataFrame], DataFrame] = lambda cells: cells,
) -> DataFrame:
    """Return ``n_rows`` and the exact ``pearson`` and ``spearman`` correlations with ``target`` per ``feature``.

    Inputs must not contain nulls. The correlations are null if either variable is constant.

    If the features depend only on ``cell_keys``, rows are pre-aggregated by those keys. ``derive_columns`` then adds
    the columns that the features need, once per cell.
    """

    def correlate(method: str, deviation: Column) -> Column:
        return try_divide(
            F.sum(deviation * col(method)),
            sqrt(F.sum(col("n") * deviation * deviation) * sum_squares[method]),
        ).alias(method)

    centred_target = when(
        col("n") < col("n_total"), col(target) - col("sum_total") / col("n_total")
    )
    centred_rank = mid_rank() - (col("n_total") + 1) / 2
    methods = {"pearson": centred_target, "spearman": centred_rank}
    target_stats = running_totals(df, [target], sums={"sum": col(target)}).withColumns(
        methods
    )
    sum_squares = target_stats.agg(
        *(F.sum(col("n") * col(method) ** 2).alias(method) for method in methods)
    ).first()
    cells = lookup_join(df, target_stats.select(target, *methods), [target]).withColumn(
        "n", lit(1)
    )
    if cell_keys:
        cells = cells.groupBy(*cell_keys).agg(
            *(F.sum(name).alias(name) for name in ("n", *methods))
        )
    cells = materialise(
        derive_columns(cells).select(
            "n", *methods, array(*features.values()).alias("values")
        )
    )
    feature_values = explode_alternatives(
        {"feature": name, "value": col("values")[k]} for k, name in enumerate(features)
    )
    stacked = cells.select("n", *methods, feature_values)

    # Only ranking needs sorted values, so aggregate the Pearson sums separately to keep them out of the sort.
    means = stacked.groupBy("feature").agg(weighted_mean("value", "n").alias("mean"))
    by_feature = lookup_join(stacked, means, ["feature"]).groupBy("feature")
    pearson_stats = by_feature.agg(correlate("pearson", col("value") - col("mean")))
    totals = running_totals(
        stacked, ["value"], ["feature"], {"n": col("n"), "spearman": col("spearman")}
    )
    spearman_stats = totals.groupBy("feature").agg(
        F.sum("n").alias("n_rows"),
        (count("*") > 1).alias("varies"),
        correlate("spearman", centred_rank),
    )
    pearson = when(col("varies"), col("pearson")).alias("pearson")
    return spearman_stats.join(pearson_stats, "feature").select(
        "feature", "n_rows", pearson, "spearman"
    )
