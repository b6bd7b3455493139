"""Bühlmann-Straub credibility estimates and accuracy metrics for backtesting them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, greatest, lit, log, struct, when

from ratecraft.functions.columns import correlation, weighted_mean

SMALLEST_RATE = 1e-9


def credibility_weighted_means(
    cells: DataFrame, group: str, value: Column, weight: Column, **extra_values: Column
) -> DataFrame:
    """Shrink each group's weighted mean towards the grand mean according to its credibility factor.

    ``cells`` has one row per group and period. The result has ``n_periods``, ``weight``, ``observed``,
    ``grand_mean``, ``within_variance``, ``between_variance`` (and its ``raw_between_variance``, which can be
    negative), ``credibility`` and ``estimate``. Each of the ``extra_values`` is shrunk independently in the same
    pass, and its estimate is returned in a column named after its keyword.
    """
    values = {"estimate": value} | extra_values
    weighted_df = cells.select(
        group,
        weight.cast("double").alias("_w"),
        *(col.alias(f"_{name}") for name, col in values.items()),
    )
    group_stats = weighted_df.groupBy(group).agg(
        expr("int(count(*)) as n_periods"),
        expr("sum(_w) as weight"),
        *(
            expr(f"try_divide(sum(_w * _{name}), sum(_w)) as _{name}_mean")
            for name in values
        ),
        *(expr(f"{_scatter(f'_{name}', '_w')} as _{name}_scatter") for name in values),
    )
    # The portfolio summary is a scalar subquery that reuses the group shuffles, so the input is computed only once.
    portfolio_stats = group_stats.agg(
        struct(*(expr(_structural_parameters_sql(name)).alias(name) for name in values))
    )

    def credibility_sql(name: str) -> str:
        buhlmann_k = (
            f"try_divide(_all.{name}.within_variance, _all.{name}.between_variance)"
        )
        return f"coalesce(weight / (weight + {buhlmann_k}), 0)"

    def estimate_sql(name: str) -> str:
        return f"{credibility_sql(name)} * _{name}_mean + (1 - {credibility_sql(name)}) * _all.{name}.grand_mean as {name}"

    stat_exprs = "n_periods", "weight", "_estimate_mean as observed", "_all.estimate.*"
    estimate_exprs = f"{credibility_sql('estimate')} as credibility", *map(
        estimate_sql, values
    )
    return group_stats.withColumn("_all", portfolio_stats.scalar()).selectExpr(
        f"`{group}`", *stat_exprs, *estimate_exprs
    )


def _scatter(x: str, w: str) -> str:
    """Return SQL for the weighted sum of squared deviations from the mean, exactly 0 if all values are equal."""
    return f"if(max({x}) > min({x}), sum({w} * {x} * {x}) - pow(sum({w} * {x}), 2) / sum({w}), 0)"


def _structural_parameters_sql(name: str) -> str:
    """Return SQL for a value's grand mean and its within-group and between-group variances."""
    within = f"coalesce(try_divide(sum(_{name}_scatter), sum(n_periods) - count(*)), 0)"
    excess = f"{_scatter(f'_{name}_mean', 'weight')} - (count(*) - 1) * {within}"
    between = f"if(count(*) > 1, ({excess}) / (sum(weight) - sum(weight * weight) / sum(weight)), 0)"
    return f"""struct(try_divide(sum(weight * _{name}_mean), sum(weight)) as grand_mean, {within} as within_variance,
        {between} as raw_between_variance, greatest({between}, 0) as between_variance)"""


def on_log_scale(rate: Column) -> Column:
    """Return the log of the floored rate, for multiplicative estimates. Claim-free periods become extreme outliers."""
    return log(greatest(rate, lit(SMALLEST_RATE)))


def estimate_accuracy(
    df: DataFrame, estimate_col: str, actual_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted bias, MAE, MSE, MAPE and correlation of estimates against actual values."""
    error = F.col(estimate_col) - F.col(actual_col)
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
        avg(when(F.col(actual_col) > 0, F.abs(error) / F.col(actual_col))).alias(
            "mape"
        ),
        correlation(estimate_col, actual_col).alias("correlation"),
    )
