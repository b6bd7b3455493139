"""Reserve estimates and their standard errors from a development triangle.

Standard errors follow the distribution-free method of Mack (1993). Cape Cod reserves (Stanard, 1985) are based on
exposure rather than an immature cohort's few claims, and serve as a cross-check on the chain ladder.

Measures are unpivoted to rows and processed together. Windows run over development ages, so they stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hypot,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators.development import chain_ladder
from ratecraft.session import materialise


def link_variances(triangle: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``link``, ``factor``, and the link ratio's ``volume`` and ``variance`` per ``measure`` and ``age_months``.

    The variance is that of one month's development per unit reported, estimated from cohorts with a positive total.
    For an age with fewer than two such cohorts, it is extrapolated from the decay between the two preceding ages and
    capped at the smaller of their variances. If neither has a variance, it is 0.
    """
    cohort_window = Window.partitionBy("cohort").orderBy("age_months")
    with_next_age = triangle.withColumn(
        "next", lead(struct(*measures)).over(cohort_window)
    )
    unpivoted = with_next_age.join(
        chain_ladder(triangle, measures), "age_months"
    ).select(
        "age_months",
        explode_alternatives(
            {
                "measure": name,
                "now": col(name).cast("double"),
                "later": col(f"next.{name}").cast("double"),
            }
            | {suffix: col(f"{name}_{suffix}") for suffix in ("link", "factor")}
            for name in measures
        ),
    )
    squared_residual = F.expr("if(now > 0, pow(later - link * now, 2) / now, null)")
    links = unpivoted.groupBy("measure", "age_months", "link", "factor").agg(
        F.expr("sum(if(later is not null, now, 0)) as volume"),
        when(
            count(squared_residual) > 1,
            F.sum(squared_residual) / (count(squared_residual) - 1),
        ).alias("variance"),
    )
    variance_lag1, variance_lag2 = (
        lag("variance", n).over(Window.partitionBy("measure").orderBy("age_months"))
        for n in (1, 2)
    )
    extrapolated = least(
        try_divide(variance_lag1 * variance_lag1, variance_lag2),
        variance_lag1,
        variance_lag2,
    )
    return links.withColumn("variance", coalesce("variance", extrapolated, lit(0.0)))


def reserves(
    triangle: DataFrame, exposures: DataFrame, measures: Sequence[str], group: Column
) -> DataFrame:
    """Compute reported totals and reserves per ``measure`` and ``cohort_group``. The null group covers all cohorts.

    ``triangle`` comes from ``development.triangle``, ``exposures`` has each cohort's ``exposure``, and ``group`` is an
    expression over ``cohort`` that must never be null. ``reserve`` is the chain ladder estimate. Its ``standard_error``
    combines randomness in future development (``process_error``) with error in the link ratios (``estimation_error``).
    Cohorts share their link ratios, so estimation error does not average out over a group.
    """
    links = materialise(link_variances(triangle, measures))
    measure_window = Window.partitionBy("measure")
    latest_diagonal = triangle.groupBy("cohort").agg(
        max_by(struct("age_months", *measures), "age_months").alias("state")
    )
    reported = explode_alternatives(
        {"measure": name, "reported": col(f"state.{name}").cast("double")}
        for name in measures
    )
    cohorts = latest_diagonal.join(exposures, "cohort", "left").select(
        "state.age_months", "cohort", "exposure", reported
    )
    cohorts = cohorts.join(links, ["measure", "age_months"]).withColumns(
        {
            "cohort_group": group,
            "ultimate": F.expr("reported * factor"),
            "rate": try_divide(
                *(
                    F.sum(F.expr(expr)).over(measure_window)
                    for expr in ("reported", "exposure / factor")
                )
            ),
            "oldest": F.max("age_months").over(measure_window),
        }
    )
    cohorts = cohorts.withColumn(
        "cohort_group", explode(array("cohort_group", lit(None)))
    )

    # Explode each cohort over its remaining development ages. Sum its own amounts at step 0 only to avoid double counting.
    remaining_ages = cohorts.select(
        "*", posexplode(sequence("age_months", "oldest")).alias("step", "age")
    )
    cohort_amounts = {
        "reported": "reported",
        "reserve": "ultimate - reported",
        "cape_cod": "rate * exposure * (1 - 1 / factor)",
    }
    totals_by_age = remaining_ages.groupBy(
        "measure", "cohort_group", col("age").alias("age_months")
    ).agg(
        *(
            F.expr(f"sum(if(step = 0, {expr}, 0)) as {name}")
            for name, expr in cohort_amounts.items()
        ),
        F.expr("sum(ultimate) as ultimate"),
        F.expr("sum(abs(ultimate)) as size"),
    )
    relative_variance = "if(volume > 0, variance / (link * link), 0)"
    return (
        totals_by_age.join(links, ["measure", "age_months"])
        .groupBy("measure", "cohort_group")
        .agg(
            F.expr("sum(reported) as reported"),
            F.expr("sum(reserve) as reserve"),
            F.expr("sum(cape_cod) as cape_cod_reserve"),
            F.expr(f"sqrt(sum({relative_variance} * factor * size)) as process_error"),
            F.expr(
                f"sqrt(sum(if(volume > 0, {relative_variance} * ultimate * ultimate / volume, 0))) as estimation_error"
            ),
        )
        .withColumn("standard_error", hypot("process_error", "estimation_error"))
    )
