"""Loss development triangles and the chain ladder method.

Claims are reported and revalued long after policy inception. A triangle holds each monthly cohort's totals at each
month-end valuation. The age-to-age development of older cohorts is used to project that of newer ones.

Months are represented by their first day. To avoid exploding every row per valuation, states are aggregated by
validity interval before being expanded to months. Triangle size depends on the date range, not the portfolio size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    expr,
    get,
    isnotnull,
    last_day,
    lead,
    lit,
    max_by,
    months_between,
    posexplode,
    product,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from ratecraft.operators.joins import lookup_join_unique


def with_state_history(
    df: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    date_col: str,
    start_month: date,
) -> DataFrame:
    """Add ``states``: each row's measures in ``start_month``, then a month-end snapshot for each month with changes.

    ``changes`` holds updated values, at most one row per key and date; keys not in ``df`` are ignored. The measure
    columns are overwritten with their latest values, and ``has_changes`` flags rows whose key appears in ``changes``.
    """
    month = trunc(date_col, "month").alias("month")
    # Repartition so both aggregations share one shuffle. Skew is bounded, as a key has at most one row per date.
    partitioned_changes = changes.repartition(*key_cols)
    month_end_states = partitioned_changes.groupBy(*key_cols, month).agg(
        max_by(struct(month, *measures), date_col).alias("state")
    )
    histories = month_end_states.groupBy(*key_cols).agg(
        sort_array(collect_list("state")).alias("states")
    )
    initial_state = struct(lit(start_month).alias("month"), *measures)
    states = coalesce(concat(array(initial_state), "states"), array(initial_state))
    joined_df = lookup_join_unique(df, histories, key_cols).withColumns(
        {"states": states, "has_changes": isnotnull("states")}
    )
    return joined_df.withColumns(
        {name: element_at("states", -1)[name] for name in measures}
    )


def triangle(
    history_df: DataFrame, measures: Sequence[str], end_month: date
) -> DataFrame:
    """Aggregate ``states`` into totals per ``cohort`` and month-end ``valuation``, up to and including ``end_month``."""
    states = history_df.select(
        "cohort", "states", posexplode("states").alias("number", "state")
    )
    valid_to = coalesce(
        add_months(get("states", col("number") + 1)["month"], -1), lit(end_month)
    )
    intervals = states.groupBy("cohort", "state.month", valid_to.alias("until"))
    intervals = intervals.agg(
        *(F.sum(f"state.{name}").alias(name) for name in measures)
    )
    monthly_df = intervals.withColumn(
        "month", explode(sequence("month", "until", expr("interval 1 month")))
    )
    age = F.round(months_between("month", "cohort")).cast("int").alias("age_months")
    grouped = monthly_df.groupBy("cohort", last_day("month").alias("valuation"), age)
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


def chain_ladder(triangle_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``n_cohorts``, ``<measure>_link`` and ``<measure>_factor`` for each ``age_months`` of a triangle.

    Only cohorts also observed at the next age count. The link ratio is their next total over their current total, or
    1 unless both are positive. The factor is the product of link ratios from that age on. No tail factor is applied.
    """
    cohort_window = Window.partitionBy("cohort").orderBy("age_months")
    paired_df = triangle_df.withColumn(
        "later", lead(struct(*measures)).over(cohort_window)
    )

    def link_ratio(name: str) -> Column:
        current_total = F.sum(when(col("later").isNotNull(), col(name)))
        next_total = F.sum(f"later.{name}")
        return (
            when((current_total > 0) & (next_total > 0), next_total / current_total)
            .otherwise(1.0)
            .alias(f"{name}_link")
        )

    link_ratios = paired_df.groupBy("age_months").agg(
        count("later").alias("n_cohorts"), *map(link_ratio, measures)
    )
    return link_ratios.withColumns(
        {
            f"{name}_factor": product(f"{name}_link").over(_same_or_older_age_window())
            for name in measures
        }
    )


def reporting_gap(cohorts: DataFrame, factor_col: str, threshold: float) -> int | None:
    """Return the lowest ``age_months`` from which no cohort's factor exceeds ``threshold``, or None if there is none."""
    max_factors = cohorts.withColumn(
        "worst", F.max(F.round(factor_col, 9)).over(_same_or_older_age_window())
    )
    return (
        max_factors.filter(col("worst") <= threshold)
        .agg(F.min("age_months"))
        .first()[0]
    )


def _same_or_older_age_window() -> WindowSpec:
    return Window.orderBy(desc("age_months"))
