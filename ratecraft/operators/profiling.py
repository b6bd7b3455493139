"""Column profiles and data quality rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators.ordering import quantile, running_totals
from ratecraft.session import create_local_df


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, moments, range and exact quartiles of numeric columns in a single scan."""
    value = col("value")
    is_not_null = col("value").isNotNull()
    unpivoted = df.select(
        explode_alternatives(
            {"column_name": name, "value": col(name).cast("double"), "rows": 1}
            for name in columns
        )
    )
    # Add a zero-weight row per column so that every column is profiled even if the table is empty.
    unpivoted = unpivoted.union(
        create_local_df(
            df.sparkSession, [(n, None, 0) for n in columns], unpivoted.schema.toDDL()
        )
    )
    sums = {
        "n": when(is_not_null, col("rows")),
        "nulls": when(~is_not_null, col("rows")),
        "sum": value,
    }
    mean = try_divide("sum_total", "n_total")
    sum_squared_deviations = F.sum(col("n") * (value - mean) ** 2)
    return (
        running_totals(unpivoted, ["value"], ["column_name"], sums)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum("nulls").alias("n_nulls"),
            count(value).alias("n_distinct"),
            F.max(mean).alias("mean_value"),
            sqrt(try_divide(sum_squared_deviations, F.sum("n") - 1)).alias("sd"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                quantile("value", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
        )
    )


def approx_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate distinct counts (about 1% error) and quantiles (0.01% rank error). Only fixed-size sketches are shuffled."""

    def profile_column(name: str) -> Column:
        hll_sketch = hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), 15)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
            percentile_approx(
                col(name).cast("double"), [p / 100 for p in percentiles], 10_000
            ).alias("quantiles"),
        )

    wide_df = df.groupBy(*by).agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    percentile_cols = {
        f"p{percent}": col("quantiles")[i] for i, percent in enumerate(percentiles)
    }
    return (
        wide_df.select(*by, inline("profiles"))
        .withColumns(percentile_cols)
        .drop("quantiles")
    )


def count_failures(
    df: DataFrame, rules: Mapping[str, Column], by: Sequence[str], alert_pct: float
) -> DataFrame:
    """Count failing rows per group and rule. Each rule is a predicate that is true when a row fails."""
    wide_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"), *(count_if(r).alias(n) for n, r in rules.items())
    )
    results = explode_alternatives(
        {"check_name": n, "n_rows": col("n_rows"), "n_failed": col(n)} for n in rules
    )
    return (
        wide_df.select(*by, results)
        .withColumn("pct_failed", try_divide(100 * col("n_failed"), "n_rows"))
        .withColumn("alert", col("pct_failed") > alert_pct)
    )
