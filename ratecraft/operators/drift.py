"""Drift metrics between a reference period and a current period, with red/amber/green (RAG) thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ratecraft.functions.columns import band, bin_number, explode_alternatives
from ratecraft.functions.distributions import two_sided_normal_tail
from ratecraft.operators.bootstrap import gini_with_variance
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import quantile_edges, with_quantile_bin
from ratecraft.operators.specification import infer_feature_kind
from ratecraft.session import materialise

N_BINS = 10
EMPTY_BIN_SHARE = 0.0001
PERIODS = ("reference", "current")


@dataclass(frozen=True)
class DriftThresholds:
    """RAG thresholds for each drift metric. A null metric gets a null band."""

    stability: tuple[float, float] = (0.10, 0.25)
    ae_green: tuple[float, float] = (0.95, 1.05)
    ae_amber: tuple[float, float] = (0.80, 1.20)
    gini_p_value: tuple[float, float] = (0.10, 0.32)

    def stability_band(self, index_col: str) -> Column:
        """Return the RAG band for a population or characteristic stability index (PSI or CSI)."""
        return band(index_col, self.stability, ["green", "amber", "red"])

    def ae_band(self, ratio_col: str) -> Column:
        """Return the RAG band for an actual-to-expected (A/E) claims ratio."""
        ratio = col(ratio_col)
        green_or_amber = when(ratio.between(*self.ae_green), "green").when(
            ratio.between(*self.ae_amber), "amber"
        )
        return green_or_amber.when(ratio.isNotNull(), "red")

    def gini_band(self, p_value_col: str) -> Column:
        """Return the RAG band for the p-value of the Gini change test."""
        return band(p_value_col, self.gini_p_value, ["red", "amber", "green"])


def share(bin_total: Column, period_total: Column) -> Column:
    """Return a bin's share of its period total. Empty bins get ``EMPTY_BIN_SHARE`` to avoid log(0)."""
    return when(bin_total > 0, bin_total / period_total).otherwise(EMPTY_BIN_SHARE)


def stability_term(reference_share: Column, current_share: Column) -> Column:
    """Return one bin's contribution to a stability index."""
    return (current_share - reference_share) * log(current_share / reference_share)


def stability_by_bin(cells: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return all ten reference deciles and their contributions to ``psi``, for each group present in both periods.

    ``cells`` must be pre-aggregated by group, value and ``is_current``. Bin edges are weighted by
    ``n_rows``, and bin shares are computed from ``weight``.
    """
    is_current = col("is_current")
    binned_df = with_quantile_bin(
        cells, value_col, "bin_no", by, N_BINS, when(~is_current, col("n_rows"))
    )
    bin_totals = binned_df.groupBy(*by, "bin_no").agg(
        F.sum(when(~is_current, col("weight"))).alias("reference"),
        F.sum(when(is_current, col("weight"))).alias("current"),
    )
    group_totals = bin_totals.groupBy(*by).agg(
        map_from_entries(collect_list(struct("bin_no", struct(*PERIODS)))).alias(
            "bins"
        ),
        *(F.sum(period).alias(period) for period in PERIODS),
    )
    bin_weights = try_element_at("bins", "bin_no")
    return (
        group_totals.dropna(subset=PERIODS)
        .withColumn("bin_no", explode(sequence(lit(1), lit(N_BINS))))
        .select(
            *by,
            "bin_no",
            *(
                share(bin_weights[period], col(period)).alias(f"{period}_share")
                for period in PERIODS
            ),
        )
        .withColumn(
            "contribution", stability_term(col("reference_share"), col("current_share"))
        )
        .withColumn("psi", F.sum("contribution").over(Window.partitionBy(*by)))
    )


def score_stability(
    df: DataFrame, score_col: str, weight_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``stability_by_bin`` from row-level scores. ``df`` must have an ``is_current`` column."""
    cells = df.groupBy(*by, "is_current", score_col).agg(
        count("*").alias("n_rows"), F.sum(weight_col).alias("weight")
    )
    return stability_by_bin(materialise(cells), score_col, by)


def feature_stability(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each feature's ``csi`` and its new and vanished levels, for each group present in both periods.

    Numeric features are binned by reference decile and categorical features by value. Nulls get a separate bin.
    """
    group_cols = [*by, "feature"]
    counts = _value_counts(df, features, by)
    bin_counts = (
        lookup_join(
            counts,
            quantile_edges(counts, "number", group_cols, N_BINS, col("reference")),
            group_cols,
        )
        .groupBy(
            *group_cols,
            bin_number("number", "edges", N_BINS - 1).alias("bin_no"),
            "level",
        )
        .agg(*(F.sum(period).alias(period) for period in PERIODS))
    )
    period_totals = counts.groupBy(*group_cols).agg(
        *(F.sum(period).alias(f"all_{period}") for period in PERIODS)
    )

    def levels_missing_from(period: str) -> Column:
        return sort_array(collect_list(when(col(period) == 0, col("level"))))

    return (
        lookup_join(
            bin_counts,
            period_totals.filter("all_reference > 0 and all_current > 0"),
            group_cols,
            "inner",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(
                stability_term(
                    *(share(col(period), col(f"all_{period}")) for period in PERIODS)
                )
            ).alias("csi"),
            levels_missing_from("reference").alias("new_levels"),
            levels_missing_from("current").alias("vanished_levels"),
        )
    )


def with_feature_bins(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace each numeric feature with its ``feature_stability`` bin number. Categorical features are unchanged."""
    numeric_features = [
        name for name in features if infer_feature_kind(df, name) == "numeric"
    ]
    if not numeric_features:
        return df
    edges = quantile_edges(
        _value_counts(df, numeric_features, by),
        "number",
        [*by, "feature"],
        N_BINS,
        col("reference"),
    )
    edge_cols = (
        F.max(when(col("feature") == name, col("edges"))).alias(f"_edges_{name}")
        for name in numeric_features
    )
    bin_cols = {
        name: bin_number(name, f"_edges_{name}", N_BINS - 1)
        for name in numeric_features
    }
    return (
        lookup_join(df, edges.groupBy(*by).agg(*edge_cols), by)
        .withColumns(bin_cols)
        .select(*df.columns)
    )


def _value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count the rows in each period by group, ``feature`` and value (``number`` or ``level``)."""

    def build_feature_fields(name: str) -> dict[str, Column | str]:
        number, level = (
            (col(name), lit(None))
            if infer_feature_kind(df, name) == "numeric"
            else (lit(None), col(name))
        )
        return {
            "feature": name,
            "number": number.cast("double"),
            "level": level.cast("string"),
        }

    return materialise(
        df.select(
            *by, "is_current", explode_alternatives(map(build_feature_fields, features))
        )
        .groupBy(*by, "feature", "number", "level")
        .agg(
            count_if(~col("is_current")).alias("reference"),
            count_if("is_current").alias("current"),
        )
    )


def gini_change(
    df: DataFrame,
    rate_col: str,
    claims_col: str,
    exposure_col: str,
    key_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Compute exposure-weighted Ginis and a bootstrap z-test of their change, for each group present in both periods."""
    ginis = gini_with_variance(
        df,
        col(rate_col),
        col(exposure_col),
        col(claims_col),
        key_col,
        [*by, "is_current"],
    )
    comparison_df = ginis.groupBy(*by).agg(
        min_by("gini", "is_current").alias("gini_ref"),
        max_by("gini", "is_current").alias("gini_cur"),
        (max_by("gini", "is_current") - min_by("gini", "is_current")).alias(
            "gini_change"
        ),
        when(count("variance") == 2, sqrt(F.sum("variance"))).alias("se"),
        count("*").alias("periods"),
    )
    p_value = two_sided_normal_tail(try_divide("gini_change", "se"))
    return (
        comparison_df.filter(col("periods") == 2)
        .drop("periods")
        .withColumn("p_value", p_value)
    )
