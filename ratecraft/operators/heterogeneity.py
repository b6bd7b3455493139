"""Test for treatment effect heterogeneity using sorted group average effects (Chernozhukov et al., 2018).

Rows are sorted by their out-of-fold predicted effect. If the model only fits noise, the estimated group effects will
be similar, regardless of how much the predictions vary.
"""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, when

from ratecraft.operators.causal import N_FOLDS, NO_EFFECT, cross_fit, estimate_effects
from ratecraft.operators.design import Design
from ratecraft.operators.ordering import with_row_index
from ratecraft.session import materialise


def out_of_fold_effect(df: DataFrame, design: Design) -> Column:
    """Predict the out-of-fold treatment effect for each row of a ``prepare_experiment`` DataFrame.

    A row's fold is also excluded when computing the residuals that the effect model is fitted on.
    """

    def predict_fold(fold: int) -> Column:
        train_df = df.filter(col("fold") != fold)
        effect = (
            estimate_effects(train_df, [(cross_fit(train_df, [design])[0], design)])[0]
            or NO_EFFECT
        )
        # Round so that floating-point noise in the sums does not affect the row order.
        return when(
            col("fold") == fold,
            effect.design.linear_predictor(effect.coefficients.round(10)),
        )

    with ThreadPoolExecutor(N_FOLDS) as pool:
        return coalesce(*pool.map(predict_fold, range(N_FOLDS)))


def with_ntile(
    df: DataFrame, order_by: Sequence[str], n_groups: int, output_col: str
) -> DataFrame:
    """Add a 1-based ntile column. Group sizes differ by at most one, and ``order_by`` must have no ties."""
    materialised_df = materialise(df)
    ntile = expr(
        f"int(1 + {n_groups} * position div {max(materialised_df.count(), 1)})"
    )
    return (
        with_row_index(materialised_df, order_by)
        .withColumn(output_col, ntile)
        .drop("position")
    )


def ate_difference_test(
    lowest: Row | None, highest: Row | None
) -> tuple[float | None, float | None]:
    """Return the ATE difference and its one-sided p-value from two groups' ``ate`` and ``se``; None where undefined."""
    if not lowest or not highest or lowest.ate is None or highest.ate is None:
        return None, None
    difference = highest.ate - lowest.ate
    std_error = math.hypot(lowest.se, highest.se)
    return difference, (
        math.erfc(difference / std_error / math.sqrt(2)) / 2 if std_error else None
    )
