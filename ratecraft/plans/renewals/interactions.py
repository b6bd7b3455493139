"""Pairwise feature interactions in price sensitivity."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators import causal
from ratecraft.plans.renewals.elasticity import Study


def elasticity_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal price effect and its interaction component for each cell of each feature pair.

    ``additive_effect`` is the fitted value from a main-effects model, and ``interaction`` is the residual.
    Compare the residual with ``se``, as cells with few offers are noisy.
    """
    study = Study.of(spark, data_dir)
    feature_pairs = explode_alternatives(
        {"feature_a": a, "feature_b": b, "level_a": col(a), "level_b": col(b)}
        for a, b in combinations(sorted(study.design.levels), 2)
    )
    cells = (
        causal.slope_sums(study.rows, study.cross_fit())
        .select("*", feature_pairs)
        .groupBy("feature_a", "feature_b", "level_a", "level_b")
        .agg(
            F.sum("n_rows").alias("n_offers"),
            (F.sum("outcome") / F.sum("n_rows")).alias("renewal_rate"),
            *causal.slope_with_error(),
        )
    )
    # The model's limit on terms bounds the number of cells in each pandas group.
    schema = f"{cells.schema.toDDL()}, additive_effect double"
    fitted = cells.groupBy("feature_a", "feature_b").applyInPandas(
        _with_additive_fit, schema
    )
    return fitted.withColumn("interaction", col("effect") - col("additive_effect"))


def _with_additive_fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Add ``additive_effect``, a weighted least squares fit of the main effects for one feature pair."""
    row_idx, col_idx = (
        pd.factorize(cells[level], sort=True)[0] for level in ("level_a", "level_b")
    )
    weights, totals = np.zeros((2, row_idx.max() + 1, col_idx.max() + 1))
    weights[row_idx, col_idx] = cells["n_offers"] * cells["effect"].notna()
    totals[row_idx, col_idx] = cells["n_offers"] * cells["effect"].fillna(0)
    gram_matrix = np.block(
        [
            [np.diag(weights.sum(axis=1)), weights],
            [weights.T, np.diag(weights.sum(axis=0))],
        ]
    )
    coefs = np.linalg.lstsq(
        gram_matrix,
        np.concatenate([totals.sum(axis=1), totals.sum(axis=0)]),
        rcond=1e-13,
    )[0]
    additive_effects = coefs[row_idx] + coefs[len(weights) + col_idx]
    return cells.assign(
        additive_effect=np.where(cells["effect"].notna(), additive_effects, np.nan)
    )
