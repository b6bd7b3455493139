"""Out-of-fold predictions from MLlib random forests, which capture non-linear effects and interactions automatically.

Rows are aggregated into cells by fold and binned features. Under squared loss, training on cell means weighted by row
count is equivalent to training on the rows, so one aggregation is reused for every fold and target.
A forest trains all its trees together, so it needs one pass per level, whereas boosting needs one per level and tree.
"""

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count

from ratecraft.functions.draws import DEFAULT_SEED
from ratecraft.operators.binning import Bins
from ratecraft.operators.specification import infer_feature_kind
from ratecraft.session import materialise, union_all

_CELLS_PER_TASK = 20_000


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for each fold's forest. Trees differ because each node samples ``feature_share`` of the features.

    A numeric feature with at most ``max_cuts`` distinct values can be split between any two of them.
    """

    n_trees: int = 20
    tree_depth: int = 8
    feature_share: float = 0.8
    min_leaf_rows: int = 50
    max_cuts: int = 128

    def estimator(self, n_rows: int, n_bins: int) -> RandomForestRegressor:
        """Build the MLlib estimator for cells aggregated from ``n_rows`` rows."""
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.tree_depth,
            featureSubsetStrategy=str(float(self.feature_share)),
            minWeightFractionPerNode=min(self.min_leaf_rows / n_rows, 0.49),
            maxBins=max(n_bins, 2),
            # Bootstrapping would drop whole cells, regardless of how many rows they represent.
            bootstrap=False,
            featuresCol="_features",
            weightCol="_rows",
            predictionCol="_found",
            seed=DEFAULT_SEED,
        )


def with_out_of_fold_predictions(
    df: DataFrame,
    features: Sequence[str],
    baselines: Mapping[str, Sequence[Column]],
    config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Add ``predicted_<target>`` for each target, scoring each ``fold`` with a model trained on the other folds.

    ``baselines[target][k]`` is the prediction of a baseline trained without fold k; the forest fits its residuals.
    String features are categorical. Features may be null, but targets must not be. With a single fold, only the
    baseline is used. ``df`` is scanned several times, so it should be materialised first.
    """
    bins = Bins.learn(df, features, config.max_cuts)
    code_cols = bins.code_columns()
    binned_df = bins.with_codes(df)
    mean_residuals = (
        avg(F.col(target) - baseline).alias(f"_{target}_{fold}")
        for target, per_fold in baselines.items()
        for fold, baseline in enumerate(per_fold)
    )
    cells = materialise(
        binned_df.groupBy("fold", *code_cols).agg(
            count("*").alias("_rows"), *mean_residuals
        )
    )
    fold_sizes = {
        fold: sizes
        for fold, *sizes in cells.groupBy("fold")
        .agg(count("*"), F.sum("_rows"))
        .collect()
    }
    baseline_cols = {
        f"predicted_{target}": array(*per_fold)[F.col("fold")]
        for target, per_fold in baselines.items()
    }
    if len(fold_sizes) < 2:
        return df.withColumns(baseline_cols)

    n_cells, n_rows = map(sum, zip(*fold_sizes.values()))
    n_bins = [len(splits) + 1 for splits in bins.splits.values()]
    # MLlib rejects categorical features with more levels than training cells, so those are treated as numeric.
    min_train_cells = n_cells - max(fold_sizes.values())[0]
    categorical_mask = [infer_feature_kind(df, name) != "numeric" for name in features]
    cardinalities = {
        col: n
        for col, n, is_categorical in zip(code_cols, n_bins, categorical_mask)
        if is_categorical and n <= min_train_cells
    }
    # MLlib samples split thresholds per partition, so partition and sort by value to keep results deterministic.
    partitioned_cells = cells.repartition(
        math.ceil(n_cells / _CELLS_PER_TASK), *code_cols
    ).sortWithinPartitions("fold", *code_cols)
    training_df, scoring_df = (
        materialise(_assemble_features(input_df, code_cols, cardinalities))
        for input_df in (partitioned_cells, binned_df.withColumns(baseline_cols))
    )

    def fit_fold(fold: int, target: str) -> RandomForestRegressionModel:
        estimator = config.estimator(
            n_rows - fold_sizes[fold][1], max(n_bins)
        ).setLabelCol(f"_{target}_{fold}")
        return estimator.fit(training_df.filter(F.col("fold") != fold))

    fold_targets = list(product(fold_sizes, baselines))
    scored_by_fold = {
        fold: scoring_df.filter(F.col("fold") == fold) for fold in fold_sizes
    }
    with ThreadPoolExecutor(len(fold_targets)) as pool:
        for (fold, target), model in zip(
            fold_targets, pool.map(fit_fold, *zip(*fold_targets))
        ):
            predicted = F.col(f"predicted_{target}") + F.col("_found")
            scored_by_fold[fold] = (
                model.transform(scored_by_fold[fold])
                .withColumn(f"predicted_{target}", predicted)
                .drop("_found")
            )
    return union_all(
        scored_by_fold[fold].drop("_features") for fold in sorted(fold_sizes)
    )


def _assemble_features(
    df: DataFrame, code_cols: Sequence[str], cardinalities: Mapping[str, int]
) -> DataFrame:
    """Replace ``code_cols`` with a ``_features`` vector, marking the columns in ``cardinalities`` as categorical."""
    for col, n_levels in cardinalities.items():
        metadata = {"ml_attr": {"type": "nominal", "num_vals": n_levels}}
        df = df.withColumn(col, F.col(col).cast("double")).withMetadata(col, metadata)
    return (
        VectorAssembler(inputCols=list(code_cols), outputCol="_features")
        .transform(df)
        .drop(*code_cols)
    )
