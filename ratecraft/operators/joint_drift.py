"""Multivariate drift detection using a classifier two-sample test (Lopez-Paz and Oquab, 2017).

If a classifier can separate held-out current and reference rows, the two periods differ, and its odds estimate their
density ratio. The classifier boosts lookup tables: each round sums the residuals in every cell of every feature and
feature pair, and adds the table with the most evidence. Unlike a tree, it can detect drift in a pair even when neither
feature has drifted marginally. Each round is a single aggregation shared by all groups and folds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    expr,
    get,
    greatest,
    lit,
    log1p,
    max_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from ratecraft.functions.columns import clip
from ratecraft.functions.draws import key_hash
from ratecraft.operators.drift import with_feature_bins
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.metrics import gini, lorenz_steps
from ratecraft.session import materialise, materialise_without_stats, spread, union_all

N_FOLDS = 5
DRIFT_Z_THRESHOLD = 3

# Log odds are clipped to this bound to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class PeriodClassifier:
    """The result of ``classify_periods``.

    ``scored`` contains each row's key, group, ``is_current`` label and out-of-fold ``p_current``.
    ``evidence`` contains the log-likelihood gain per group and selected feature ``combination``.
    """

    scored: DataFrame
    evidence: DataFrame


def classify_periods(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    by: Sequence[str],
    n_rounds: int = 5,
    order: int = 2,
) -> PeriodClassifier:
    """Train a classifier per group to predict ``is_current`` from combinations of up to ``order`` features.

    Features are binned as for their stability indices, and may be null. ``rows`` is read twice, so it should be
    materialised. Folds are assigned by hashing the key, and a row's label never leaks into the tables that score it.
    """
    fold = pmod(key_hash(key, "drift fold"), lit(N_FOLDS)).cast("int").alias("fold")
    bins = (xxhash64(name).alias(name) for name in features)
    binned_df = materialise(
        with_feature_bins(rows, features, by).select(
            key, *by, "is_current", fold, *bins
        )
    )
    cell_keys = [*by, "fold", *features]
    learner_keys = [*by, "learner"]
    train_df = _fold_training_cells(binned_df, [*by, *features])
    base_log_odds = expr(
        "ln((sum(current) + 0.5) / (sum(n - current) + 0.5)) as log_odds"
    )
    state = lookup_join(
        train_df, train_df.groupBy(*learner_keys).agg(base_log_odds), learner_keys
    )

    candidates = [
        names for size in range(1, order + 1) for names in combinations(features, size)
    ]
    entries = array(*(xxhash64(*names) for names in candidates))
    selections = []
    for _ in range(n_rounds):
        state = materialise_without_stats(state)
        best_df = materialise(_best_tables(state, entries, learner_keys))
        selections.append(
            materialise(
                best_df.select(*learner_keys, "candidate", "evidence").distinct()
            )
        )
        keyed_df = lookup_join(state, selections[-1], learner_keys).withColumn(
            "entry", get(entries, "candidate")
        )
        updates_df = lookup_join(
            keyed_df,
            best_df.select(*learner_keys, "entry", "step"),
            [*learner_keys, "entry"],
        )
        log_odds = clip(
            expr("log_odds + coalesce(step, 0)"), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        state = updates_df.withColumn("log_odds", log_odds).select(*state.columns)

    holdout_df = state.filter("is_scored").withColumnRenamed("learner", "fold")
    predictions_df = holdout_df.select(
        *cell_keys, _predicted_probability().alias("p_current")
    )
    combination = lit([":".join(names) for names in candidates])[
        col("candidate")
    ].alias("combination")
    return PeriodClassifier(
        materialise(
            lookup_join(binned_df, predictions_df, cell_keys).select(
                key, *by, "is_current", "p_current"
            )
        ),
        union_all(selections)
        .groupBy(*by, combination)
        .agg((F.sum("evidence") / N_FOLDS).alias("evidence")),
    )


def auc_drift_test(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_reference``, ``n_current``, ``auc``, ``auc_limit`` and a ``drifted`` flag for each group.

    A group has drifted if its AUC exceeds 0.5 plus ``DRIFT_Z_THRESHOLD`` standard errors of the Mann-Whitney statistic.
    """
    steps_df = lorenz_steps(
        scored_df, "p_current", ~col("is_current"), col("is_current"), by
    )
    n, m = F.sum("x"), F.sum("y")
    metrics_df = steps_df.groupBy(*by).agg(
        n.cast("long").alias("n_reference"),
        m.cast("long").alias("n_current"),
        ((1 + gini()) / 2).alias("auc"),
        (0.5 + DRIFT_Z_THRESHOLD * sqrt(try_divide(n + m + 1, 12 * n * m))).alias(
            "auc_limit"
        ),
    )
    return metrics_df.withColumn("drifted", col("auc") > col("auc_limit"))


def density_ratio() -> Column:
    """Return the estimated current-to-reference density ratio of a row's features.

    Used as an importance weight, it shifts reference rows towards the current distribution. The correction is only
    partial for sparse cells, whose estimates were shrunk.
    """
    return expr("p_current / (1 - p_current) * n_reference / n_current")


def _fold_training_cells(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count training-fold rows per cell and ``learner``. ``is_scored`` flags cells with rows in the held-out fold."""

    def count_rows(is_holdout: Column) -> Column:
        n = count_if(~is_holdout)
        n_current = count_if(~is_holdout & col("is_current"))
        return struct(
            n.alias("n"),
            n_current.alias("current"),
            bool_or(is_holdout).alias("is_scored"),
        )

    fold_counts = array(*(count_rows(col("fold") == fold) for fold in range(N_FOLDS)))
    cells_df = spread(
        materialise(binned_df.groupBy(*keys).agg(fold_counts.alias("counts")))
    )
    return cells_df.select(*keys, posexplode("counts").alias("learner", "own")).select(
        *keys, "learner", "own.*"
    )


def _predicted_probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def _best_tables(
    state: DataFrame, entries: Column, learner: Sequence[str]
) -> DataFrame:
    """Select each learner's ``candidate`` table with the most ``evidence``, with a log-odds ``step`` per ``entry``.

    Each entry's residual count of current rows is shrunk by a credibility factor based on its table's variance in
    excess of sampling noise. The evidence is the log-likelihood ratio of that variance against zero, so tables with
    many sparse entries are not favoured by chance.
    """
    train_df = state.filter("n > 0").withColumn("p", _predicted_probability())
    sums_df = (
        train_df.select(
            *learner,
            "n",
            "current",
            "p",
            posexplode(entries).alias("candidate", "entry")
        )
        .groupBy(*learner, "candidate", "entry")
        .agg(
            *map(
                expr,
                [
                    "sum(n) n",
                    "sum(current - n * p) excess",
                    "sum(n * p) due",
                    "sum(n * p * (1 - p)) noise",
                ],
            )
        )
    )
    table_window = Window.partitionBy(*learner, "candidate")
    learner_window = Window.partitionBy(*learner)
    chi2 = expr("excess * excess / noise")
    variance = greatest(F.sum(chi2 - 1).over(table_window), lit(0.0)) / F.sum(
        "noise"
    ).over(table_window)
    credibility_df = sums_df.repartition(*learner).withColumn(
        "z", variance / (variance + 1 / col("noise"))
    )
    # Round so that floating-point noise in the sums does not affect table selection or break ties between rows.
    evidence = F.round(
        F.sum(col("z") * chi2 + log1p(-col("z"))).over(table_window) / 2, 6
    )
    best = max_by("candidate", struct("evidence", -col("candidate"))).over(
        learner_window
    )
    step = expr(
        "round(log1p(z * excess / due) - log1p(-z * excess / (n - due)), 9) as step"
    )
    best_df = (
        credibility_df.withColumn("evidence", evidence)
        .withColumn("best", best)
        .filter("candidate = best")
    )
    return best_df.select(*learner, "candidate", "evidence", "entry", step)
