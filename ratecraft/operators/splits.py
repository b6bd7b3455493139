"""Fixed-size sampling, time-based splits and walk-forward folds."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from ratecraft.functions.columns import band
from ratecraft.functions.draws import DEFAULT_SEED, uniform
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import fraction_divmod, with_row_index


def with_fixed_sample(
    df: DataFrame, key: str, size: int, output_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly ``size`` rows (or all, if fewer), choosing the unique keys with the smallest random draws."""
    sort_key = struct(uniform(key, "sample", seed).alias("draw"), col(key).alias("key"))
    n_rows = df.count()
    fraction = (size + 6 * math.sqrt(size) + 10) / max(n_rows, 1)
    while True:
        # Pre-filter so that only rows likely to be among the smallest draws are sorted.
        candidates = df.select(sort_key.alias("ticket")).filter(
            col("ticket.draw") < fraction
        )
        n_sampled, max_sort_key = (
            candidates.orderBy("ticket")
            .limit(size)
            .agg(count("*"), F.max("ticket"))
            .first()
        )
        if n_sampled == min(size, n_rows):
            break
        fraction *= 2
    cutoff = (
        struct(lit(max_sort_key.draw).alias("draw"), lit(max_sort_key.key).alias("key"))
        if max_sort_key
        else None
    )
    return df.withColumn(
        output_col, lit(False) if cutoff is None else sort_key <= cutoff
    )


def split_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    fractions: Mapping[str, float],
    output_col: str = "part",
) -> DataFrame:
    """Assign rows to consecutive named splits. ``order_by`` must have no ties. Split boundaries are rounded down."""
    indexed_df = lookup_join(
        with_row_index(df, order_by, "_position"), df.agg(count("*").alias("_n")), ()
    )
    boundaries = [
        fraction_divmod(col("_n"), fraction)[0]
        for fraction in accumulate(list(fractions.values())[:-1])
    ]
    return indexed_df.withColumn(
        output_col, band("_position", boundaries, list(fractions))
    ).drop("_position", "_n")


class Fold(NamedTuple):
    """A fold's training periods and its later validation period."""

    train: tuple[int, ...]
    train_end: int
    valid: int


def walk_forward_folds(
    periods: Iterable[int], n_folds: int = 3, gap: int = 1, min_train: int = 2
) -> list[Fold]:
    """Build expanding-window folds over integer periods, such as years or months.

    ``gap`` periods are excluded before each validation period, because their claims would not
    have been fully reported when the model was fitted.
    """
    periods = sorted(set(periods))
    folds = [
        Fold(tuple(p for p in periods if p < v - gap), v - gap - 1, v)
        for v in periods[-n_folds:]
    ]
    return [fold for fold in folds if len(fold.train) >= min_train]
