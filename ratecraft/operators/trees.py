"""Storage and scoring for ensembles of symmetric (oblivious) trees on the log scale.

A symmetric tree applies the same split at every node of a level, so a row's leaf index has
one bit per split.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, nanvl, pandas_udf, size, struct, when

from ratecraft.functions.columns import band
from ratecraft.session import create_local_df
from ratecraft.sources.tables import SCHEMAS

# A model is sent to every task, so its size is checked when it is loaded.
MAX_LEAVES = 2_000_000


class Split(NamedTuple):
    """A condition that is true if the feature exceeds ``threshold`` or equals ``category``, and false for nulls."""

    feature: str
    threshold: float | None = None
    category: str | None = None


class Tree(NamedTuple):
    """A symmetric tree. A true split k adds 2**k to the leaf index. ``leaf_weights`` counts training rows per leaf."""

    splits: Sequence[Split]
    leaf_values: np.ndarray
    leaf_weights: np.ndarray


@dataclass(frozen=True)
class TreeEnsemble:
    """A model whose log prediction is the sum of a row's leaf values."""

    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, df: DataFrame) -> "TreeEnsemble":
        """Load a model from a DataFrame with one tree per row."""
        if (df.agg(F.sum(size("leaf_values"))).first()[0] or 0) > MAX_LEAVES:
            raise ValueError(f"A model may have at most {MAX_LEAVES} leaves")
        trees = [
            Tree(
                [Split(*split) for split in row.splits],
                np.array(row.leaf_values),
                np.array(row.leaf_weights),
            )
            for row in sorted(df.collect(), key=lambda row: row.tree_id)
        ]
        return cls(trees)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with the ``boosted_trees`` schema, so it can replace that table."""
        rows = [
            (
                tree_id,
                [split._asdict() for split in tree.splits],
                tree.leaf_values,
                tree.leaf_weights,
            )
            for tree_id, tree in enumerate(self.trees)
        ]
        return create_local_df(spark, rows, SCHEMAS["boosted_trees"])

    @property
    def features(self) -> list[str]:
        """The sorted names of the columns used in splits."""
        return sorted({split.feature for tree in self.trees for split in tree.splits})

    def inputs(self) -> list[Column]:
        """Return the input columns for ``leaves``. There is always at least one, to preserve a batch's row count."""
        categorical = {
            split.feature
            for tree in self.trees
            for split in tree.splits
            if split.threshold is None
        }
        columns = [
            col(name).cast("string" if name in categorical else "double").alias(name)
            for name in self.features
        ]
        return columns or [lit(0).alias("constant")]

    def cell(self) -> list[Column]:
        """Bin the ``inputs`` so that feature values no split distinguishes share one representative value.

        Numeric values map to the smallest threshold they do not exceed, and categories without a split map to null.
        """

        def bin_feature(name: str) -> Column:
            splits = {
                split
                for tree in self.trees
                for split in tree.splits
                if split.feature == name
            }
            if any(split.threshold is None for split in splits):
                category = col(name).cast("string")
                return when(
                    category.isin([split.category for split in splits]), category
                )
            thresholds = sorted(
                {split.threshold for split in splits if not math.isnan(split.threshold)}
            )
            # Treat NaN as null: it satisfies no split, but Spark would order it above every threshold.
            return band(
                nanvl(col(name).cast("double"), lit(None)),
                thresholds,
                [*thresholds, math.inf],
                closed="right",
            )

        return [bin_feature(name).alias(name) for name in self.features] or [
            lit(True).alias("constant")
        ]

    def leaves(self, batch: pd.DataFrame) -> Iterator[np.ndarray]:
        """Yield each tree's leaf indices for a batch of ``inputs``. Each distinct split is evaluated once."""
        split_masks: dict[Split, np.ndarray] = {}
        for tree in self.trees:
            leaf_indices = np.zeros(
                len(batch), np.min_scalar_type(len(tree.leaf_values) - 1)
            )
            for split in reversed(tree.splits):
                if split not in split_masks:
                    values = batch[split.feature].to_numpy()
                    split_masks[split] = (
                        values == split.category
                        if split.threshold is None
                        else values > split.threshold
                    )
                leaf_indices += leaf_indices + split_masks[split]
            yield leaf_indices

    def sum_by_leaf(
        self, lookup_tables: Sequence[np.ndarray], field_names: Sequence[str]
    ) -> Column:
        """Look up a row's leaf in each tree's (leaf, field) table and return the sums across trees as a struct."""

        @pandas_udf(", ".join(f"`{name}` double" for name in field_names))
        def sum_by_leaf(batch: pd.DataFrame) -> pd.DataFrame:
            total = np.zeros((len(batch), len(field_names)))
            for table, leaf_indices in zip(lookup_tables, self.leaves(batch)):
                total += table.take(leaf_indices, axis=0)
            return pd.DataFrame(total, columns=list(field_names))

        return sum_by_leaf(struct(*self.inputs()))

    def predict(self) -> Column:
        """Return the predicted mean as a column expression over the model's features."""
        return exp(
            self.sum_by_leaf(
                [tree.leaf_values[:, None] for tree in self.trees], ["log_mean"]
            )["log_mean"]
        )
