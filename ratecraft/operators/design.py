"""Design matrices for linear models: dummy-coded factors, numeric features and pairwise interactions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from ratecraft.functions.columns import (
    add_up,
    all_of,
    map_levels,
    explode_alternatives,
    all_not_null,
)
from ratecraft.operators.experience import level_weights

INTERCEPT = ("intercept", "base")
CONTINUOUS = "continuous"


@dataclass(frozen=True)
class Design:
    """Design matrix spec. ``levels`` holds training levels as strings, base first. Unseen values map to the base."""

    levels: Mapping[str, Sequence[str]]
    numbers: Sequence[str] = ()
    interactions: Sequence[Sequence[str]] = ()

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        factors: Sequence[str],
        numeric_features: Sequence[str] = (),
        bases: Mapping[str, str] | None = None,
        base_weight: Column | None = None,
    ) -> "Design":
        """Learn factor levels. Each base comes from ``bases``, else the largest total ``base_weight``, else the first level."""
        levels = {}
        for name, weights in level_weights(df, factors, base_weight).items():
            base = (bases or {}).get(name)
            if base not in weights and base_weight is not None:
                base = max(
                    weights, key=lambda level: round(weights[level], 9), default=None
                )
            levels[name] = sorted(weights, key=lambda level: level != base)
        return cls(levels, tuple(numeric_features))

    def crossed(self, *pairs: Sequence[str]) -> "Design":
        """Return a copy with interaction terms added for each pair of features."""
        return replace(self, interactions=(*self.interactions, *pairs))

    def without(self, *features: str) -> "Design":
        """Return a copy without the given features or their interactions."""
        return Design(
            {
                name: levels
                for name, levels in self.levels.items()
                if name not in features
            },
            tuple(name for name in self.numbers if name not in features),
            tuple(pair for pair in self.interactions if not set(pair) & set(features)),
        )

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return [*self.levels, *self.numbers]

    @property
    def terms(self) -> list[tuple[str, str]]:
        """``(feature, level)`` for each design matrix column. Interaction names and levels are joined with ':'."""
        terms = [INTERCEPT]
        for block in self._blocks():
            terms += [
                (":".join(block), ":".join(parts))
                for parts in product(*map(self.term_levels, block))
            ]
        return terms

    def term_levels(self, feature: str) -> Sequence[str]:
        """Return a factor's non-base levels, or ``[CONTINUOUS]`` for a numeric feature."""
        return self.levels[feature][1:] if feature in self.levels else [CONTINUOUS]

    def feature_columns(self, batch: pd.DataFrame) -> dict[str, np.ndarray]:
        """Build each feature's design matrix columns. Factor columns in ``batch`` must be strings."""
        columns = {name: batch[[name]].to_numpy(float) for name in self.numbers}
        for name, levels in self.levels.items():
            level_indices = pd.Index(levels).get_indexer(batch[name])
            columns[name] = (
                level_indices[:, None] == np.arange(1, len(levels))
            ).astype(float)
        return columns

    def matrix(
        self, batch: pd.DataFrame, columns: Mapping[str, np.ndarray] | None = None
    ) -> np.ndarray:
        """Build the design matrix for a batch. Designs with the same levels can share their ``feature_columns``."""
        columns = self.feature_columns(batch) if columns is None else columns
        outer_products = [
            np.einsum("ri,rj->rij", columns[a], columns[b])
            for a, b in self.interactions
        ]
        interaction_blocks = [
            block.reshape(len(batch), block.shape[1] * block.shape[2])
            for block in outer_products
        ]
        return np.hstack(
            [
                np.ones((len(batch), 1)),
                *(columns[name] for name in self.features),
                *interaction_blocks,
            ]
        )

    def linear_predictor(self, coefficients: Sequence[float]) -> Column:
        """Build the linear predictor expression, using one coefficient lookup per feature or interaction."""
        contributions = [lit(float(coefficients[0]))]
        for block in self._blocks():
            coef_by_level = {
                level: float(coef)
                for (name, level), coef in zip(self.terms, coefficients)
                if name == ":".join(block)
            }
            level = when(
                all_not_null(*block),
                concat_ws(":", *(self._level(name) for name in block)),
            )
            contributions.append(
                coalesce(map_levels(level, coef_by_level), lit(0.0))
                * self._value(block)
            )
        return add_up(contributions)

    def encode(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return the non-zero design matrix entries in long format (``term``, ``term_value``), excluding the intercept."""

        def encode_block(block: Sequence[str]) -> dict[str, Column]:
            parts = [
                (
                    concat(lit(f"{name}="), self._level(name))
                    if name in self.levels
                    else lit(name)
                )
                for name in block
            ]
            has_term = all_of(
                self._level(name).isin(list(self.term_levels(name))) for name in block
            )
            return {
                "term": concat_ws(":", *parts),
                "term_value": when(has_term, self._value(block)),
            }

        return df.select(
            *passthrough_cols, explode_alternatives(map(encode_block, self._blocks()))
        ).where(col("term_value") != 0)

    def _blocks(self) -> list[Sequence[str]]:
        return [*((name,) for name in self.features), *self.interactions]

    def _level(self, feature: str) -> Column:
        return (
            col(feature).cast("string") if feature in self.levels else lit(CONTINUOUS)
        )

    def _value(self, block: Sequence[str]) -> Column:
        value = lit(1.0)
        for name in block:
            value = value if name in self.levels else value * col(name)
        return value
