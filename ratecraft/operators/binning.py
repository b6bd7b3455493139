"""Feature binning for boosted trees: candidate splits and the integer bin codes used to evaluate them."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    posexplode,
    when,
)

from ratecraft.operators.experience import MAX_LEVELS, totals_by_level
from ratecraft.operators.growing import BinLayout
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import running_totals
from ratecraft.operators.specification import infer_feature_kind
from ratecraft.operators.trees import Split
from ratecraft.session import create_local_df

# Every number is above this threshold, so splitting on it separates the nulls.
_ANY_NUMBER = -sys.float_info.max
MAX_CUTS = 64
# Up to this many levels, a per-row array search is faster than a join.
_LOW_CARDINALITY_THRESHOLD = 256


@dataclass(frozen=True)
class Bins:
    """Each feature's candidate splits.

    A numeric value's bin code is the number of ascending thresholds it exceeds. A category's code is
    its 1-based index. Nulls and categories unseen in training have code 0.
    """

    splits: Mapping[str, Sequence[Split]]

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], max_cuts: int = MAX_CUTS
    ) -> "Bins":
        """Fit one bin per category, and cut numeric features at ``max_cuts`` exact quantiles (every value if fewer)."""
        return cls.learn_each(df, features, [lit(True)], max_cuts)[0]

    @classmethod
    def learn_each(
        cls,
        df: DataFrame,
        features: Sequence[str],
        subset_filters: Sequence[Column],
        max_cuts: int = MAX_CUTS,
    ) -> list["Bins"]:
        """Fit separate bins for each subset of rows, as in ``learn``, in a single scan."""
        numeric_features = [
            name for name in features if infer_feature_kind(df, name) == "numeric"
        ]
        is_numeric = col("feature").isin(numeric_features)
        level = col("factor_level")
        counts_df = totals_by_level(
            df, features, array(*map(count_if, subset_filters)).alias("counts")
        )
        counts_df = counts_df.select(
            "feature", level, posexplode("counts").alias("subset", "rows")
        )
        counts_df = counts_df.filter(
            (col("rows") > 0) & (is_numeric | level.isNotNull())
        )
        keyed_df = counts_df.withColumn(
            "order", when(is_numeric, level.cast("double")).otherwise(-col("rows"))
        )
        totals_df = running_totals(
            keyed_df,
            ["order", "factor_level"],
            ["subset", "feature"],
            {"rows": col("rows")},
        )

        def quantile_index(cumulative_rows: Column) -> Column:
            return floor(cumulative_rows * max_cuts / col("rows_total"))

        ends_bin = quantile_index(col("rows_before") + col("rows")) > quantile_index(
            col("rows_before")
        )
        is_cut = (col("n_before") + 1 < col("n_total")) & (
            ends_bin | level.isNull() | (col("n_total") <= max_cuts)
        )
        splits_df = totals_df.filter(~is_numeric | is_cut).select(
            "subset", "feature", "n_before", "order", "factor_level"
        )
        split_rows = splits_df.limit(MAX_LEVELS * len(subset_filters) + 1).collect()
        if len(split_rows) > MAX_LEVELS * len(subset_filters):
            raise ValueError(
                f"{list(features)} have over {MAX_LEVELS} levels; merge the sparse ones first"
            )
        splits: list[dict[str, list[Split]]] = [
            {name: [] for name in features} for _ in subset_filters
        ]
        for subset, name, _, value, category in sorted(split_rows):
            threshold = _ANY_NUMBER if value is None else value
            splits[subset][name].append(
                Split(name, threshold)
                if name in numeric_features
                else Split(name, category=category)
            )
        return list(map(cls, splits))

    @classmethod
    def merged(cls, binnings: Sequence["Bins"]) -> "Bins":
        """Merge several binnings by taking the union of each feature's splits."""
        splits = {
            name: {split for bins in binnings for split in bins.splits[name]}
            for name in binnings[0].splits
        }
        return cls(
            {name: sorted(feature_splits) for name, feature_splits in splits.items()}
        )

    def recoding(self, finer_bins: "Bins") -> dict[str, np.ndarray]:
        """Return a lookup table from ``finer_bins`` codes to these codes for each feature whose splits differ."""
        lookups = {}
        for name, splits in self.splits.items():
            if splits != finer_bins.splits[name]:
                codes = {split: code for code, split in enumerate(splits, start=1)}
                lookup = np.array(
                    [0, *(codes.get(split, 0) for split in finer_bins.splits[name])]
                )
                lookups[name] = (
                    lookup
                    if finer_bins.splits[name][0].threshold is None
                    else np.maximum.accumulate(lookup)
                )
        return lookups

    def code_columns(self) -> list[str]:
        """Return the names of the bin code columns added by ``with_codes``."""
        return [f"_code_{index}" for index in range(len(self.splits))]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the ``code_columns``. High-cardinality categorical features are encoded with a lookup join."""
        codes = {}
        for name, (feature, splits) in zip(self.code_columns(), self.splits.items()):
            if len(splits) > _LOW_CARDINALITY_THRESHOLD and splits[0].threshold is None:
                levels = enumerate((split.category for split in splits), start=1)
                lookup_df = create_local_df(
                    df.sparkSession, levels, f"{name} int, _level string"
                )
                keyed_df = df.withColumn("_level", col(feature).cast("string"))
                df = lookup_join(keyed_df, lookup_df, ["_level"]).drop("_level")
                codes[name] = coalesce(name, lit(0))
            else:
                codes[name] = self._code(feature).cast("int")
        return df.withColumns(codes)

    def candidates(self) -> list[Split]:
        """Return all candidate splits, in the order used by ``slots``."""
        return [split for splits in self.splits.values() for split in splits]

    def slots(self) -> BinLayout:
        """Return the histogram layout: the slot of each bin code and the slot range that satisfies each split."""
        offsets = np.cumsum([0, *(len(splits) + 1 for splits in self.splits.values())])
        split_ranges = [
            (
                feature,
                slot,
                slot + 1 if split.threshold is None else offsets[feature + 1],
            )
            for feature, splits in enumerate(self.splits.values())
            for slot, split in enumerate(splits, start=offsets[feature] + 1)
        ]
        return BinLayout(
            list(self.splits),
            offsets,
            *np.array(split_ranges, np.intp).reshape(-1, 3).T,
        )

    def _code(self, feature: str) -> Column:
        splits = self.splits[feature]
        if splits and splits[0].threshold is None:
            position = array_position(
                lit([split.category for split in splits]), col(feature).cast("string")
            )
            return coalesce(position, lit(0))

        def build_search_sql(low: int, high: int) -> str:
            if low == high:
                return str(low)
            middle = (low + high) // 2
            condition = f"`{feature}` > double('{splits[middle].threshold!r}')"
            return f"if({condition}, {build_search_sql(middle + 1, high)}, {build_search_sql(low, middle)})"

        return expr(build_search_sql(0, len(splits)))
