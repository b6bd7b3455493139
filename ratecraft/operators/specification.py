"""Record a model's feature specification from training data and validate new data against it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import NumericType

from ratecraft.functions.columns import explode_alternatives
from ratecraft.operators.experience import level_weights
from ratecraft.sources import files
from ratecraft.sources.tables import SchemaError


def infer_feature_kind(rows: DataFrame, name: str) -> str:
    """Return 'numeric' or 'categorical' based on the column's data type."""
    return (
        "numeric"
        if isinstance(rows.schema[name].dataType, NumericType)
        else "categorical"
    )


@dataclass(frozen=True)
class FeatureSpec:
    """Each feature's ``kind`` and either its ``levels`` or ``min`` and ``max``. Ranges are recorded, not enforced."""

    features: Mapping[str, dict]

    @classmethod
    def record(cls, rows: DataFrame, names: Sequence[str]) -> "FeatureSpec":
        """Build a specification from the named columns. Raises ``SchemaError`` if any are missing."""
        if missing_cols := [name for name in names if name not in rows.columns]:
            raise SchemaError(f"Missing feature columns: {missing_cols}")
        features: dict[str, dict] = {
            name: {"kind": infer_feature_kind(rows, name)} for name in names
        }
        numeric_cols = [
            name for name in names if infer_feature_kind(rows, name) == "numeric"
        ]
        for name, levels in level_weights(
            rows, [name for name in names if name not in numeric_cols]
        ).items():
            features[name]["levels"] = list(levels)
        if numeric_cols:
            ranges = rows.agg(
                *(
                    struct(F.min(c).alias("min"), F.max(c).alias("max"))
                    for c in numeric_cols
                )
            ).first()
            for name, bounds in zip(numeric_cols, ranges):
                features[name] |= bounds.asDict()
        return cls(features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpec":
        """Read a specification from JSON."""
        return cls(files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the specification as JSON."""
        files.write_json(spark, path, self.features)

    def violations(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return violations per group: ``feature``, ``problem``, the offending ``level`` if any, and ``n_rows``."""

        def check_feature(name: str) -> dict[str, Column | str]:
            expected = self.features[name]
            level = lit(None).cast("string")
            if name not in rows.columns:
                problem = lit("missing_column")
            elif infer_feature_kind(rows, name) != expected["kind"]:
                problem = lit("wrong_kind")
            else:
                level = col(name).cast("string") if "levels" in expected else level
                problem = when(
                    level.isNotNull() & ~level.isin(expected.get("levels", [])),
                    "unseen_level",
                )
            return {"feature": name, "problem": problem, "level": level}

        violations_df = rows.select(
            *by, explode_alternatives(map(check_feature, self.features))
        ).filter(col("problem").isNotNull())
        return violations_df.groupBy(*violations_df.columns).agg(
            count("*").alias("n_rows")
        )
