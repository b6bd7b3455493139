"""Compare factor tables with their previous versions and with vendor tool exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratecraft.operators import tariffs
from ratecraft.sources.factor_csv import parse_vendor_files
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import read_table


def factor_csv_parity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: float = 0.001
) -> DataFrame:
    """Reconcile vendor exports against the internal factors for the same model version, level by level.

    Lines without a positive relativity, and levels unmatched on either side, are written out for follow-up.
    """
    run = Run.start(spark, "factor_csv_parity", out_dir)
    exports = read_table(spark, data_dir, "vendor_factor_files")
    lines = parse_vendor_files(exports)
    run.publish(
        "rejected_lines",
        lines.filter(col("relativity").isNull()).select("file_name", "line_no", "line"),
    )
    internal_factors = read_table(spark, data_dir, "factor_tables").join(
        exports.drop("csv_text"), ["model_name", "model_version"]
    )
    comparison = tariffs.parity(
        internal_factors,
        tariffs.first_valid_lines(lines, ["file_name"]),
        ["file_name"],
        tolerance,
    )
    run.publish(
        "one_sided_levels",
        comparison.filter(col("is_match").isNull()).drop("rel_diff", "is_match"),
    )
    return comparison.filter(col("is_match").isNotNull())


def factor_change_log(
    spark: SparkSession, data_dir: str, *, sign_off_pct: float = 5
) -> DataFrame:
    """Report each relativity's change from the previous model version, flagging changes that need sign-off."""
    return tariffs.change_log(
        read_table(spark, data_dir, "factor_tables"), sign_off_pct
    )
