"""Premium floors, referrals and reserve ranges derived from intervals around the stored pure premium predictions.

Each job calibrates on one accident year and reports on the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, grouping, lit, sqrt, when

from ratecraft.operators import conformal
from ratecraft.operators.experience import segment_profile
from ratecraft.plans.inputs import load_premium_predictions
from ratecraft.session import materialise
from ratecraft.sources.outputs import Run

CALIBRATION_YEAR = 2023
NORMAL_90 = 1.645


def split_calibration_test(
    scored: DataFrame, calibration_year: int
) -> tuple[DataFrame, DataFrame]:
    """Return the calibration set (``calibration_year``) and the test set (the following accident year)."""
    year = col("accident_year")
    return scored.filter(year == calibration_year), scored.filter(
        year == calibration_year + 1
    )


def _calibrate_intervals(
    spark: SparkSession, data_dir: str, calibration_year: int
) -> tuple[conformal.Calibration, DataFrame]:
    calibration_df, test_df = split_calibration_test(
        load_premium_predictions(spark, data_dir), calibration_year
    )
    calibration = conformal.calibrate(calibration_df)
    return calibration, calibration.with_interval(test_df)


def premium_floors(
    spark: SparkSession, data_dir: str, *, calibration_year: int = CALIBRATION_YEAR
) -> DataFrame:
    """Return each policy's 90% interval, conventional minimum premium and two risk-based premium floors."""
    calibration, intervals = _calibrate_intervals(spark, data_dir, calibration_year)
    conventional_floor = greatest(1.3 * col("point"), lit(250.0)).alias(
        "floor_conventional"
    )
    floors = intervals.select(
        "policy_id", "point", "lower_bound", "upper_bound", conventional_floor
    )
    is_too_low = col("floor_conformal") > col("floor_conventional")
    return conformal.with_premium_floors(floors, calibration).withColumn(
        "conventional_too_low", is_too_low
    )


def referral_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    calibration_year: int = CALIBRATION_YEAR
) -> DataFrame:
    """Publish the top 10% of risks by relative interval width for underwriting referral, and profile them."""
    calibration, intervals = _calibrate_intervals(spark, data_dir, calibration_year)
    output_cols = [
        "policy_id",
        "point",
        "lower_bound",
        "upper_bound",
        "driver_age",
        "vehicle_group",
        "ncd_years",
    ]
    risks = conformal.with_referrals(
        materialise(
            intervals.select(*output_cols, calibration.covers(0.9).alias("covered"))
        )
    )
    referrals = risks.filter("referred").select(*output_cols, "width")
    Run.start(spark, "referral_profile", out_dir).publish(
        "referred_policies", referrals
    )
    profile_cols = {
        "mean_point": col("point"),
        "mean_width": col("width"),
        "mean_age": col("driver_age"),
        "mean_vehicle_group": col("vehicle_group"),
        "mean_ncd_years": col("ncd_years"),
        "coverage": col("covered").cast("int"),
    }
    return segment_profile(
        risks, when(col("referred"), "referred").otherwise("not_referred"), profile_cols
    )


def reserve_range(
    spark: SparkSession, data_dir: str, *, calibration_year: int = CALIBRATION_YEAR
) -> DataFrame:
    """Compute 90% reserve ranges by area and in total, for both perfectly correlated and independent risks."""
    _, intervals = _calibrate_intervals(spark, data_dir, calibration_year)
    std_dev = (col("upper_bound") - col("lower_bound")) / (2 * NORMAL_90)
    total = F.sum("point")
    margin = NORMAL_90 * sqrt(F.sum(std_dev**2))
    ranges = intervals.rollup("area_band").agg(
        (grouping("area_band") == 1).alias("is_total"),
        count("*").alias("n_risks"),
        total.alias("total_point"),
        F.sum("lower_bound").alias("dependent_lower"),
        F.sum("upper_bound").alias("dependent_upper"),
        greatest(total - margin, lit(0.0)).alias("independent_lower"),
        (total + margin).alias("independent_upper"),
    )
    return ranges.select("is_total", *ranges.drop("is_total").columns)
