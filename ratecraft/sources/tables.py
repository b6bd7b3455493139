"""Input tables and their declared schemas. Each table is stored at ``<data_dir>/<table_name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, xxhash64
from pyspark.sql.types import StructType

POLICY_KEY = ("policy_id", "accident_year")
POLICY_MEASURES = ("exposure_years", "claim_count", "incurred")
POLICY_REQUIRED = POLICY_KEY + POLICY_MEASURES

_POLICY_COLUMNS = """
    policy_id string, accident_year int, policy_start date, policy_end date, exposure_years double,
    claim_count int, incurred double, area_band string, ncd_years int, vehicle_group int, driver_age int,
    annual_mileage double, conviction_points int, policyholder_name string, policyholder_dob date,
    vehicle_age int, postcode_sector string, region_code string, policy_status string, earned_premium double"""

SCHEMAS = {
    "motor_policies": _POLICY_COLUMNS,
    "bordereaux": _POLICY_COLUMNS + ", batch_date date",
    "predictions": """
        policy_id string, prediction_date date, model_name string, freq_pred double, challenger_freq double,
        sev_pred double""",
    "risk_events": """
        event_id bigint, event_time timestamp, ingest_time timestamp, event_type string, model_name string,
        policy_id string, freq_pred double, exposure_years double""",
    "sectors": """
        postcode_sector string, postcode_district string, postcode_area string, area_band string, grid_row int,
        grid_col int, easting int, northing int, deprivation_score double, current_factor double, boundary string""",
    "renewal_offers": """
        offer_id bigint, renewal_date date, driver_age int, ncd_years int, vehicle_band string, region_code string,
        channel string, last_premium double, offer_price double, log_price_change double, tech_prem double,
        enbp double, renewed int""",
    "pricing_book": """
        policy_id string, channel string, renewal_flag boolean, tenure double, technical_price double,
        expected_loss_cost double, current_premium double, market_premium double, p_demand double,
        elasticity double, enbp double""",
    "new_business_quotes": """
        quote_id bigint, quote_date date, driver_age int, ncd_years int, vehicle_band string, region_code string,
        channel string, offer_price double, tech_prem double, market_premium double, market_rank int, bought int""",
    "monitoring_log": """
        run_id bigint, run_date date, model_name string, model_version int, reference_date date, period_end date,
        recommendation string, ae_ratio double, ae_ci_lower double, ae_ci_upper double, gini_ref double,
        gini_cur double, gini_p_value double, score_psi double, current_n bigint, actual_claims bigint,
        expected_claims double""",
    "recalibrations": """
        recalibration_id bigint, model_name string, effective_from date, recalibration_factor double,
        logged_date date, applied_by string, reason string""",
    "boosted_trees": """
        tree_id bigint, splits array<struct<feature: string, threshold: double, category: string>>,
        leaf_values array<double>, leaf_weights array<double>""",
    "factor_tables": """
        model_name string, model_version int, effective_from date, feature string, factor_level string,
        relativity double""",
    "vendor_factor_files": "file_name string, model_name string, model_version int, csv_text string",
}


class SchemaError(ValueError):
    """Raised when data does not match its declared columns, types or non-null constraints."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def fingerprint_inputs(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files. Any write to a table changes the hash."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in table_names])
    return (
        files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or ""
    )


def read_source(
    spark: SparkSession,
    path: str,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an external Parquet extract, rename its columns, and validate them against ``schema``."""
    source_df = spark.read.parquet(path).withColumnsRenamed(dict(column_mapping or {}))
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(source_df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return source_df.select(*expected_schema.names)


def require_non_null(df: DataFrame, *columns: str) -> None:
    """Raise ``SchemaError`` if any of the given columns contains a null."""
    null_counts = (
        df.agg(*(count_if(col(name).isNull()).alias(name) for name in columns))
        .first()
        .asDict()
    )
    if any(null_counts.values()):
        raise SchemaError(
            f"Nulls in required columns: { {name: n for name, n in null_counts.items() if n} }"
        )
