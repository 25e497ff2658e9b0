"""Data quality per reporting network: missing value counts and completeness checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, inline_outer, isnull

from tremorlake.defaults import MIN_VOLUME
from tremorlake.functions.times import parse_timestamp_ntz
from tremorlake.plans.earthquakes import is_earthquake, network
from tremorlake.schemas import MESSAGE_FIELDS
from tremorlake.sources.inputs import QUAKE_REPORTS


def _missing_counts_sql(field: str, dtype: str) -> str:
    null_count_sql = f"count_if({field} IS NULL)"
    empty_count_sql = f"count_if({field} = '')" if dtype == "string" else "0L"
    return f"named_struct('field', '{field}', 'null_count', {null_count_sql}, 'empty_count', {empty_count_sql})"


def count_missing_fields(reports_df: DataFrame) -> DataFrame:
    """Count null and empty values per network and message field.

    All fields are counted in a single aggregation and only the result is unpivoted, which avoids
    exploding each report into one row per field.
    """
    field_counts_sql = ", ".join(
        _missing_counts_sql(*field) for field in MESSAGE_FIELDS.items()
    )
    return (
        reports_df.groupBy(network().alias("reporter"))
        .agg(
            count("*").alias("row_count"), expr(f"array({field_counts_sql}) AS fields")
        )
        .select("reporter", "row_count", inline_outer("fields"))
        .selectExpr(
            "reporter AS net", "field", "row_count", "null_count", "empty_count"
        )
    )


def check_network_completeness(
    reports_df: DataFrame, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Check each network's earthquakes for missing magnitude, location or time, and low volume."""
    is_missing_location = isnull("latitude") | isnull("longitude") | isnull("depth_km")
    failure_conditions = {
        "no_mag": isnull("mag"),
        "no_location": is_missing_location,
        "no_time": isnull(parse_timestamp_ntz("time_iso")),
    }
    checks = [
        *(col(name) == 0 for name in failure_conditions),
        col("reports") > min_volume,
    ]
    passed_count = sum(check.cast("int") for check in checks)
    return (
        reports_df.filter(is_earthquake())
        .groupBy(network())
        .agg(
            count("*").alias("reports"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .withColumn("passed", passed_count)
        .withColumn("failed", len(checks) - col("passed"))
        .withColumn("pass_rate", 100 * col("passed") / len(checks))
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each network omits each field, showing where defaults are applied.

    Returns one row per network and message field, covering all report types. Nulls and empty
    strings are counted separately.
    """
    return count_missing_fields(QUAKE_REPORTS.read(spark, data_dir))


def network_validation_summary(
    spark: SparkSession, data_dir: str, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Run the completeness and volume checks on each network and return its pass rate.

    Use this to identify the responsible network when catalogue-wide validation fails.
    """
    return check_network_completeness(QUAKE_REPORTS.read(spark, data_dir), min_volume)
