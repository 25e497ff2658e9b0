"""Earthquake frequency and spatial density, using only the latest revision of each event."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    log10,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
)

from tremorlake.functions.decimals import floor_tenths
from tremorlake.plans.earthquakes import get_current_earthquakes, network
from tremorlake.sources.inputs import QUAKE_REPORTS


def build_frequency_table(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count events in each 0.1-magnitude bin, and at or above it (`events_at_least`), per group.

    The running sum is computed over the histogram (about 100 bins per group), not the raw events.
    """
    mag_desc_window = Window.partitionBy(*group_cols).orderBy(desc("mag_tenths"))
    return (
        events.groupBy(*group_cols, floor_tenths("mag").alias("mag_tenths"))
        .agg(count("*").alias("events"))
        .withColumn("events_at_least", F.sum("events").over(mag_desc_window))
        .withColumn("log10_at_least", log10("events_at_least"))
    )


def fit_gutenberg_richter(events: DataFrame, group_col: str) -> DataFrame:
    """Fit `log10(events at least M) = a_value - b_value * M` per group by least squares.

    Small earthquakes go undetected, which bends the curve. The fit therefore starts at the modal
    bin, `complete_mag`: the maximum-curvature estimate of the magnitude of completeness.
    """
    count_desc_window = Window.partitionBy(group_col).orderBy(
        desc("events"), "mag_tenths"
    )
    regression_cols = "log10_at_least", col("mag_tenths") / 10
    return (
        build_frequency_table(events, group_col)
        .withColumn("complete_tenths", first("mag_tenths").over(count_desc_window))
        .filter("mag_tenths >= complete_tenths")
        .groupBy(group_col)
        .agg(
            (F.min("mag_tenths") / 10).alias("complete_mag"),
            F.sum("events").alias("events"),
            count("*").cast("int").alias("bins"),
            regr_intercept(*regression_cols).alias("a_value"),
            (-regr_slope(*regression_cols)).alias("b_value"),
        )
    )


def aggregate_by_grid_cell(events: DataFrame) -> DataFrame:
    """Aggregate events per one-degree cell. Latitude 90 maps to 89; longitude 180 wraps to -180."""
    valid_events = events.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    cell_key = (
        expr("int(least(floor(latitude), 89)) AS cell_lat"),
        expr("int(if(longitude = 180, -180, floor(longitude))) AS cell_lon"),
    )
    return valid_events.groupBy(*cell_key).agg(
        count("*").alias("events"),
        F.max("mag").alias("max_mag"),
        avg("mag").alias("avg_mag"),
        count_if(col("tsunami_flag") == 1).alias("tsunami_events"),
        min_by("event_id", struct(-col("mag"), "event_id")).alias("strongest_event"),
    )


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative magnitude-frequency distribution (the Gutenberg-Richter curve).

    Returns one row per 0.1-magnitude bin. Where the law holds, `log10_at_least` decreases linearly
    with magnitude.
    """
    return build_frequency_table(
        get_current_earthquakes(QUAKE_REPORTS.read(spark, data_dir))
    )


def b_value_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each network's Gutenberg-Richter line at and above its magnitude of completeness.

    `b_value` is near 1 in most regions, and null for a network with fewer than two bins to fit.
    """
    events = get_current_earthquakes(QUAKE_REPORTS.read(spark, data_dir))
    return fit_gutenberg_richter(events.select(network(), "mag"), "net")


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalogue into one-degree grid cells for the activity map.

    Each cell is keyed by its south-west corner. Events with out-of-range coordinates are excluded.
    """
    return aggregate_by_grid_cell(
        get_current_earthquakes(QUAKE_REPORTS.read(spark, data_dir))
    )
