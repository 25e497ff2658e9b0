"""Estimate magnitudes from raw waveforms by calibrating stations against the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, covar_pop, expr, greatest, lit, log10

from tremorlake.functions.geometry import great_circle_km
from tremorlake.operators.joins import lookup_join
from tremorlake.plans.earthquakes import get_located_earthquakes
from tremorlake.plans.waveforms import compute_station_peaks
from tremorlake.sources.inputs import QUAKE_REPORTS, STATIONS, WAVEFORM_READINGS
from tremorlake.sources.warehouse import FolderSpec, Warehouse

# Per-station model: mag = a + b * log10(peak amplitude) + c * log10(distance in km).
CALIBRATIONS = FolderSpec(
    "models/station_calibrations",
    "station_id string, a double, b double, c double, pairs bigint",
)
MIN_DISTANCE_KM = 1.0
# Regressors whose 1 - r^2 is within this tolerance are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def recordings(
    reports_df: DataFrame, readings_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Return `log_peak` and `log_distance` per earthquake and known station with a peak above 0."""
    locations_df = stations_df.selectExpr(
        "station_id", "latitude AS north", "longitude AS east"
    )
    peaks_df = lookup_join(
        compute_station_peaks(readings_df).filter("peak > 0"),
        locations_df,
        ["station_id"],
    )
    distance = great_circle_km("latitude", "longitude", "north", "east")
    return peaks_df.join(get_located_earthquakes(reports_df), "event_id").select(
        "event_id",
        "station_id",
        "mag",
        log10("peak").alias("log_peak"),
        log10(greatest(distance, lit(MIN_DISTANCE_KM))).alias("log_distance"),
    )


def fit_station_calibrations(recordings_df: DataFrame) -> DataFrame:
    """Fit least squares per station from single-pass moments, skipping non-unique solutions."""
    moments_df = (
        recordings_df.selectExpr(
            "station_id", "log_peak AS p", "log_distance AS d", "mag AS m"
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("pairs"),
            expr("min(p) < max(p) AND min(d) < max(d) AS varied"),
            *(avg(name).alias(name) for name in "pdm"),
            *(covar_pop(*pair).alias(pair) for pair in ("pp", "dd", "pd", "pm", "dm")),
        )
        .withColumn("determinant", expr("pp * dd - pd * pd"))
    )
    return (
        moments_df.filter(
            f"pairs >= 3 AND varied AND determinant > {_COLLINEARITY_TOLERANCE} * pp * dd"
        )
        .withColumn("b", expr("(pm * dd - dm * pd) / determinant"))
        .withColumn("c", expr("(dm * pp - pm * pd) / determinant"))
        .selectExpr("station_id", "m - b * p - c * d AS a", "b", "c", "pairs")
    )


def waveform_magnitude(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the stations and estimate each recorded earthquake's magnitude from its waveforms.

    `waveform_mag` averages the per-station estimates from peak amplitude and distance, and
    `stations` counts them. Stations without a unique least-squares solution are excluded.
    """
    warehouse = Warehouse(spark, output_dir)
    input_dfs = (
        table.read(spark, data_dir)
        for table in (QUAKE_REPORTS, WAVEFORM_READINGS, STATIONS)
    )
    recordings_df = warehouse.stage("recordings", recordings(*input_dfs))
    warehouse.overwrite(CALIBRATIONS, fit_station_calibrations(recordings_df))
    predicted_mag = expr("a + b * log_peak + c * log_distance")
    return (
        lookup_join(recordings_df, warehouse.read(CALIBRATIONS), ["station_id"])
        .groupBy("event_id", "mag")
        .agg(count("*").alias("stations"), avg(predicted_mag).alias("waveform_mag"))
    )
