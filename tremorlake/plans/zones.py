"""Assign earthquakes to tectonic zones using manually defined anchors, and profile each zone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tremorlake.functions.decimals import rounded_mean
from tremorlake.functions.geometry import Point
from tremorlake.operators.centres import (
    collect_centroids,
    refine_centroids,
    compute_cluster_silhouettes,
    with_nearest_centroid,
)
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.sources.inputs import ZONE_ANCHORS

# Feature space for zone assignment. Features are unscaled, and longitude doesn't wrap.
ZONE_FEATURES = ("latitude", "longitude", "depth_km", "mag")
MAX_ITERATIONS = 20


def zone_anchors(spark: SparkSession, data_dir: str) -> dict[int, Point]:
    """Load the zone anchors from `data_dir`, keyed by zone ID."""
    return collect_centroids(
        ZONE_ANCHORS.read(spark, data_dir), "zone_id", ZONE_FEATURES
    )


def with_zone(events: DataFrame, anchors: Mapping[int, Point]) -> DataFrame:
    """Add the `zone_id` of the nearest anchor and the `squared_distance` to it."""
    return with_nearest_centroid(events, ZONE_FEATURES, anchors, "zone_id")


def load_archived_zoned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean archived events from `data_dir` and assign each to a zone."""
    return with_zone(
        archived_clean_events(spark, data_dir), zone_anchors(spark, data_dir)
    )


def build_profile_aggregates() -> dict[str, Column]:
    """Build the zone profile aggregates: event count, magnitudes, mean depth and centroid."""
    return {
        "n_events": count("*"),
        "avg_mag": rounded_mean("mag", 3),
        "max_mag": F.round(F.max("mag"), 3),
        "avg_depth_km": rounded_mean("depth_km", 1),
        "centroid_lat": rounded_mean("latitude", 2),
        "centroid_lon": rounded_mean("longitude", 2),
    }


def profile_zones(events: DataFrame, zone_col: str) -> DataFrame:
    """Compute the profile aggregates per `zone_col`, sorted by descending mean magnitude."""
    aggregates = (expr.alias(name) for name, expr in build_profile_aggregates().items())
    return events.groupBy(zone_col).agg(*aggregates).orderBy(desc("avg_mag"), zone_col)


def count_zone_bands(events: DataFrame, zone_col: str) -> DataFrame:
    """Count events by `zone_col` and depth band."""
    counts = events.groupBy(zone_col, "depth_band").agg(count("*").alias("event_count"))
    return counts.orderBy(zone_col, "depth_band")


def refit_anchors(
    events: DataFrame, anchors: Mapping[int, Point], iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Refit the anchors with k-means, adding each one's event count and summed squared distance."""
    centroids = refine_centroids(events, ZONE_FEATURES, anchors, iterations)
    centroids_df = create_local_df(
        events.sparkSession,
        [(zone_id, *centroid) for zone_id, centroid in centroids.items()],
        ZONE_ANCHORS.schema,
    )
    zone_stats = (
        with_zone(events, centroids)
        .groupBy("zone_id")
        .agg(count("*").alias("n_events"), F.sum("squared_distance").alias("cost"))
    )
    return centroids_df.join(zone_stats, "zone_id", "left").fillna(
        {"n_events": 0, "cost": 0.0}
    )


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign earthquakes to the predefined zones, without training, and profile each zone."""
    return profile_zones(load_archived_zoned_events(spark, data_dir), "zone_id")


def zone_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the earthquakes in each predefined zone by depth band."""
    return count_zone_bands(load_archived_zoned_events(spark, data_dir), "zone_id")


def zone_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the predefined zones, without sampling.

    Returns one row per non-empty zone. Scores range from -1 to 1, and zones scoring above 0.4 are
    considered well separated.
    """
    return compute_cluster_silhouettes(
        load_archived_zoned_events(spark, data_dir), "zone_id", ZONE_FEATURES
    )


def zone_refit(
    spark: SparkSession, data_dir: str, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means initialized from the predefined anchors, so zone IDs are stable across runs.

    Returns the updated anchors, each with its event count and sum of squared distances.
    """
    events = archived_clean_events(spark, data_dir)
    return refit_anchors(events, zone_anchors(spark, data_dir), iterations)
