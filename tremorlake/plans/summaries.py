"""ETL run statistics: counts per network, depth band and magnitude class, and magnitude range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, row_number

from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.plans.tallies import (
    mean_from_aggregates,
    aggregate_events,
    total_events,
)


def rank_networks(aggregates: DataFrame) -> DataFrame:
    """Rank networks by event count. The unpartitioned window only sorts one row per network."""
    rank_window = Window.orderBy(desc("event_count"), "net")
    counts = aggregates.groupBy("net").agg(total_events("event_count"))
    return counts.withColumn("position", row_number().over(rank_window))


def count_by_depth_band(aggregates: DataFrame) -> DataFrame:
    """Return the event count per depth band."""
    return aggregates.groupBy("depth_band").agg(total_events("event_count"))


def summarize_mag_classes(aggregates: DataFrame) -> DataFrame:
    """Return the mean magnitude and event count per magnitude class."""
    measures = mean_from_aggregates("mag", 3, "avg_mag"), total_events("event_count")
    return aggregates.groupBy("mag_class").agg(*measures).orderBy("mag_class")


def summarize_magnitudes(aggregates: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum and mean magnitude; nulls if there are no events."""
    return aggregates.agg(
        F.round(F.min("min_mag"), 2).alias("min_mag"),
        F.round(F.max("max_mag"), 2).alias("max_mag"),
        mean_from_aggregates("mag", 2, "mean_mag"),
    )


def with_band_totals(events: DataFrame) -> DataFrame:
    """Add `band_total`, the number of events in the same depth band, to each event.

    There are three bands, so the totals are broadcast and the events are never shuffled.
    """
    totals = events.groupBy("depth_band").agg(count("*").alias("band_total"))
    return events.join(broadcast(totals), "depth_band", "left")


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean earthquakes per reporting network and rank the networks.

    Reports without a network count as 'unknown'. Ties are broken by network name.
    """
    return rank_networks(
        aggregate_events(archived_clean_events(spark, data_dir), "net")
    )


def depth_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean earthquakes per depth band."""
    return count_by_depth_band(
        aggregate_events(archived_clean_events(spark, data_dir), "depth_band")
    )


def mag_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean magnitude and count of clean earthquakes per magnitude class."""
    return summarize_mag_classes(
        aggregate_events(archived_clean_events(spark, data_dir), "mag_class")
    )


def magnitude_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean magnitude of the clean earthquakes."""
    return summarize_magnitudes(
        aggregate_events(archived_clean_events(spark, data_dir))
    )


def band_total_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean earthquake with the event count of its depth band."""
    return with_band_totals(archived_clean_events(spark, data_dir)).select(
        "report_id",
        "event_id",
        "mag",
        "depth_km",
        "depth_band",
        "mag_class",
        "band_total",
    )
