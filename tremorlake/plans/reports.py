"""The seven standard reports on clean events. Six are rollups of pre-aggregated events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from tremorlake.functions.decimals import rounded_ratio
from tremorlake.operators.ranking import top_k_rows
from tremorlake.plans.earthquakes import archived_clean_events, clean_events
from tremorlake.plans.tallies import (
    mean_from_aggregates,
    strongest,
    aggregate_events,
    aggregate_events_by_time,
    total_events,
)
from tremorlake.sources.inputs import QUAKE_REPORTS

TOP_N_ROWS = 10
TREND_DAYS = 30


def build_hotspot_report(aggregates: DataFrame, k: int = TOP_N_ROWS) -> DataFrame:
    """Return the top `k` (network, depth band) pairs by event count."""
    hotspot_stats = aggregates.groupBy("net", "depth_band").agg(
        total_events("total_events"),
        mean_from_aggregates("mag", 3, "avg_magnitude"),
        strongest("max_magnitude"),
        F.sum("tsunami_events").alias("tsunami_events"),
    )
    return hotspot_stats.orderBy(desc("total_events"), "net", "depth_band").limit(k)


def build_mag_class_report(aggregates: DataFrame) -> DataFrame:
    """Return each magnitude class's event count and percentage of the total, largest first."""
    grand_total = F.sum("event_count").over(Window.partitionBy())
    class_counts = aggregates.groupBy("mag_class").agg(total_events("event_count"))
    percentage = rounded_ratio(col("event_count") * 100, grand_total, 2)
    return class_counts.withColumn("pct", percentage).orderBy(
        desc("event_count"), "mag_class"
    )


def build_depth_report(aggregates: DataFrame) -> DataFrame:
    """Summarize magnitude and location quality per depth band, highest mean magnitude first."""
    band_stats = aggregates.groupBy("depth_band").agg(
        total_events("n"),
        mean_from_aggregates("mag", 3, "avg_mag"),
        mean_from_aggregates("depth_km", 1, "avg_depth"),
        mean_from_aggregates("gap", 1, "avg_gap"),
        mean_from_aggregates("rms", 3, "avg_rms"),
        strongest(),
    )
    return band_stats.orderBy(desc("avg_mag"), "depth_band")


def build_hourly_report(aggregates: DataFrame) -> DataFrame:
    """Return the event count and mean and maximum magnitude per UTC hour of day."""
    measures = (
        total_events("events"),
        mean_from_aggregates("mag", 3, "avg_mag"),
        strongest(),
    )
    return aggregates.groupBy("hour_of_day").agg(*measures).orderBy("hour_of_day")


def build_tsunami_report(aggregates: DataFrame) -> DataFrame:
    """Summarize tsunami-flagged events per network, highest count first."""
    tsunami_aggregates = aggregates.filter(col("tsunami_flag") == 1)
    network_stats = tsunami_aggregates.groupBy("net").agg(
        total_events("tsunami_events"),
        mean_from_aggregates("mag", 2, "avg_mag"),
        mean_from_aggregates("depth_km", 1, "avg_depth"),
        strongest(),
    )
    return network_stats.orderBy(desc("tsunami_events"), "net")


def build_significance_report(events: DataFrame, k: int = TOP_N_ROWS) -> DataFrame:
    """Return the top `k` reports by significance score, breaking ties by lowest `report_id`."""
    projected = events.select(
        "report_id",
        "event_id",
        "mag",
        "depth_km",
        "depth_band",
        "net",
        "sig",
        "tsunami_flag",
        "time_iso",
    )
    return top_k_rows(projected, [desc_nulls_last("sig"), "report_id"], k)


def build_daily_report(aggregates: DataFrame, k: int = TREND_DAYS) -> DataFrame:
    """Return the event count and mean and maximum magnitude for the latest `k` dates with events."""
    measures = (
        total_events("daily_count"),
        mean_from_aggregates("mag", 3, "avg_mag"),
        strongest(),
    )
    daily_stats = aggregates.groupBy("event_date").agg(*measures)
    return daily_stats.orderBy(desc_nulls_last("event_date")).limit(k)


def network_hotspots(
    spark: SparkSession, data_dir: str, k: int = TOP_N_ROWS
) -> DataFrame:
    """Rank the most active (network, depth band) pairs.

    Like all the standard reports, this does not deduplicate, so a resent event counts each time.
    """
    return build_hotspot_report(
        aggregate_events(archived_clean_events(spark, data_dir), "net", "depth_band"), k
    )


def mag_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each magnitude class's count and its share of all earthquakes."""
    return build_mag_class_report(
        aggregate_events(archived_clean_events(spark, data_dir), "mag_class")
    )


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the depth bands by magnitude and location quality.

    A wide azimuthal `gap` between stations or a high `rms` residual indicates a poor location.
    Nulls in these columns are filled with the ETL defaults before averaging.
    """
    return build_depth_report(
        aggregate_events(archived_clean_events(spark, data_dir), "depth_band")
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of earthquakes by UTC hour of day.

    Reports without a timestamp are excluded. Unparseable timestamps are grouped under a null hour.
    """
    return build_hourly_report(
        aggregate_events_by_time(archived_clean_events(spark, data_dir), "hour_of_day")
    )


def tsunami_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each network's tsunami-flagged earthquakes."""
    tsunami_reports = QUAKE_REPORTS.read(spark, data_dir).filter(col("tsunami") == 1)
    return build_tsunami_report(
        aggregate_events(clean_events(tsunami_reports), "net", "tsunami_flag")
    )


def top_significant(
    spark: SparkSession, data_dir: str, k: int = TOP_N_ROWS
) -> DataFrame:
    """List the earthquake reports with the highest significance score.

    Reports are not deduplicated, so one event can appear several times.
    """
    return build_significance_report(archived_clean_events(spark, data_dir), k)


def daily_trend(
    spark: SparkSession, data_dir: str, days: int = TREND_DAYS
) -> DataFrame:
    """Return earthquake counts and magnitudes for the latest dates.

    Dates without earthquakes are omitted. Unparseable timestamps are grouped under a null date,
    which sorts last.
    """
    return build_daily_report(
        aggregate_events_by_time(archived_clean_events(spark, data_dir), "event_date"),
        days,
    )
