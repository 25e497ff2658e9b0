"""Station waveforms: expected records, peak amplitudes and signal quality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from tremorlake.defaults import ALERT_MIN_MAG, WAVEFORM_MIN_MAG
from tremorlake.functions.times import millis_to_instant, utc_date
from tremorlake.operators.keyed import first_per_key, last_per_key, filter_not_null
from tremorlake.operators.small_tables import collect_bounded
from tremorlake.plans.alerts import with_alert_level
from tremorlake.plans.earthquakes import current_reports, is_earthquake
from tremorlake.schemas import POLL_ORDER
from tremorlake.sources.feeds import WAVEFORM_FEED, explode_feed_features
from tremorlake.sources.inputs import (
    FEED_POLLS,
    QUAKE_REPORTS,
    STATIONS,
    WAVEFORM_READINGS,
)

RECORD_KEY = ("event_id", "station_id", "timestamp_ms")
DELIVERY_ORDER = ("received_at", "reading_id")
# The vertical, north and east channels.
CHANNELS = ("bhz", "bhn", "bhe")
MAX_STATIONS = 10_000


def row_key() -> Column:
    """Build the composite key of a waveform record: `event_id#station_id#timestamp_ms`."""
    return concat_ws("#", *RECORD_KEY).alias("row_key")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently received reading per event, station and timestamp."""
    return last_per_key(
        filter_not_null(readings, RECORD_KEY), RECORD_KEY, DELIVERY_ORDER
    )


def build_expected_records(
    polls: DataFrame, stations: DataFrame, min_mag: float = WAVEFORM_MIN_MAG
) -> DataFrame:
    """Build one expected record per station and event, from the event's first qualifying poll."""
    fields = ("event_id", "mag", "time_ms")
    features = explode_feed_features(polls.filter(col("feed") == WAVEFORM_FEED), fields)
    eligible = filter_not_null(features, fields).filter(
        (col("mag") >= min_mag) & (col("time_ms") != 0)
    )
    events = first_per_key(eligible, ["event_id"], POLL_ORDER)

    station_rows = collect_bounded(
        stations.select("station_id", "network_code"), MAX_STATIONS, "stations"
    )
    network_map = create_map(
        *(lit(value) for station in station_rows for value in station)
    )
    return events.select(
        "event_id",
        "mag",
        col("time_ms").alias("timestamp_ms"),
        explode(network_map.cast("map<string, string>")).alias(
            "station_id", "network_code"
        ),
    ).select("event_id", "station_id", row_key(), "network_code", "timestamp_ms", "mag")


def compute_station_peaks(readings: DataFrame) -> DataFrame:
    """Compute the deduplicated record count and peak absolute amplitude per event and station."""
    amplitude = greatest(*map(F.abs, CHANNELS))
    return (
        deduplicate_readings(readings)
        .groupBy("event_id", "station_id")
        .agg(count("*").alias("records"), F.max(amplitude).alias("peak"))
    )


def with_waveform_peaks(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the record count, station count, peak amplitude and peak station to each event.

    Readings are aggregated to one row per event first, so the join has no hot key.
    """
    station_peaks = compute_station_peaks(readings)
    peak_sort_key = when(isnotnull("peak"), struct(-col("peak"), "station_id"))
    event_peaks = station_peaks.groupBy("event_id").agg(
        F.sum("records").alias("records"),
        count("*").alias("stations"),
        F.max("peak").alias("peak_amplitude"),
        F.min(peak_sort_key)["station_id"].alias("peak_station"),
    )
    return events.join(event_peaks, "event_id", "left").fillna(
        {"records": 0, "stations": 0}
    )


def station_quality(readings: DataFrame) -> DataFrame:
    """Summarize record and event counts, SNR, completeness and gaps per station and UTC date."""
    records = deduplicate_readings(readings)
    reading_date = utc_date(millis_to_instant("timestamp_ms")).alias("reading_date")
    return records.groupBy("station_id", reading_date).agg(
        count("*").alias("records"),
        count_distinct("event_id").alias("events"),
        avg("snr").alias("avg_snr"),
        avg("completeness_pct").alias("avg_completeness"),
        F.sum("gaps_count").alias("total_gaps"),
    )


def waveform_request_keys(
    spark: SparkSession, data_dir: str, min_mag: float = WAVEFORM_MIN_MAG
) -> DataFrame:
    """List the expected waveform record key for each station and feed event of at least `min_mag`.

    Each event is requested once, using the event time from its first qualifying poll by any poller.
    """
    return build_expected_records(
        FEED_POLLS.read(spark, data_dir), STATIONS.read(spark, data_dir), min_mag
    )


def alert_waveform_peaks(
    spark: SparkSession, data_dir: str, min_mag: float = ALERT_MIN_MAG
) -> DataFrame:
    """Return the station count and peak amplitude for each alert-level earthquake.

    The peak is the maximum absolute amplitude on any channel. Events without readings are kept.
    """
    latest = current_reports(QUAKE_REPORTS.read(spark, data_dir))
    alerts = with_alert_level(
        latest.filter(is_earthquake()).select("event_id", "mag"), min_mag
    )
    return with_waveform_peaks(alerts, WAVEFORM_READINGS.read(spark, data_dir))


def station_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's daily signal quality and flag whether it is in the stations table.

    Returns one row per station and UTC measurement date. Redelivered records are deduplicated.
    """
    daily_stats = station_quality(WAVEFORM_READINGS.read(spark, data_dir))
    known_stations = STATIONS.read(spark, data_dir).select(
        "station_id", lit(True).alias("listed")
    )
    station_col, date_col, *measure_cols = daily_stats.columns
    enriched = daily_stats.join(known_stations, "station_id", "left").fillna(
        {"listed": False}
    )
    return enriched.select(station_col, date_col, "listed", *measure_cols)
