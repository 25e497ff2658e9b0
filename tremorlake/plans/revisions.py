"""Event revision history and duplicate statistics for the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tremorlake.operators.keyed import last_per_key_with_count, filter_not_null
from tremorlake.operators.sequences import with_neighbours
from tremorlake.operators.skew import MAX_HOT_KEYS, find_hot_keys
from tremorlake.operators.small_tables import collect_bounded
from tremorlake.plans.earthquakes import network
from tremorlake.sources.inputs import QUAKE_REPORTS


def is_newer(updated_col: str, other_updated_col: str) -> Column:
    """Return whether one update time is strictly later than another, treating null as oldest."""
    left = col(updated_col)
    right = col(other_updated_col)
    return coalesce(left > right, left.isNotNull())


def build_version_history(reports: DataFrame) -> DataFrame:
    """Return one row per event version, with its validity interval and magnitude change."""
    version_key = ["event_id", "updated_ms"]
    keyed_reports = filter_not_null(reports, version_key).select(
        *version_key, "report_id", "mag", "depth_km", "status"
    )
    hot_keys = collect_bounded(
        find_hot_keys(keyed_reports, ["event_id"]), MAX_HOT_KEYS, "hot events"
    )
    versions = last_per_key_with_count(keyed_reports, version_key, ["report_id"])
    versions_with_neighbours = with_neighbours(
        versions,
        "event_id",
        "updated_ms",
        ["mag"],
        long_keys=[row.event_id for row in hot_keys],
    )
    return versions_with_neighbours.selectExpr(
        *version_key,
        "int(ordinal) AS version_no",
        "next.updated_ms AS superseded_ms",
        "mag",
        "depth_km",
        "status",
        "previous.mag AS previous_mag",
        "mag - previous.mag AS mag_change",
        "copies",
    )


def summarize_duplicates_by_network(reports: DataFrame) -> DataFrame:
    """Count reports, events and versions per network, aggregating in stages to limit key skew."""
    versions = (
        filter_not_null(reports, ["event_id"])
        .groupBy(network(), "event_id", "updated_ms")
        .count()
    )
    events = versions.groupBy("net", "event_id").agg(
        count("*").alias("versions"), F.sum("count").alias("copies")
    )
    return events.groupBy("net").agg(
        F.sum("copies").alias("reports"),
        count("*").alias("events"),
        F.sum("versions").alias("versions"),
        F.max("copies").alias("max_copies"),
        (F.sum("copies") / count("*")).alias("copies_per_event"),
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's revision history, regardless of the order in which versions arrived.

    A version is valid from its `updated_ms` until `superseded_ms`. Duplicate reports of a version
    resolve to the one with the highest `report_id`.
    """
    return build_version_history(QUAKE_REPORTS.read(spark, data_dir))


def republish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each network's archive consists of duplicates and revisions.

    A high `copies_per_event` with few `versions` suggests frequent poller restarts.
    """
    return summarize_duplicates_by_network(QUAKE_REPORTS.read(spark, data_dir))
