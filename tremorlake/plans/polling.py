"""Feed diagnostics: poll contents, poll health and reconciliation against ingested events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    posexplode_outer,
    when,
)

from tremorlake.functions.times import SECONDS_PER_HOUR, period_start
from tremorlake.operators.keyed import filter_not_null
from tremorlake.plans.revisions import is_newer
from tremorlake.sources.feeds import FEATURE_FIELDS, explode_feed_features, parse_polls
from tremorlake.sources.inputs import EVENT_MESSAGES, FEED_POLLS, QUAKE_REPORTS
from tremorlake.sources.messages import decode_records


def summarize_poll_health(polls: DataFrame) -> DataFrame:
    """Count total, failed and empty polls, features and distinct events per feed and hour."""
    poll_features = parse_polls(polls, ["event_id"]).select(
        "feed",
        period_start("fetched_at", SECONDS_PER_HOUR).alias("poll_hour"),
        isnull("features").alias("failed"),
        posexplode_outer("features.id").alias("index", "event_id"),
    )
    # A poll without features is one row with a null index, so each body is parsed only once.
    return poll_features.groupBy("feed", "poll_hour").agg(
        expr("count_if(index IS NULL OR index = 0) AS polls"),
        expr("count_if(failed) AS failed_polls"),
        expr("count_if(index IS NULL AND NOT failed) AS empty_polls"),
        count("index").alias("features"),
        count_distinct("event_id").alias("distinct_events"),
    )


def reconcile_events(feed_events: DataFrame, ingested_events: DataFrame) -> DataFrame:
    """Label each feed event 'missing', 'outdated' or 'current' based on the ingested events.

    Both inputs need `event_id` and `updated_ms`. A union and one aggregation replace a join, so
    partial aggregation collapses duplicates before the shuffle.
    """
    combined = feed_events.selectExpr(
        "event_id", "updated_ms", "true AS in_feed"
    ).union(ingested_events.selectExpr("event_id", "updated_ms", "false AS in_feed"))
    state = (
        when(~col("is_held"), "missing")
        .when(is_newer("feed_updated_ms", "held_updated_ms"), "outdated")
        .otherwise("current")
    )
    return (
        filter_not_null(combined, ["event_id"])
        .groupBy("event_id")
        .agg(
            expr("any(in_feed) AS is_listed"),
            expr("any(NOT in_feed) AS is_held"),
            expr("max(updated_ms) FILTER (WHERE in_feed) AS feed_updated_ms"),
            expr("max(updated_ms) FILTER (WHERE NOT in_feed) AS held_updated_ms"),
        )
        .filter("is_listed")
        .select("event_id", state.alias("state"), "feed_updated_ms", "held_updated_ms")
    )


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every feed document into one typed row per feature.

    Rows are not deduplicated or filtered. Each is keyed by its poll and its feature array index.
    """
    features = explode_feed_features(FEED_POLLS.read(spark, data_dir))
    return features.select("poll_id", "feature_no", *FEATURE_FIELDS)


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll failures and returned features per feed and hour.

    A poll counts as failed if its body isn't a valid feed document. The HTTP status is unreliable
    because a successful response can still have a truncated body.
    """
    return summarize_poll_health(FEED_POLLS.read(spark, data_dir))


def feed_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed events and revisions that are missing from both the archive and the topic.

    Returns one row per feed event, with the latest version on each side and the resulting `state`.
    """
    version_key = ("event_id", "updated_ms")
    archived = QUAKE_REPORTS.read(spark, data_dir).select(*version_key)
    live = decode_records(EVENT_MESSAGES.read(spark, data_dir), version_key).select(
        *version_key
    )
    return reconcile_events(
        explode_feed_features(FEED_POLLS.read(spark, data_dir), version_key),
        archived.union(live),
    )
