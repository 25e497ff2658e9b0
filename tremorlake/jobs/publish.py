"""Publish feed documents and archived reports as keyed JSON messages.

Messages are written to an outbox directory that the ETL can read directly. If the session has a
Kafka topic configured for them, they are also sent from the outbox to that topic.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, lit, nullif

from tremorlake.defaults import ALERT_FEED_MIN_MAG
from tremorlake.functions.times import format_instant, millis_to_instant
from tremorlake.operators.keyed import first_per_key, filter_not_null
from tremorlake.plans.alerts import with_alert_level
from tremorlake.schemas import MESSAGE_FIELDS, POLL_ORDER, column_names
from tremorlake.sources.feeds import ALERT_FEED, EVENT_FEEDS, explode_feed_features
from tremorlake.sources.inputs import FEED_POLLS, QUAKE_REPORTS
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.messages import decode_records, encode_keyed_message
from tremorlake.sources.warehouse import FolderSpec, Warehouse

log = logging.getLogger(__name__)

_POLLED_RECORD_SCHEMA = (
    "run_id bigint, poll_id bigint, feature_no int, sent_at timestamp, msg_key binary, "
    "payload binary"
)
EVENT_OUTBOX = FolderSpec("outbox/events", _POLLED_RECORD_SCHEMA)
ALERT_OUTBOX = FolderSpec("outbox/alerts", _POLLED_RECORD_SCHEMA)
REPLAY_OUTBOX = FolderSpec(
    "outbox/replay", "report_id bigint, msg_key binary, payload binary"
)

ALERT_MESSAGE_SCHEMA = (
    "event_id string, mag double, alert_level string, place string, time_ms bigint, tsunami int, "
    "longitude double, latitude double, depth_km double"
)


def _deduplicate_per_run(features: DataFrame) -> DataFrame:
    """Keep each event's first occurrence per poller run; deduplication state resets on restart."""
    valid_features = filter_not_null(features, ["event_id"]).drop("feed", "http_status")
    return first_per_key(valid_features, ["run_id", "event_id"], POLL_ORDER)


def _to_outbox_records(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    sent_at = col("fetched_at").alias("sent_at")
    return messages.select(
        "run_id", "poll_id", "feature_no", sent_at, *encode_keyed_message(fields)
    )


def _publish(
    records: DataFrame, warehouse: Warehouse, outbox: FolderSpec, topic_role: str
) -> int:
    message_count = warehouse.overwrite(outbox, records)
    if topic := KafkaTopic.configured(warehouse.spark, topic_role):
        topic.send(warehouse.read(outbox))
    log.info("Published %d messages through %s", message_count, outbox.name)
    return message_count


def filter_event_polls(polls: DataFrame) -> DataFrame:
    """Return the polls of the history and live feeds."""
    return polls.filter(col("feed").isin(*EVENT_FEEDS))


def publish_events(polls: DataFrame, warehouse: Warehouse) -> int:
    """Publish each event once per poller run and report the number of new events per poll.

    Return the message count.
    """
    polls = filter_event_polls(polls)
    # The feed uses 0 as a sentinel for an unknown event time.
    event_time = millis_to_instant(nullif("time_ms", lit(0)))
    messages = _deduplicate_per_run(explode_feed_features(polls)).withColumns(
        {
            "time_iso": format_instant(event_time),
            "ingested_at": format_instant("fetched_at"),
        }
    )
    message_count = _publish(
        _to_outbox_records(messages, MESSAGE_FIELDS), warehouse, EVENT_OUTBOX, "events"
    )

    counts = (
        warehouse.read(EVENT_OUTBOX)
        .groupBy("poll_id")
        .agg(count("*").alias("new_events"))
    )
    poll_stats = polls.drop("body", "features").join(counts, "poll_id", "left")
    warehouse.save_reports(
        "publish", {"new_events_per_poll": poll_stats.fillna({"new_events": 0})}
    )
    return message_count


def read_outbox_records(warehouse: Warehouse) -> DataFrame:
    """Read the event outbox as a single-partition topic, with offsets in poll and feature order."""
    return warehouse.read(EVENT_OUTBOX).selectExpr(
        "shiftleft(poll_id, 20) + feature_no AS offset_no",
        "0L AS partition_no",
        f"'{EVENT_OUTBOX.name}' AS topic",
        "msg_key",
        "payload",
        "sent_at",
        "0 AS timestamp_type",
    )


def publish_alerts(
    polls: DataFrame, warehouse: Warehouse, min_mag: float = ALERT_FEED_MIN_MAG
) -> int:
    """Publish one alert per poller run for each event meeting `min_mag`. Return the alert count."""
    fields = column_names(ALERT_MESSAGE_SCHEMA)
    features = explode_feed_features(
        polls.filter(col("feed") == ALERT_FEED),
        [name for name in fields if name in MESSAGE_FIELDS],
    )
    messages = _deduplicate_per_run(with_alert_level(features, min_mag))
    return _publish(
        _to_outbox_records(messages, fields), warehouse, ALERT_OUTBOX, "alerts"
    )


def republish_reports(reports: DataFrame, warehouse: Warehouse) -> int:
    """Republish every archived report that has an event ID and return the message count."""
    records = filter_not_null(reports, ["event_id"]).select(
        "report_id", *encode_keyed_message()
    )
    return _publish(records, warehouse, REPLAY_OUTBOX, "events")


def feed_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish events from the history and live feeds and return the decoded messages.

    Polls overlap, so each poller run sends only the first occurrence of an event. Failed polls are
    skipped, and events are not filtered by type or magnitude.
    """
    warehouse = Warehouse(spark, output_dir)
    publish_events(FEED_POLLS.read(spark, data_dir), warehouse)
    return decode_records(warehouse.read(EVENT_OUTBOX)).select(
        "run_id", "poll_id", *MESSAGE_FIELDS
    )


def alert_feed_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_mag: float = ALERT_FEED_MIN_MAG,
) -> DataFrame:
    """Publish the feed's strong events with a severity level and return the decoded alerts.

    The feed still lists events that were revised below its threshold, so the magnitude filter is
    reapplied before deduplicating within each poller run.
    """
    warehouse = Warehouse(spark, output_dir)
    publish_alerts(FEED_POLLS.read(spark, data_dir), warehouse, min_mag)
    key_col, *value_cols = (
        f"alert.{name}" for name in column_names(ALERT_MESSAGE_SCHEMA)
    )
    return (
        warehouse.read(ALERT_OUTBOX)
        .withColumn(
            "alert", from_json(col("payload").cast("string"), ALERT_MESSAGE_SCHEMA)
        )
        .select("run_id", key_col, "poll_id", *value_cols)
    )


def report_republish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archive as keyed JSON messages and return them with key and payload as strings.

    Use this to backfill a lost or expired topic. Each payload round-trips to its original report.
    """
    warehouse = Warehouse(spark, output_dir)
    republish_reports(QUAKE_REPORTS.read(spark, data_dir), warehouse)
    return warehouse.read(REPLAY_OUTBOX).selectExpr(
        "report_id", "string(msg_key) AS msg_key", "string(payload) AS payload"
    )
