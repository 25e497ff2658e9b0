"""Streaming deduplication of events and event versions, with state that survives restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import TRIGGER_INTERVAL
from tremorlake.operators.keyed import filter_not_null
from tremorlake.schemas import ARRIVAL_ORDER, POLL_ORDER
from tremorlake.sources.feeds import explode_feed_features
from tremorlake.sources.inputs import EVENT_MESSAGES, FEED_POLLS
from tremorlake.sources.messages import decode_records
from tremorlake.sources.warehouse import FolderSpec, Warehouse
from tremorlake.streaming.first_seen import first_seen_per_key
from tremorlake.streaming.runtime import BACKLOG, await_all_queries, start_change_log

NEW_EVENTS = FolderSpec(
    "new_events",
    "event_id string, partition_no bigint, offset_no bigint, sent_at timestamp, "
    "updated_ms bigint, mag double, time_iso string",
)
FEED_VERSIONS = FolderSpec(
    "feed_versions",
    "event_id string, updated_ms bigint, poll_id bigint, fetched_at timestamp, mag double, "
    "status string, depth_km double",
)


def start_new_events(
    records: DataFrame, warehouse: Warehouse, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that appends the first message of each event on the topic."""
    fields = ("event_id", "updated_ms", "mag", "time_iso")
    messages = filter_not_null(decode_records(records, fields), ["event_id"])
    deduped = first_seen_per_key(
        messages.select(*fields, *ARRIVAL_ORDER), ["event_id"], ARRIVAL_ORDER
    )
    return start_change_log(deduped, warehouse, NEW_EVENTS, trigger)


def start_feed_versions(
    polls: DataFrame, warehouse: Warehouse, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that appends each event version once across all feeds and poller runs."""
    key_cols = ("event_id", "updated_ms")
    fields = (*key_cols, "mag", "status", "depth_km")
    features = filter_not_null(explode_feed_features(polls, fields), ["event_id"])
    deduped = first_seen_per_key(
        features.select(*fields, *POLL_ORDER), key_cols, POLL_ORDER
    )
    return start_change_log(deduped, warehouse, FEED_VERSIONS, trigger)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Emit only the first message of each event on the topic and return all emitted so far.

    Seen event IDs are kept in the streaming state and never expire, so duplicates are dropped even
    after a restart, however late they arrive.
    """
    warehouse = Warehouse(spark, output_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_new_events(records, warehouse, trigger))
    return warehouse.read(NEW_EVENTS)


def stream_feed_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Deduplicate overlapping feed polls and return all new events and revisions emitted so far.

    A version is identified by `event_id` and `updated_ms`. It is emitted once, from whichever feed
    or poller run reports it first.
    """
    warehouse = Warehouse(spark, output_dir)
    polls = FEED_POLLS.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_feed_versions(polls, warehouse, trigger))
    return warehouse.read(FEED_VERSIONS)
