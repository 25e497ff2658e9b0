"""Notify once per strong earthquake, and again only when a revision raises its alert level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import ALERT_MIN_MAG, TRIGGER_INTERVAL
from tremorlake.functions.classify import ALERT_LEVELS
from tremorlake.operators.keyed import filter_not_null
from tremorlake.plans.alerts import with_alert_level
from tremorlake.plans.earthquakes import is_earthquake
from tremorlake.schemas import ARRIVAL_ORDER
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.messages import decode_records
from tremorlake.sources.warehouse import FolderSpec, Warehouse
from tremorlake.streaming.runtime import BACKLOG, await_all_queries, start_change_log

NOTIFICATIONS = FolderSpec(
    "notifications",
    "event_id string, alert_level string, previous_level string, mag double, sent_at timestamp",
)


def detect_escalations(alerts: DataFrame) -> DataFrame:
    """Return a change log of the messages that raise their event to a new highest alert level.

    The state holds each event's first message per level: at most four, regardless of duplicates.
    Each of these is emitted once, provided that all earlier levels of the event are lower.
    """
    levels = lit(list(ALERT_LEVELS.labels))
    ranked = alerts.withColumn(
        "rank", array_position(levels, col("alert_level")).cast("int")
    )
    first_per_level = [
        F.min(when(col("alert_level") == level, col("seen")))
        for level in ALERT_LEVELS.labels
    ]
    notice = col("notice")
    earlier_alerts = F.filter("firsts", lambda alert: alert < notice)
    return (
        ranked.withColumn("seen", struct(*ARRIVAL_ORDER, "rank", "alert_level", "mag"))
        .groupBy("event_id")
        .agg(array(*first_per_level).alias("firsts"))
        .withColumn("notice", explode("firsts"))
        .filter(notice.isNotNull())
        .withColumn("previous_rank", array_max(earlier_alerts["rank"]))
        .filter("previous_rank IS NULL OR previous_rank < notice.rank")
        .withColumn("previous_level", get(levels, col("previous_rank") - 1))
        .select(
            "event_id",
            "notice.alert_level",
            "previous_level",
            "notice.mag",
            "notice.sent_at",
        )
        .dropDuplicates(["event_id", "alert_level"])
    )


def start_escalations(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    min_mag: float = ALERT_MIN_MAG,
) -> StreamingQuery:
    """Start a query that appends a notification for each new or escalated alert on the topic."""
    messages = decode_records(records, ("event_id", "event_type", "mag"))
    alerts = with_alert_level(
        filter_not_null(messages.filter(is_earthquake()), ["event_id"]), min_mag
    )
    return start_change_log(
        detect_escalations(alerts), warehouse, NOTIFICATIONS, trigger
    )


def stream_alert_escalations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Notify on each strong earthquake and each alert escalation, and return the notifications.

    Duplicates and downgrades are ignored. `previous_level` is null in an event's first notification.
    """
    warehouse = Warehouse(spark, output_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_escalations(records, warehouse, trigger))
    return warehouse.read(NOTIFICATIONS)
