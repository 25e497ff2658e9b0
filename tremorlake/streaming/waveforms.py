"""Join streaming alerts to the station readings that follow them.

Spark's stream-stream join sends all readings for an event to one task and evicts state older than
the watermark, even though pollers resend a month of events. Instead, both streams are upserted
into one table that records the micro-batch in which each row first arrived. Each micro-batch then
joins its new rows to the stored rows with batch joins, which can spread a skewed key across tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import TRIGGER_INTERVAL
from tremorlake.functions.times import millis_to_instant
from tremorlake.operators.joins import lookup_join
from tremorlake.plans.alerts import build_alerts
from tremorlake.plans.earthquakes import decode_live_earthquakes
from tremorlake.plans.waveforms import CHANNELS
from tremorlake.sources.inputs import EVENT_MESSAGES, WAVEFORM_READINGS
from tremorlake.sources.keyed_table import TableSpec
from tremorlake.sources.warehouse import FolderSpec, Warehouse
from tremorlake.streaming.runtime import BACKLOG, append_batch, await_all_queries, start

# Maximum delay between an alert and the measurement time of a matching reading.
MATCH_PERIOD = timedelta(minutes=30)
_MICROSECOND = timedelta(microseconds=1)
_DAY_US = timedelta(days=1) // _MICROSECOND

ALERT_WAVEFORMS = FolderSpec(
    "alert_waveforms",
    "event_id string, alert_time timestamp, reading_id bigint, station_id string, "
    "delay_ms bigint, bhz double, bhn double, bhe double",
)
# `seniority` is the negated batch ID, so deduplication keeps a row's first arrival. Alerts have a
# `reading_id` of 0. Partitioning by day lets a batch scan only the days that can contain matches.
ARRIVALS = TableSpec(
    "alert_waveform_arrivals",
    "is_alert boolean, event_id string, time_us bigint, reading_id bigint, station_id string, "
    "bhz double, bhn double, bhe double, seniority bigint, epoch_day bigint",
    key=("is_alert", "event_id", "time_us", "reading_id"),
    version=("seniority",),
    partition_by=("epoch_day",),
    sort_by=("time_us",),
)


def match_readings(alerts: DataFrame, readings: DataFrame, period_us: int) -> DataFrame:
    """Join each alert to the readings of the same event measured up to `period_us` after it.

    The join key includes a time bucket of width `period_us`, so an alert is compared only with
    readings in its own bucket and the next, rather than with every reading for its event.
    """
    time_bucket = floor(col("time_us") / period_us)
    bucketed_alerts = alerts.select(
        "event_id",
        col("time_us").alias("alert_us"),
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    return (
        lookup_join(
            readings.withColumn("slot", time_bucket),
            bucketed_alerts,
            ["event_id", "slot"],
        )
        .filter(f"time_us - alert_us BETWEEN 0 AND {period_us}")
        .selectExpr(
            "event_id",
            "timestamp_micros(alert_us) AS alert_time",
            "reading_id",
            "station_id",
            "(time_us - alert_us) div 1000 AS delay_ms",
            *CHANNELS,
        )
    )


def _match_arrivals(
    alert_side: DataFrame, reading_side: DataFrame, period_us: int
) -> DataFrame:
    alerts = alert_side.filter("is_alert")
    readings = reading_side.filter("NOT is_alert")
    return match_readings(alerts, readings, period_us)


def build_arrival_date_filter(batch_arrivals: DataFrame, period_us: int) -> Column:
    """Build a partition filter for the days within `period_us` of any arrival in the batch."""
    first_day, last_day = (
        f"(time_us {sign} {period_us}) div {_DAY_US}" for sign in "-+"
    )
    days = batch_arrivals.selectExpr(
        f"explode(sequence({first_day}, {last_day})) AS day"
    )
    return col("epoch_day").isin(days.agg(collect_set("day")).first()[0])


def _match_with_history(
    batch_arrivals: DataFrame, is_new: Column, warehouse: Warehouse, period_us: int
) -> DataFrame:
    """Return the new matches for an already stored batch, reading only relevant events and days."""
    table = warehouse.table(ARRIVALS)
    date_filter = build_arrival_date_filter(batch_arrivals, period_us)
    stored = table.lookup(batch_arrivals.select(*ARRIVALS.key), date_filter)
    new = warehouse.stage("new_arrivals", stored.filter(is_new))
    opposite_side_keys = new.selectExpr(
        "NOT is_alert AS is_alert", "event_id"
    ).distinct()
    history = warehouse.stage(
        "older_arrivals", table.lookup(opposite_side_keys, date_filter).filter(~is_new)
    )
    return _match_arrivals(new, new.union(history), period_us).union(
        _match_arrivals(history, new, period_us)
    )


def match_batch(
    batch_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    period: timedelta = MATCH_PERIOD,
) -> None:
    """Store a micro-batch of arrivals and append the matches in which at least one side is new."""
    period_us = period // _MICROSECOND
    table = warehouse.table(ARRIVALS)
    batch_arrivals = batch_df.selectExpr(
        "*", f"{-batch_id} AS seniority", f"time_us div {_DAY_US} epoch_day"
    )
    if table.exists():
        batch_arrivals = warehouse.stage("arrivals", batch_arrivals.distinct())
        table.append(batch_arrivals)
        is_new = col("seniority") == -batch_id
        matches = _match_with_history(batch_arrivals, is_new, warehouse, period_us)
    else:
        table.append(batch_arrivals)
        all_arrivals = table.read()
        matches = _match_arrivals(all_arrivals, all_arrivals, period_us)
    append_batch(matches, warehouse, ALERT_WAVEFORMS, batch_id)


def arrivals(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Build alerts from topic records and union them with station readings in a common schema."""
    alerts = build_alerts(decode_live_earthquakes(records, "event_id")).selectExpr(
        "true AS is_alert",
        "event_id",
        "unix_micros(alert_time) AS time_us",
        "0L AS reading_id",
    )
    normalized_readings = readings.select(
        lit(False).alias("is_alert"),
        "event_id",
        unix_micros(millis_to_instant("timestamp_ms")).alias("time_us"),
        "reading_id",
        "station_id",
        *CHANNELS,
    )
    return normalized_readings.unionByName(alerts, allowMissingColumns=True)


def start_alert_waveforms(
    records: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    period: timedelta = MATCH_PERIOD,
) -> StreamingQuery:
    """Start a query that appends each alert-reading match once, regardless of arrival order."""
    writer = arrivals(records, readings).writeStream.foreachBatch(
        lambda batch_df, batch_id: match_batch(batch_df, batch_id, warehouse, period)
    )
    return start(writer, warehouse, ALERT_WAVEFORMS.name, trigger)


def stream_alert_waveforms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Join streaming alerts to readings from the next 30 minutes and return all matches so far."""
    warehouse = Warehouse(spark, output_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    readings = WAVEFORM_READINGS.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_alert_waveforms(records, readings, warehouse, trigger))
    return warehouse.read(ALERT_WAVEFORMS)
