"""Publish station readings to the waveform topic as keyed JSON and ingest them into the store.

The topic is either a warehouse outbox folder or the Kafka topic configured for 'waveforms' in the
session. Every consumed message is also persisted in decoded form so readings can be reconciled.
"""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import RUN_DATE, TRIGGER_INTERVAL
from tremorlake.functions.times import format_instant, parse_instant
from tremorlake.jobs.waveform_store import retention_limit_ms, store_readings
from tremorlake.operators.keyed import last_per_key_with_count, filter_not_null
from tremorlake.plans.waveforms import RECORD_KEY
from tremorlake.schemas import column_names
from tremorlake.sources.datasets import WAVEFORMS
from tremorlake.sources.inputs import WAVEFORM_READINGS
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.messages import decode_payloads, encode_keyed_message
from tremorlake.sources.warehouse import FolderSpec, Warehouse
from tremorlake.streaming.runtime import (
    BACKLOG,
    append_batch,
    await_all_queries,
    start,
    start_append_stream,
)

WAVEFORM_OUTBOX = FolderSpec("outbox/waveforms", "msg_key binary, payload binary")
RECEIVED_READINGS = FolderSpec(
    "received_readings",
    f"msg_key string, well_formed boolean, {WAVEFORM_READINGS.schema}",
)
# The arrival time is serialized as a UTC string, like the timestamps in event messages.
_MESSAGE_SCHEMA = (
    f"struct<{WAVEFORM_READINGS.schema.replace('_at timestamp', '_at string')}>"
)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode each reading, with all its columns, as a message keyed by event."""
    formatted = readings.withColumn("received_at", format_instant("received_at"))
    return formatted.select(
        encode_keyed_message(column_names(WAVEFORM_READINGS.schema))
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode messages into readings. Malformed messages yield nulls with `well_formed` false."""
    return decode_payloads(
        messages.select("msg_key", "payload"), _MESSAGE_SCHEMA
    ).withColumns(
        {
            "msg_key": col("msg_key").cast("string"),
            "received_at": parse_instant("received_at"),
        }
    )


def start_publishing(
    readings: DataFrame, warehouse: Warehouse, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that publishes readings to the waveform topic."""
    messages = encode_readings(readings)
    if topic := KafkaTopic.configured(warehouse.spark, "waveforms"):
        return start(
            topic.stream_writer(messages), warehouse, WAVEFORM_OUTBOX.name, trigger
        )
    return start_append_stream(messages, warehouse, WAVEFORM_OUTBOX, trigger)


def read_waveform_stream(warehouse: Warehouse) -> DataFrame:
    """Read the waveform topic as a stream, starting from the earliest message."""
    if topic := KafkaTopic.configured(warehouse.spark, "waveforms"):
        return topic.stream(warehouse.spark)
    reader = warehouse.spark.readStream.schema(WAVEFORM_OUTBOX.schema)
    return reader.parquet(warehouse.path(WAVEFORM_OUTBOX.name))


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    cutoff_ms: int,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert complete readings measured at or after `cutoff_ms`, including late arrivals."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        received = append_batch(batch_df, warehouse, RECEIVED_READINGS, batch_id)
        store_readings(
            received.filter(col("timestamp_ms") >= cutoff_ms), warehouse, defer=True
        )

    writer = decode_readings(messages).writeStream.foreachBatch(ingest_batch)
    return start(writer, warehouse, RECEIVED_READINGS.name, trigger)


def reconcile_readings(warehouse: Warehouse, cutoff_ms: int) -> DataFrame:
    """Return each consumed reading with its delivery count (`copies`) and ingestion outcome."""
    received = filter_not_null(warehouse.read(RECEIVED_READINGS), ["reading_id"]).drop(
        "well_formed"
    )
    stored = (
        warehouse.table(WAVEFORMS).read().selectExpr("reading_id", "true AS is_stored")
    )
    outcome = (
        when(expr(" OR ".join(f"{name} IS NULL" for name in RECORD_KEY)), "incomplete")
        .when(col("timestamp_ms") < cutoff_ms, "expired")
        .when(col("is_stored"), "stored")
        .otherwise("superseded")
    )
    id_column, *value_columns = column_names(WAVEFORM_READINGS.schema)
    return (
        last_per_key_with_count(received, [id_column], ["received_at"])
        .join(stored, id_column, "left")
        .select(
            id_column, "msg_key", "copies", outcome.alias("outcome"), *value_columns
        )
    )


def waveform_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish readings to the waveform topic, ingest them and return each reading's outcome.

    The outcome is 'incomplete' if the event, station or time is null, 'expired' if past retention,
    'superseded' if a later delivery has the same event, station and time, and otherwise 'stored'.
    Both streams resume from their checkpoints.
    """
    warehouse = Warehouse(spark, output_dir)
    cutoff_ms = retention_limit_ms(run_date)
    with ExitStack() as cleanup:
        publish_query = start_publishing(
            WAVEFORM_READINGS.stream(spark, data_dir), warehouse, trigger
        )
        cleanup.callback(publish_query.stop)
        if trigger == BACKLOG:
            await_all_queries(publish_query)
        ingest_query = start_ingest(
            read_waveform_stream(warehouse), warehouse, cutoff_ms, trigger
        )
        await_all_queries(publish_query, ingest_query)
    return reconcile_readings(warehouse, cutoff_ms)
