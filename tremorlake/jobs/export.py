"""Preview the event topic and export it as JSON Lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, json_object_keys, size

from tremorlake.functions.json_text import remove_line_breaks
from tremorlake.plans.topic import preview_records
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.messages import decode_records
from tremorlake.sources.warehouse import FolderSpec, Warehouse

log = logging.getLogger(__name__)

TOPIC_EXPORT = FolderSpec("topic_export", "payload string", "text")


def export_topic(records: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the export with one line per well-formed message and return the line count.

    Each line is the raw payload text, so fields outside the schema are preserved.
    """
    messages = decode_records(records, ["event_id"]).filter("well_formed")
    lines = messages.select(
        remove_line_breaks(col("payload").cast("string")).alias("payload")
    )
    line_count = warehouse.overwrite(TOPIC_EXPORT, lines)
    log.info(
        "Exported %d messages to %s", line_count, warehouse.path(TOPIC_EXPORT.name)
    )
    return line_count


def topic_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the topic's record count and return a preview of each record to verify ingestion.

    Malformed records are included. `event_id` comes from the record key, so it is available even
    when the payload is corrupt.
    """
    records = EVENT_MESSAGES.read(spark, data_dir)
    message_count = records.agg(count("*").alias("messages"))
    Warehouse(spark, output_dir).save_reports("topic", {"message_count": message_count})
    return preview_records(records)


def topic_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the topic as JSON Lines and return selected fields and the field count of each line.

    The result is read back from the export to verify that the written lines can be parsed.
    """
    warehouse = Warehouse(spark, output_dir)
    export_topic(EVENT_MESSAGES.read(spark, data_dir), warehouse)
    fields = ("event_id", "updated_ms", "place", "ingested_at")
    field_count = size(json_object_keys("payload")).alias("field_count")
    return decode_records(warehouse.read(TOPIC_EXPORT), fields).select(
        *fields, field_count
    )
