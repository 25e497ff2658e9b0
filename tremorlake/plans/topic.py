"""Event topic diagnostics: message contents, offset gaps and invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, substring, when

from tremorlake.functions.classify import SIGNIFICANCE_LABELS
from tremorlake.functions.columns import evaluate_once
from tremorlake.functions.json_text import parse_json_strict, extract_valid_object
from tremorlake.operators.sequences import with_neighbours
from tremorlake.plans.earthquakes import VALIDITY_FIELDS
from tremorlake.plans.etl_rules import with_rejection_reason
from tremorlake.schemas import MESSAGE_FIELDS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.messages import decode_records

_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_TIMESTAMP_LENGTH = len("YYYY-MM-DDTHH:MM:SS")


def _parse_number(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def preview_records(records: DataFrame) -> DataFrame:
    """Extract the key, magnitude, place and depth of every record, accepting quoted numbers."""
    parsed = parse_json_strict(
        "payload", "struct<mag: string, place: string, depth_km: string>"
    )
    message = extract_valid_object("parsed")
    return records.withColumn("parsed", evaluate_once(parsed)).select(
        "partition_no",
        "offset_no",
        col("msg_key").cast("string").alias("event_id"),
        "sent_at",
        _parse_number(message["mag"]).alias("magnitude"),
        message["place"].alias("place"),
        _parse_number(message["depth_km"]).alias("depth_km"),
    )


def summarize_messages(records: DataFrame) -> DataFrame:
    """Return one summary row per well-formed message for the topic viewer."""
    base_fields = ("event_id", "mag", "depth_km", "net")
    messages = decode_records(records, (*base_fields, "place", "time_iso")).filter(
        "well_formed"
    )
    return messages.select(
        "partition_no",
        "offset_no",
        *base_fields,
        coalesce("place", lit("Unknown")).alias("place"),
        coalesce(substring("time_iso", 1, _ISO_TIMESTAMP_LENGTH), lit("")).alias(
            "time_text"
        ),
        SIGNIFICANCE_LABELS.label("mag", if_null="").alias("mark"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each topic partition."""
    offsets = records.select("partition_no", "offset_no", "sent_at")
    offsets_with_neighbours = with_neighbours(
        offsets, "partition_no", "offset_no", ["sent_at"]
    )
    return offsets_with_neighbours.filter(
        "offset_no > previous.offset_no + 1"
    ).selectExpr(
        "partition_no",
        "previous.offset_no + 1 AS first_lost",
        "offset_no - 1 AS last_lost",
        "offset_no - previous.offset_no - 1 AS lost_count",
        "previous.sent_at AS sent_before",
        "sent_at AS sent_after",
    )


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return record count, offset range, missing offset count and last send time per partition."""
    return records.groupBy("partition_no").agg(
        count("*").alias("records"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        expr("max(offset_no) - min(offset_no) + 1 - count(*) AS lost_offsets"),
        F.max("sent_at").alias("last_sent_at"),
    )


def count_stages(records: DataFrame) -> DataFrame:
    """Count the records that pass each ETL stage in a single scan, returning one row."""
    return with_rejection_reason(records, VALIDITY_FIELDS).selectExpr(
        "count(*) AS raw_messages",
        "count(*) - count_if(reason = 'malformed') AS parsed",
        "count(*) - count_if(reason IN ('malformed', 'not_earthquake')) AS earthquakes",
        "count_if(reason IS NULL) AS valid",
        "count(DISTINCT if(reason IS NULL, event_id, NULL)) AS distinct_events",
    )


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into typed fields, keeping malformed records with null fields.

    `well_formed` distinguishes a payload that isn't a JSON object from one missing all fields.
    """
    decoded = decode_records(EVENT_MESSAGES.read(spark, data_dir))
    return decoded.select("partition_no", "offset_no", "well_formed", *MESSAGE_FIELDS)


def message_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic message for display, labelling significant and major events."""
    return summarize_messages(EVENT_MESSAGES.read(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's missing offset ranges, with the send times before and after each.

    Reads silently skip missing offsets, so this is where data loss is detected. Only gaps between
    two records are reported, not offsets that expired before a partition's first record.
    """
    return find_offset_gaps(EVENT_MESSAGES.read(spark, data_dir))


def topic_partition_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's size, completeness and freshness without reading payloads."""
    return summarize_partitions(EVENT_MESSAGES.read(spark, data_dir))


def etl_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each ETL stage, from raw messages to distinct valid events.

    A sharp drop between consecutive counts shows which stage is losing messages.
    """
    return count_stages(EVENT_MESSAGES.read(spark, data_dir))
