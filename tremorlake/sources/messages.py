"""Conversion between topic records (binary key and JSON payload) and typed message fields."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tremorlake.functions.columns import evaluate_once
from tremorlake.functions.json_text import (
    to_json_object,
    parse_json_strict,
    extract_valid_object,
)
from tremorlake.schemas import MESSAGE_FIELDS, build_message_schema


def decode_records(
    records: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add `well_formed` and the given message fields to batch or streaming topic records.

    No records are dropped. If a payload isn't a JSON object, all fields are null; a missing field
    or a number of the wrong type nulls only that field. The parser skips unrequested fields, so
    request only those that are needed.
    """
    return decode_payloads(records, build_message_schema(dict.fromkeys(fields)))


def decode_payloads(records: DataFrame, schema: str) -> DataFrame:
    """Decode payloads like `decode_records`, using an arbitrary struct schema."""
    parsed = parse_json_strict("payload", schema)
    return (
        records.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("_message", extract_valid_object("_parsed"))
        .select(
            *records.columns, isnotnull("_message").alias("well_formed"), "_message.*"
        )
    )


def encode_keyed_message(
    fields: Iterable[str] = MESSAGE_FIELDS, key: str = "event_id"
) -> list[Column]:
    """Return the binary `msg_key` and `payload` columns that serialize a row as a topic record."""
    return [
        col(key).cast("binary").alias("msg_key"),
        to_json_object(*fields).cast("binary").alias("payload"),
    ]
