"""Validation rules that a topic record must pass for the ETL to accept it as a clean event."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, shiftleft, when

from tremorlake.functions.columns import evaluate_once
from tremorlake.functions.json_text import parse_json_strict, extract_valid_object
from tremorlake.plans.earthquakes import (
    CLEAN_FIELDS,
    MEASUREMENTS,
    classify_events,
    is_earthquake,
)
from tremorlake.sources.messages import decode_records

_LENIENT_EARTHQUAKE_PATTERN = r"(?i)\A *earthquake *\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"
# A message's `report_id` packs its offset into this many low bits and its partition above them.
_OFFSET_BITS = 44


@dataclass(frozen=True)
class EtlRules:
    """Options that relax validation.

    `loose_type` ignores case and surrounding spaces in the event type. `numbers_in_text` accepts
    quoted decimals as measurements.
    """

    loose_type: bool = False
    numbers_in_text: bool = False


def _parse_quoted_numbers(decoded: DataFrame) -> DataFrame:
    schema = f"struct<{', '.join(f'{name}: string' for name in MEASUREMENTS)}>"
    string_columns = {
        name: extract_valid_object("_texts")[name] for name in MEASUREMENTS
    }
    numeric_columns = {
        name: coalesce(
            name, when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        )
        for name, text in string_columns.items()
    }
    parsed = decoded.withColumn(
        "_texts", evaluate_once(parse_json_strict("payload", schema))
    )
    return parsed.withColumns(numeric_columns).drop("_texts")


def with_rejection_reason(
    records: DataFrame, fields: Iterable[str], rules: EtlRules = EtlRules()
) -> DataFrame:
    """Decode the message `fields` and add `reason`: the first failed rule, or null if valid."""
    decoded = decode_records(records, fields)
    if rules.numbers_in_text:
        decoded = _parse_quoted_numbers(decoded)
    lenient_match = (
        col("event_type").rlike(_LENIENT_EARTHQUAKE_PATTERN).eqNullSafe(True)
    )
    reason = (
        when(~col("well_formed"), "malformed")
        .when(
            ~(lenient_match if rules.loose_type else is_earthquake()), "not_earthquake"
        )
        .when(isnull("mag"), "no_mag")
        .when(isnull("latitude") | isnull("longitude"), "no_position")
        .when(isnull("depth_km"), "no_depth")
    )
    return decoded.withColumn("reason", reason)


def validate_records(records: DataFrame, rules: EtlRules = EtlRules()) -> DataFrame:
    """Decode and classify all topic records, adding a rejection `reason` and unique `report_id`."""
    if "old_reason" not in records.columns:
        records = records.withColumn("old_reason", lit(None).cast("string"))
    validated = with_rejection_reason(records, (*CLEAN_FIELDS, "place"), rules)
    report_id = shiftleft("partition_no", _OFFSET_BITS).bitwiseXOR(col("offset_no"))
    return classify_events(validated).withColumn("report_id", report_id)
