"""Read and parse GeoJSON documents polled from the earthquake feed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode_outer,
    transform,
    xxhash64,
)

from tremorlake.functions.columns import evaluate_once
from tremorlake.functions.json_text import parse_json_strict, extract_valid_object
from tremorlake.schemas import MESSAGE_FIELDS

# Feed names: 30-day history, live past-hour events, and past-day feeds for alerts and waveforms.
EVENT_FEEDS = ("all_month", "all_hour")
ALERT_FEED = "4.5_day"
WAVEFORM_FEED = "2.5_day"

# A feature contains every message field except the two timestamp strings added by the poller.
FEATURE_FIELDS = tuple(
    name for name in MESSAGE_FIELDS if name not in ("time_iso", "ingested_at")
)
# GeoJSON coordinate order, and the field-to-property mapping for names that differ.
_COORDINATES = ("longitude", "latitude", "depth_km")
_PROPERTY_NAMES = {
    "time_ms": "time",
    "updated_ms": "updated",
    "mag_type": "magType",
    "event_type": "type",
}


def read_saved_polls(
    spark: SparkSession, input_dir: str, feed: str, run_id: int
) -> DataFrame:
    """Read a feed's downloaded documents as polls, using file modification time as `fetched_at`."""
    return spark.read.load(input_dir, format="binaryFile").select(
        xxhash64("path").alias("poll_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        lit(feed).alias("feed"),
        col("modificationTime").alias("fetched_at"),
        lit(None).cast("int").alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def build_feature_schema(fields: Sequence[str] = FEATURE_FIELDS) -> str:
    """Build the DDL struct type for a GeoJSON feature with the given message fields."""
    struct_fields = ["id: string"]
    properties = [
        f"`{_PROPERTY_NAMES.get(name, name)}`: {MESSAGE_FIELDS[name]}"
        for name in fields
        if name != "event_id" and name not in _COORDINATES
    ]
    if properties:
        struct_fields.append(f"properties: struct<{', '.join(properties)}>")
    if any(name in _COORDINATES for name in fields):
        struct_fields.append("geometry: struct<coordinates: array<double>>")
    return f"struct<{', '.join(struct_fields)}>"


def _field_sql(name: str) -> str:
    if name == "event_id":
        return "feature.id AS event_id"
    if name in _COORDINATES:
        return (
            f"get(feature.geometry.coordinates, {_COORDINATES.index(name)}) AS {name}"
        )
    return f"feature.properties.`{_PROPERTY_NAMES.get(name, name)}` AS {name}"


def parse_polls(polls: DataFrame, fields: Sequence[str] = FEATURE_FIELDS) -> DataFrame:
    """Parse each poll's body into a `features` array, which is null if the poll failed."""
    feature_schema = build_feature_schema(fields)
    parsed_body = parse_json_strict(
        "body", f"struct<features: array<{feature_schema}>>"
    )
    # A non-object element invalidates the whole typed array. Only those bodies are reparsed
    # element by element, so that one malformed value doesn't drop the poll's other features.
    raw_features = extract_valid_object(
        parse_json_strict("body", "struct<features: array<string>>")
    )["features"]
    fallback = transform(
        raw_features,
        lambda text: extract_valid_object(parse_json_strict(text, feature_schema)),
    )
    return (
        polls.withColumn("_parsed", evaluate_once(parsed_body))
        .withColumn(
            "features", coalesce(extract_valid_object("_parsed")["features"], fallback)
        )
        .drop("_parsed")
    )


def good_polls(polls: DataFrame) -> DataFrame:
    """Return polls with a valid feed document and their `features`, regardless of HTTP status."""
    return parse_polls(polls).filter("features IS NOT NULL").drop("body")


def explode_feed_features(
    polls: DataFrame, fields: Iterable[str] = FEATURE_FIELDS
) -> DataFrame:
    """Return one row per feature, with the poll columns, 1-based `feature_no` and given fields.

    Accepts batch or streaming input, including the output of `good_polls`. Failed polls produce no
    rows, and missing values are null.
    """
    fields = tuple(fields)
    poll_columns = [name for name in polls.columns if name not in ("body", "features")]
    parsed = polls if "features" in polls.columns else parse_polls(polls, fields)
    return (
        parsed.select(
            *poll_columns, posexplode_outer("features").alias("index", "feature")
        )
        .filter("index IS NOT NULL")
        .selectExpr(*poll_columns, "index + 1 AS feature_no", *map(_field_sql, fields))
    )
