"""The event message schema and the sort keys used to deduplicate events."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The 22 fields of an event message, with their types.
MESSAGE_FIELDS = {
    "event_id": "string",
    "mag": "double",
    "place": "string",
    "time_ms": "bigint",
    "time_iso": "string",
    "updated_ms": "bigint",
    "longitude": "double",
    "latitude": "double",
    "depth_km": "double",
    "gap": "double",
    "rms": "double",
    "nst": "int",
    "dmin": "double",
    "sig": "int",
    "net": "string",
    "mag_type": "string",
    "event_type": "string",
    "alert": "string",
    "tsunami": "int",
    "felt": "int",
    "status": "string",
    "ingested_at": "string",
}
MESSAGE_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
)

# Orders topic records by arrival.
ARRIVAL_ORDER = ("sent_at", "partition_no", "offset_no")
# Orders feed features by poll, then by position in the response.
POLL_ORDER = ("fetched_at", "poll_id", "feature_no")
# Orders an event's archived reports from oldest to latest revision.
REVISION_ORDER = ("updated_ms", "report_id")


def build_message_schema(fields: Iterable[str] = MESSAGE_FIELDS) -> str:
    """Build the DDL struct type for the given message fields."""
    fields_ddl = ", ".join(f"{name}: {MESSAGE_FIELDS[name]}" for name in fields)
    return f"struct<{fields_ddl}>"


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)
