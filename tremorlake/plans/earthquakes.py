"""Earthquake filtering and cleaning rules shared by archived reports and decoded messages.

Three views feed nearly every job:

- clean events: earthquake reports with all required measurements, classified, with defaults filled;
- current earthquakes: one valid row per event, from its latest revision;
- monitored earthquakes: input to the live jobs, where magnitude is the only required measurement.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tremorlake.functions.classify import DEPTH_BANDS, MAGNITUDE_CLASSES
from tremorlake.functions.columns import evaluate_once
from tremorlake.functions.times import parse_instant
from tremorlake.operators.keyed import last_per_key, filter_not_null
from tremorlake.schemas import REVISION_ORDER
from tremorlake.sources.inputs import QUAKE_REPORTS
from tremorlake.sources.messages import decode_records

MEASUREMENTS = ("mag", "latitude", "longitude", "depth_km")
# Defaults that the ETL uses to fill nulls.
UNKNOWN_NETWORK = "unknown"
CLEAN_DEFAULTS = {
    "gap": 180.0,
    "rms": 0.0,
    "nst": 0,
    "tsunami_flag": 0,
    "net": UNKNOWN_NETWORK,
}

# The message fields that each view needs.
VALIDITY_FIELDS = ("event_id", "event_type", *MEASUREMENTS)
CLEAN_FIELDS = (
    *VALIDITY_FIELDS,
    "gap",
    "rms",
    "nst",
    "sig",
    "tsunami",
    "net",
    "time_iso",
)
MONITORED_FIELDS = ("event_type", "mag", "depth_km", "time_iso", "tsunami")


def is_earthquake() -> Column:
    """Return true for earthquakes and false for other types (blasts, ice quakes) or a null type."""
    return col("event_type").eqNullSafe("earthquake")


def network() -> Column:
    """Return the `net` column with nulls replaced by `UNKNOWN_NETWORK`."""
    return coalesce("net", lit(UNKNOWN_NETWORK)).alias("net")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults, skipping columns that are not in the DataFrame."""
    fill_columns = [name for name in df.columns if name in defaults]
    return df.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in fill_columns}
    )


def classify_events(df: DataFrame) -> DataFrame:
    """Add `depth_band` and `mag_class`, and rename `tsunami` to `tsunami_flag`."""
    class_columns = {
        "depth_band": DEPTH_BANDS.label("depth_km"),
        "mag_class": MAGNITUDE_CLASSES.label("mag"),
    }
    return df.withColumns(class_columns).withColumnRenamed("tsunami", "tsunami_flag")


def get_valid_earthquakes(df: DataFrame) -> DataFrame:
    """Filter to earthquakes with non-null magnitude, coordinates and depth, and classify them."""
    return classify_events(filter_not_null(df.filter(is_earthquake()), MEASUREMENTS))


def clean_events(df: DataFrame) -> DataFrame:
    """Return valid earthquakes with nulls filled from the ETL defaults. Duplicates are kept."""
    return fill_defaults(get_valid_earthquakes(df), CLEAN_DEFAULTS)


def archived_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived reports in `data_dir` and return the clean events."""
    return clean_events(QUAKE_REPORTS.read(spark, data_dir))


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest revision of each event, ignoring late-arriving older revisions."""
    return last_per_key(
        filter_not_null(reports, ["event_id"]), ["event_id"], REVISION_ORDER
    )


def get_current_earthquakes(reports: DataFrame) -> DataFrame:
    """Return the events whose latest revision is a valid earthquake."""
    return get_valid_earthquakes(current_reports(reports))


def get_located_earthquakes(reports: DataFrame) -> DataFrame:
    """Return events whose latest revision is an earthquake with magnitude and valid coordinates."""
    valid_coords = expr("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return filter_not_null(current_reports(reports), ["mag"]).filter(
        is_earthquake() & valid_coords
    )


def get_monitored_earthquakes(df: DataFrame) -> DataFrame:
    """Keep earthquakes with a magnitude, adding `event_ts` (null if unparseable) and `depth_band`.

    Live messages may not have a depth yet; they default to the deepest band.
    """
    derived_columns = {
        "event_ts": evaluate_once(parse_instant("time_iso")),
        "depth_band": DEPTH_BANDS.label("depth_km", if_null=DEPTH_BANDS.labels[-1]),
    }
    earthquakes = filter_not_null(df.filter(is_earthquake()), ["mag"])
    return earthquakes.withColumns(derived_columns).withColumnRenamed(
        "tsunami", "tsunami_flag"
    )


def decode_live_earthquakes(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode topic records into monitored earthquakes, including any `extra_fields`."""
    return get_monitored_earthquakes(
        decode_records(records, (*MONITORED_FIELDS, *extra_fields))
    )


def with_archive_arrival_order(reports: DataFrame) -> DataFrame:
    """Add arrival-order columns that sort archived reports before live messages, by `report_id`."""
    return reports.selectExpr(
        "*",
        "timestamp(NULL) AS sent_at",
        "bigint(NULL) AS partition_no",
        "report_id AS offset_no",
    )
