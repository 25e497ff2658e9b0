"""Waveform store: one record per event, station and timestamp, subject to a retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, struct

from tremorlake.defaults import RUN_DATE, WAVEFORM_RETENTION
from tremorlake.operators.keyed import last_per_key, filter_not_null
from tremorlake.plans.waveforms import CHANNELS, DELIVERY_ORDER, RECORD_KEY, row_key
from tremorlake.sources.datasets import WAVEFORMS
from tremorlake.sources.inputs import WAVEFORM_READINGS
from tremorlake.sources.warehouse import Warehouse

# Value columns are stored in three structs, one per group.
COLUMN_GROUPS = {
    "amplitude": CHANNELS,
    "meta": ("sampling_rate", "units", "network_code"),
    "quality": ("snr", "gaps_count", "completeness_pct"),
}
_MILLISECOND = timedelta(milliseconds=1)
_WEEK_MS = timedelta(weeks=1) // _MILLISECOND


def retention_limit_ms(
    run_date: date, retention: timedelta = WAVEFORM_RETENTION
) -> int:
    """Return the oldest timestamp (epoch ms) still retained at the start of the run date."""
    return (run_date - date(1970, 1, 1) - retention) // _MILLISECOND


def store_readings(
    readings: DataFrame, warehouse: Warehouse, defer: bool = False
) -> None:
    """Upsert readings into the store, dropping rows with a null event, station or timestamp."""
    records = filter_not_null(readings, RECORD_KEY).select(
        row_key(),
        *RECORD_KEY,
        *(struct(*columns).alias(group) for group, columns in COLUMN_GROUPS.items()),
        *DELIVERY_ORDER,
        expr(f"timestamp_ms div {_WEEK_MS} AS epoch_week"),
    )
    warehouse.table(WAVEFORMS).upsert(records, defer)


def expire_records(warehouse: Warehouse, cutoff_ms: int) -> DataFrame:
    """Delete records older than the cutoff and return expired and retained counts per station.

    Weekly partitions after the cutoff are neither searched for expired records nor rewritten.
    """
    table = warehouse.table(WAVEFORMS)
    is_expired = expr(
        f"epoch_week <= {cutoff_ms} div {_WEEK_MS} AND timestamp_ms < {cutoff_ms}"
    )
    expired = table.read().filter(is_expired)
    expired_counts = expired.groupBy("station_id").agg(count("*").alias("expired_rows"))
    warehouse.save_reports("waveforms", {"expired": expired_counts})
    table.delete_where(is_expired)

    retained = table.read().groupBy("station_id")
    retained = retained.agg(
        count("*").alias("kept_rows"), F.min("timestamp_ms").alias("oldest_kept_ms")
    )
    summary = warehouse.report("waveforms", "expired").join(
        retained, "station_id", "full"
    )
    return summary.fillna({"expired_rows": 0, "kept_rows": 0})


def waveform_store_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert readings within the retention period into the waveform store and return its contents.

    Records are keyed by event, station and timestamp, and the latest delivery wins. The same rule
    deduplicates records whose `row_key` collides because their ids contain '#'.
    """
    warehouse = Warehouse(spark, output_dir)
    readings = WAVEFORM_READINGS.read(spark, data_dir)
    store_readings(
        readings.filter(col("timestamp_ms") >= retention_limit_ms(run_date)), warehouse
    )
    value_columns = (f"{group}.*" for group in COLUMN_GROUPS)
    stored = warehouse.table(WAVEFORMS).read()
    is_ambiguous = concat("event_id", "station_id").contains("#")
    deduplicated = last_per_key(
        stored.filter(is_ambiguous), ["row_key"], DELIVERY_ORDER
    )
    return (
        stored.filter(~is_ambiguous)
        .union(deduplicated)
        .select("row_key", *value_columns)
    )


def waveform_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Delete waveform records past the retention period and return the counts per station.

    If the store does not exist yet, it is first loaded with all readings.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table(WAVEFORMS).exists():
        store_readings(WAVEFORM_READINGS.read(spark, data_dir), warehouse)
    return expire_records(warehouse, retention_limit_ms(run_date))
