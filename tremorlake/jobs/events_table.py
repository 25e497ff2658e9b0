"""Load and query the events table, and delete stale rows left by event revisions.

The key (depth_band, event_date, mag, event_id) is designed for querying the strongest events per
band and day. The trade-off is that a revised magnitude, depth or date adds a row for the event.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, when

from tremorlake.defaults import RUN_DATE
from tremorlake.functions.times import is_blank, parse_date
from tremorlake.operators.keyed import filter_not_null
from tremorlake.operators.ranking import top_k_per_group
from tremorlake.plans import summaries
from tremorlake.plans.earthquakes import (
    archived_clean_events,
    with_archive_arrival_order,
    current_reports,
)
from tremorlake.plans.reports import TOP_N_ROWS
from tremorlake.plans.tallies import aggregate_events, total_events
from tremorlake.sources.datasets import CLEAN_EVENTS, EVENTS
from tremorlake.sources.warehouse import FolderSpec, Warehouse

log = logging.getLogger(__name__)

# Staging area for the loader. For duplicate keys, the row with the highest `report_id` is kept.
STAGED_EVENTS = FolderSpec(
    "staging/events", f"{CLEAN_EVENTS.schema}, report_id bigint", "json"
)


def to_event_table_rows(events: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Add `event_date` to clean events and drop rows with a null key column.

    Events without a timestamp default to the run date. Those with an unparseable one are dropped.
    """
    event_date = when(is_blank("time_iso"), lit(run_date)).otherwise(
        parse_date("time_iso")
    )
    return filter_not_null(events.withColumn("event_date", event_date), EVENTS.key)


def load_events(
    events: DataFrame, warehouse: Warehouse, run_date: date = RUN_DATE
) -> None:
    """Upsert clean events into the events table, keeping the latest arrival for each key.

    Archived events, which have a `report_id` instead of an offset, sort before all topic records.
    """
    ordered = (
        events if "offset_no" in events.columns else with_archive_arrival_order(events)
    )
    warehouse.table(EVENTS).upsert(to_event_table_rows(ordered, run_date))


def verify_events(warehouse: Warehouse) -> int:
    """Read the table back, save its counts per depth band and network, and return its row count."""
    dimensions = ("depth_band", "net")
    counts = aggregate_events(warehouse.table(EVENTS).read(), *dimensions).select(
        *dimensions, "events"
    )
    staged_counts = warehouse.stage("events_tally", counts)
    reports = {
        "band_counts": summaries.count_by_depth_band(staged_counts).orderBy(
            "depth_band"
        ),
        "network_counts": summaries.rank_networks(staged_counts),
    }
    warehouse.save_reports("events_table", reports)
    row_count = staged_counts.agg(total_events("rows")).first().rows or 0
    log.info("The events table holds %d rows", row_count)
    return row_count


def get_daily_strongest_events(events: DataFrame, k: int = TOP_N_ROWS) -> DataFrame:
    """Return the top `k` rows of the events table by magnitude for each depth band and date."""
    ranked = top_k_per_group(events, EVENTS.partition_by, [desc("mag"), "event_id"], k)
    return ranked.select(*EVENTS.partition_by, "position", "event_id", "mag")


def repair_events(
    events: DataFrame, warehouse: Warehouse, run_date: date = RUN_DATE
) -> DataFrame:
    """Deduplicate the table, keeping only the row for each event's latest revision in `events`.

    `events` holds the clean events that were loaded, including `updated_ms`. The stale keys are
    saved as a report before deletion and returned alongside each event's retained key.
    """
    table = warehouse.table(EVENTS)
    latest_keys = current_reports(to_event_table_rows(events, run_date)).selectExpr(
        "event_id",
        "depth_band AS kept_band",
        "event_date AS kept_date",
        "mag AS kept_mag",
    )
    stale_keys = (
        table.read()
        .join(latest_keys, "event_id")
        .filter("depth_band != kept_band OR event_date != kept_date OR mag != kept_mag")
        .select(*EVENTS.key, "kept_band", "kept_date", "kept_mag")
    )
    warehouse.save_reports("events_table", {"deleted_rows": stale_keys})
    deleted_keys = warehouse.report("events_table", "deleted_rows")
    table.delete_keys(deleted_keys)

    counts = table.read().selectExpr(
        "count(*) AS rows", "count(DISTINCT event_id) AS ids"
    )
    row_count, event_count = counts.first()
    if row_count != event_count:
        raise RuntimeError(
            f"after the repair, {event_count} events still have {row_count} rows"
        )
    log.info(
        "The events table now holds one row for each of its %d events", event_count
    )
    return deleted_keys


def events_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stage the archive's clean events as JSON, upsert them and return the resulting table.

    Reports are deduplicated, keeping the most recently archived copy. Row counts of the stored
    table are reported to verify the load.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.overwrite(STAGED_EVENTS, archived_clean_events(spark, data_dir))
    load_events(warehouse.read(STAGED_EVENTS), warehouse, run_date)
    verify_events(warehouse)
    return warehouse.table(EVENTS).read().drop(*EVENTS.version)


def events_table_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update the events table, delete its stale rows and return the deleted keys.

    Each deleted key is paired with the key retained for that event. The job fails if any event
    still has more than one row.
    """
    warehouse = Warehouse(spark, output_dir)
    events = archived_clean_events(spark, data_dir)
    load_events(events, warehouse, run_date)
    return repair_events(events, warehouse, run_date)


def strongest_per_band_day(
    spark: SparkSession, data_dir: str, k: int = TOP_N_ROWS, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the strongest earthquakes per depth band and day, deduplicated by events table key.

    Duplicate reports are ranked once, but an event with a revised magnitude can appear repeatedly.
    """
    keys = to_event_table_rows(archived_clean_events(spark, data_dir), run_date).select(
        *EVENTS.key
    )
    return get_daily_strongest_events(keys.distinct(), k)
