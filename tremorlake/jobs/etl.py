"""Batch ETL that parses raw topic records into clean events and quarantines rejected records.

Supports full loads, incremental loads, and replaying the quarantine after a rule change. In each
mode a record is parsed once, and downstream jobs read the persisted result.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from tremorlake.operators.joins import lookup_join
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans import summaries
from tremorlake.plans.earthquakes import CLEAN_DEFAULTS, MEASUREMENTS, fill_defaults
from tremorlake.plans.etl_rules import EtlRules, validate_records
from tremorlake.plans.tallies import aggregate_events
from tremorlake.session import run_concurrently
from tremorlake.sources.datasets import CLEAN_EVENTS
from tremorlake.sources.etl_store import FULL, INCREMENT, REPLAY, EtlStore
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.storage import observe_metrics
from tremorlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Cap on pushed-down offset predicates. Above it, partitions with similar offsets share a predicate.
_PUSHED_BOUNDS = 64


def stored_clean_events(warehouse: Warehouse, after_run: int = 0) -> DataFrame:
    """Read clean events from the ETL store, filling missing values with the ETL defaults."""
    return fill_defaults(EtlStore(warehouse).earthquakes(after_run), CLEAN_DEFAULTS)


def filter_unread_records(
    records: DataFrame, read_offsets: Mapping[int, int]
) -> DataFrame:
    """Return records after each partition's last read offset. Fully read files are skipped."""
    if not read_offsets:
        return records
    sorted_partitions = sorted(read_offsets, key=read_offsets.get)
    size = len(sorted_partitions) // _PUSHED_BOUNDS + 1
    groups = (
        sorted_partitions[i : i + size] for i in range(0, len(sorted_partitions), size)
    )
    predicates = (
        f"(offset_no > {read_offsets[group[0]]} OR partition_no NOT IN ({str(group)[1:-1]}))"
        for group in groups
    )
    schema = "partition_no bigint, read_up_to bigint"
    offsets = create_local_df(records.sparkSession, read_offsets.items(), schema)
    joined = lookup_join(
        records.filter(" AND ".join(predicates)), offsets, ["partition_no"], "left"
    )
    return joined.filter("read_up_to IS NULL OR offset_no > read_up_to").drop(
        "read_up_to"
    )


def run_increment(
    records: DataFrame, warehouse: Warehouse, rules: EtlRules = EtlRules()
) -> int:
    """Validate and store the records not read by earlier runs. Return the run number."""
    store = EtlStore(warehouse)
    new_records = filter_unread_records(records, store.read_offsets())
    return store.add_run(validate_records(new_records, rules), INCREMENT)


def update_etl_store(
    data_dir: str, warehouse: Warehouse, rules: EtlRules = EtlRules()
) -> EtlStore:
    """Incrementally load the topic in `data_dir` and return the updated store."""
    records = EVENT_MESSAGES.read(
        warehouse.spark, data_dir, EtlStore(warehouse).read_offsets()
    )
    log.info("Finished ETL run %d", run_increment(records, warehouse, rules))
    return EtlStore(warehouse)


def run_etl(records: DataFrame, warehouse: Warehouse) -> int:
    """Fully refresh the ETL store, export the clean events and return their count.

    The JSON export and the aggregate shared by all summaries are built from the persisted copy.
    """
    records, metrics = observe_metrics(records, messages=count("*"))
    store = EtlStore(warehouse)
    store.add_run(validate_records(records), FULL)
    events = fill_defaults(store.earthquakes(), CLEAN_DEFAULTS)
    valid_count, aggregates = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(CLEAN_EVENTS, events),
        lambda: warehouse.stage(
            "etl_tally", aggregate_events(events, "net", "depth_band", "mag_class")
        ),
    )
    log.info(
        "Read %d raw messages, of which %d are valid earthquakes",
        metrics.get["messages"],
        valid_count,
    )

    counts = [(metrics.get["messages"], valid_count)]
    reports = {
        "counts": create_local_df(
            warehouse.spark, counts, "raw_messages bigint, valid bigint"
        ),
        "network_counts": summaries.rank_networks(aggregates),
        "band_counts": summaries.count_by_depth_band(aggregates),
        "class_stats": summaries.summarize_mag_classes(aggregates),
        "magnitude_range": summaries.summarize_magnitudes(aggregates),
    }
    warehouse.save_reports("etl", reports)
    return valid_count


def replay_quarantine(warehouse: Warehouse, rules: EtlRules) -> DataFrame:
    """Revalidate quarantined records and return them with their old and new rejection reasons."""
    store = EtlStore(warehouse)
    quarantined = (
        store.quarantine().drop("event_id").withColumnRenamed("reason", "old_reason")
    )
    replayed = store.records_of(
        store.add_run(validate_records(quarantined, rules), REPLAY)
    )
    valid_only_cols = (
        when(isnull("reason"), col(name)).alias(name)
        for name in ("event_id", *MEASUREMENTS, "depth_band")
    )
    new_reason = col("reason").alias("new_reason")
    return replayed.select(
        "partition_no", "offset_no", "old_reason", new_reason, *valid_only_cols
    )


def clean_events_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, filter and classify topic messages, fill defaults, and return the events written.

    Each earthquake message with complete measurements produces a row; resent messages are not
    deduplicated. The output directory is fully overwritten, so the job is idempotent.
    """
    warehouse = Warehouse(spark, output_dir)
    run_etl(EVENT_MESSAGES.read(spark, data_dir), warehouse)
    return warehouse.read(CLEAN_EVENTS)


def etl_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_type: bool = False,
    numbers_in_text: bool = False,
) -> DataFrame:
    """Append the clean events not read by earlier runs and return the full run log.

    The two flags match those of `quarantine_replay`, so later runs can apply the same rules.
    """
    rules = EtlRules(loose_type, numbers_in_text)
    return update_etl_store(data_dir, Warehouse(spark, output_dir), rules).run_log()


def message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an incremental load and return the quarantined messages with their rejection reasons.

    Key and payload are stored byte for byte, so the records can be replayed once the cause is
    fixed.
    """
    quarantined = update_etl_store(data_dir, Warehouse(spark, output_dir)).quarantine()
    return quarantined.select(
        "partition_no", "offset_no", "sent_at", "event_id", "reason"
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loose_type: bool = True,
    numbers_in_text: bool = True,
) -> DataFrame:
    """Revalidate quarantined records with updated rules. Return old and new rejection reasons.

    `loose_type` ignores case and surrounding spaces in the event type. `numbers_in_text` accepts
    measurements given as quoted plain decimals. Records that now pass are added to the clean events
    and returned with their values; the rest stay quarantined. The topic is read only if the ETL has
    never run in this warehouse, in which case the initial load uses the default rules.
    """
    warehouse = Warehouse(spark, output_dir)
    if not EtlStore(warehouse).last_run():
        update_etl_store(data_dir, warehouse)
    return replay_quarantine(warehouse, EtlRules(loose_type, numbers_in_text))
