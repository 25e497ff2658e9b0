"""The catalogue: one current row per event, built from the archive and updated from the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tremorlake.operators.keyed import (
    last_per_key,
    last_per_key_with_count,
    filter_not_null,
)
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans.earthquakes import with_archive_arrival_order
from tremorlake.plans.revisions import is_newer
from tremorlake.schemas import ARRIVAL_ORDER, MESSAGE_FIELDS, REVISION_ORDER
from tremorlake.sources.datasets import CATALOG, CURRENT_REPORTS
from tremorlake.sources.inputs import EVENT_MESSAGES, QUAKE_REPORTS
from tremorlake.sources.messages import decode_records
from tremorlake.sources.storage import observe_metrics
from tremorlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Possible merge outcomes for an event.
MERGE_ACTIONS = ("inserted", "updated", "ignored", "untouched")


def load_history(reports: DataFrame, warehouse: Warehouse) -> bool:
    """Bootstrap the catalogue from the archive, unless a previous load completed.

    Return whether the load ran. An interrupted load is simply rerun.
    """
    table = warehouse.table(CATALOG)
    if table.exists():
        log.info("The catalogue already holds the history")
        return False
    table.upsert(
        with_archive_arrival_order(reports).withColumn("origin", lit("history"))
    )
    return True


def to_catalog_rows(records: DataFrame) -> DataFrame:
    """Convert a batch or stream of topic records to catalogue rows."""
    messages = filter_not_null(decode_records(records), ["event_id"])
    return messages.select(*MESSAGE_FIELDS, lit("live").alias("origin"), *ARRIVAL_ORDER)


def merge_messages(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge topic records into the catalogue and return it with each event's `action`.

    The merge reads the stored keys and versions once, and writes only the rows that change.
    """
    table = warehouse.table(CATALOG)
    stored = table.read().selectExpr(
        "event_id", "updated_ms AS stored_ms", "true AS is_stored"
    )
    action = (
        when(isnull("is_stored"), "inserted")
        .when(isnull("origin"), "untouched")
        .when(is_newer("updated_ms", "stored_ms"), "updated")
        .otherwise("ignored")
    )
    incoming = last_per_key(to_catalog_rows(records), CATALOG.key, CATALOG.version)
    compared = incoming.join(stored, "event_id", "full").withColumn("action", action)
    metrics = {name: count_if(col("action") == name) for name in MERGE_ACTIONS}
    compared, observation = observe_metrics(compared, **metrics)
    staged = warehouse.stage("catalog_merge", compared.filter("action != 'untouched'"))
    counts = create_local_df(
        warehouse.spark, observation.get.items(), "action string, events bigint"
    )

    table.upsert(staged.filter("action != 'ignored'"))
    warehouse.save_reports("catalog", {"merge_actions": counts})
    merged = table.read().join(staged.select("event_id", "action"), "event_id", "left")
    return merged.fillna({"action": "untouched"})


def current_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive into a table of each event's latest report and its number of copies.

    The latest `updated_ms` is kept, with ties going to the last archived copy. The whole row is
    selected, so a value that a revision cleared isn't restored from an older revision.
    """
    table = Warehouse(spark, output_dir).table(CURRENT_REPORTS)
    reports = filter_not_null(QUAKE_REPORTS.read(spark, data_dir), ["event_id"])
    table.replace(last_per_key_with_count(reports, ["event_id"], REVISION_ORDER))
    return table.read()


def catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the topic into the catalogue and return each event with its merge action.

    A new event is 'inserted', and one with a strictly newer message is 'updated'. The others are
    'ignored' if the topic has only duplicate or stale messages for them, and 'untouched' if it has
    none. In a new warehouse, the catalogue is first bootstrapped from the archive.
    """
    warehouse = Warehouse(spark, output_dir)
    load_history(QUAKE_REPORTS.read(spark, data_dir), warehouse)
    merged = merge_messages(EVENT_MESSAGES.read(spark, data_dir), warehouse)
    output_cols = (
        "updated_ms",
        "mag",
        "depth_km",
        "latitude",
        "longitude",
        "time_iso",
        "status",
    )
    return merged.select("event_id", "action", *output_cols)
