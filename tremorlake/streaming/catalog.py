"""Keep the catalog up to date by backfilling from the archive, then consuming the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import TRIGGER_INTERVAL
from tremorlake.jobs.catalog import to_catalog_rows, load_history
from tremorlake.sources.datasets import CATALOG
from tremorlake.sources.inputs import EVENT_MESSAGES, QUAKE_REPORTS
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.runtime import BACKLOG, await_all_queries, start_upsert_stream


def start_catalog(
    reports: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Backfill the history if it isn't loaded yet, then start upserting live messages."""
    load_history(reports, warehouse)
    return start_upsert_stream(to_catalog_rows(records), warehouse, CATALOG, trigger)


def stream_backfill_then_tail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Load the archive, consume the topic and return each event's latest version and its origin.

    The archive isn't reloaded on restart. The live record takes precedence on version ties.
    """
    warehouse = Warehouse(spark, output_dir)
    reports = QUAKE_REPORTS.read(spark, data_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_catalog(reports, records, warehouse, trigger))
    output_cols = (
        "event_id",
        "origin",
        "updated_ms",
        "mag",
        "depth_km",
        "time_iso",
        "status",
    )
    return warehouse.table(CATALOG).read().select(*output_cols)
