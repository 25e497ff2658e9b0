"""The live job: alerts, region statistics and a monitor, all fed by the event topic."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import ALERT_MIN_MAG, TRIGGER_INTERVAL
from tremorlake.functions.times import utc_date
from tremorlake.jobs.alerts import stored_alerts
from tremorlake.plans.alerts import ALERT_FIELDS, build_alerts
from tremorlake.plans.earthquakes import decode_live_earthquakes
from tremorlake.schemas import conform_to_schema
from tremorlake.sources.datasets import ALERTS, REGION_STATS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.warehouse import FolderSpec, Warehouse
from tremorlake.streaming.runtime import (
    BACKLOG,
    await_all_queries,
    start,
    start_append_stream,
    start_upsert_stream,
)
from tremorlake.streaming.windows import start_region_stats

MONITOR = FolderSpec(
    "monitor",
    "event_id string, mag double, place string, depth_band string, depth_km double, net string, "
    "tsunami_flag int, event_ts timestamp",
)
CONSOLE_ROWS = 10


def start_alerts(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    min_mag: float = ALERT_MIN_MAG,
) -> StreamingQuery:
    """Start a query that upserts alerts. It is stateless, so late messages are never dropped."""
    alerts = build_alerts(decode_live_earthquakes(records, *ALERT_FIELDS), min_mag)
    return start_upsert_stream(alerts, warehouse, ALERTS, trigger)


def start_monitor(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    console: bool = False,
) -> StreamingQuery:
    """Start a query that writes every live earthquake to the monitor folder or the console."""
    quakes = decode_live_earthquakes(records, "event_id", "place", "net")
    if not console:
        return start_append_stream(quakes, warehouse, MONITOR, trigger)
    writer = conform_to_schema(quakes, MONITOR.schema).writeStream.format("console")
    writer = writer.options(numRows=CONSOLE_ROWS, truncate=False)
    return start(writer, warehouse, "console_monitor", trigger)


def run_live_job(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    console: bool = False,
) -> None:
    """Run all three queries until they terminate. If one fails or can't start, stop the others."""
    query_factories = (
        lambda: start_region_stats(records, warehouse, trigger),
        lambda: start_alerts(records, warehouse, trigger),
        lambda: start_monitor(records, warehouse, trigger, console),
    )
    with ExitStack() as cleanup:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            cleanup.callback(queries[-1].stop)
        await_all_queries(*queries)


def summarize_outputs(warehouse: Warehouse) -> DataFrame:
    """Return the daily row count and maximum magnitude for each output of the live job."""
    monitor = warehouse.read(MONITOR).select(
        lit("monitor"), utc_date("event_ts"), "mag"
    )
    alerts = warehouse.table(ALERTS).read().select(lit("alerts"), "alert_date", "mag")
    region_stats = warehouse.table(REGION_STATS).read()
    return (
        monitor.union(alerts)
        .union(region_stats.select(lit("region_stats"), "stat_date", "max_mag"))
        .toDF("output", "day", "mag")
        .groupBy("output", "day")
        .agg(count("*").alias("stored_rows"), F.max("mag").alias("max_mag"))
    )


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    min_mag: float = ALERT_MIN_MAG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Raise an alert with a severity level for each strong live earthquake and return all alerts.

    Alerts are keyed by event and time, and the last message to arrive takes precedence.
    """
    warehouse = Warehouse(spark, output_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_alerts(records, warehouse, trigger, min_mag))
    return stored_alerts(warehouse)


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Append each parsed live earthquake with its depth band and return all recorded rows.

    No deduplication or imputation is applied, so the monitor reflects the topic's actual contents.
    """
    warehouse = Warehouse(spark, output_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_monitor(records, warehouse, trigger))
    return warehouse.read(MONITOR)


def live_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
) -> DataFrame:
    """Stream the topic into alerts, region statistics and the monitor, and return a summary.

    Each query has its own checkpoint and resumes independently, and the job stops if any of them
    fails. The summary counts the stored rows per output and day.
    """
    warehouse = Warehouse(spark, output_dir)
    run_live_job(EVENT_MESSAGES.stream(spark, data_dir), warehouse, trigger)
    return summarize_outputs(warehouse)
