"""Streaming sliding windows. Each window is emitted once when it closes, then evicted from state.

A window closes when the watermark (the latest event time minus the allowed lateness) reaches its
end. Late messages for a closed window are dropped; `late_arrival_audit` counts them.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import TRIGGER_INTERVAL
from tremorlake.functions.times import format_interval, shift_instant, utc_date
from tremorlake.operators.keyed import filter_not_null
from tremorlake.plans.earthquakes import decode_live_earthquakes
from tremorlake.plans.windows import SlidingWindows, window_statistics
from tremorlake.sources.datasets import REGION_STATS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.warehouse import FolderSpec, Warehouse
from tremorlake.streaming.runtime import (
    BACKLOG,
    await_all_queries,
    start_append_stream,
    start_upsert_stream,
    get_period_state_settings,
)

WINDOW_STATS = FolderSpec(
    "window_stats",
    "region_code string, window_start timestamp, window_end timestamp, event_count bigint, "
    "max_mag double, avg_mag double, avg_depth double, tsunami_count bigint",
)
WINDOW_COUNTS = FolderSpec(
    "window_counts", "window_start timestamp, window_end timestamp, event_count bigint"
)
# Spark's initial watermark is the Unix epoch, so it would drop pre-1970 earthquakes even from a
# backlog. Event time is therefore shifted 2,000 years ahead in these streams and their progress reports.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


def _aggregate_with_watermark(
    records: DataFrame,
    windows: SlidingWindows,
    aggregate: Callable[[DataFrame, SlidingWindows], DataFrame],
) -> DataFrame:
    """Apply a watermark to the earthquake stream and aggregate by `window_start` and `window_end`."""
    time_offset = _EVENT_TIME_OFFSET // windows.slide * windows.slide
    quakes = (
        filter_not_null(decode_live_earthquakes(records), ["event_ts"])
        .select("event_ts", "depth_band", "mag", "depth_km", "tsunami_flag")
        .withColumn("event_ts", shift_instant("event_ts", time_offset))
        .withWatermark("event_ts", format_interval(windows.lateness))
    )
    window_bounds = {
        name: shift_instant(name, -time_offset)
        for name in ("window_start", "window_end")
    }
    return aggregate(quakes, windows).withColumns(window_bounds)


def _count_by_window(quakes: DataFrame, windows: SlidingWindows) -> DataFrame:
    return (
        quakes.groupBy(windows.containing("event_ts"))
        .agg(count("*").alias("event_count"))
        .selectExpr(
            "window.start AS window_start", "window.end AS window_end", "event_count"
        )
    )


def start_window_stats(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Start a query that appends statistics for each closed window and depth band."""
    window_stats = _aggregate_with_watermark(records, windows, window_statistics)
    state_settings = get_period_state_settings(warehouse.spark)
    return start_append_stream(
        window_stats, warehouse, WINDOW_STATS, trigger, state_settings
    )


def start_region_stats(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Upsert the latest closed window per depth band and date into the region statistics table."""
    window_stats = _aggregate_with_watermark(
        records, windows, window_statistics
    ).withColumns(
        {"stat_date": utc_date("window_start"), "updated_at": current_timestamp()}
    )
    state_settings = get_period_state_settings(warehouse.spark)
    return start_upsert_stream(
        window_stats, warehouse, REGION_STATS, trigger, state_settings
    )


def start_window_counts(
    records: DataFrame,
    warehouse: Warehouse,
    trigger: str = TRIGGER_INTERVAL,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Start a query that appends the count of on-time earthquake events for each closed window."""
    window_counts = _aggregate_with_watermark(records, windows, _count_by_window)
    state_settings = get_period_state_settings(warehouse.spark)
    return start_append_stream(
        window_counts, warehouse, WINDOW_COUNTS, trigger, state_settings
    )


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
) -> DataFrame:
    """Stream sliding-window statistics per depth band and return the windows closed so far."""
    warehouse = Warehouse(spark, output_dir)
    await_all_queries(
        start_window_stats(EVENT_MESSAGES.stream(spark, data_dir), warehouse, trigger)
    )
    return warehouse.read(WINDOW_STATS)


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
) -> DataFrame:
    """Stream counts of on-time earthquake events per window and return the closed windows."""
    warehouse = Warehouse(spark, output_dir)
    await_all_queries(
        start_window_counts(EVENT_MESSAGES.stream(spark, data_dir), warehouse, trigger)
    )
    return warehouse.read(WINDOW_COUNTS)


def stream_region_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
) -> DataFrame:
    """Upsert the latest closed window per depth band and date, and return the region statistics.

    Each row holds the statistics for a single window. It indicates current activity and is not a
    daily total.
    """
    warehouse = Warehouse(spark, output_dir)
    await_all_queries(
        start_region_stats(EVENT_MESSAGES.stream(spark, data_dir), warehouse, trigger)
    )
    return warehouse.table(REGION_STATS).read().drop("updated_at")
