"""Warehouse tables and folders shared by multiple jobs."""

from tremorlake.schemas import ARRIVAL_ORDER, MESSAGE_COLUMNS, REVISION_ORDER
from tremorlake.sources.keyed_table import TableSpec
from tremorlake.sources.warehouse import FolderSpec

_ARRIVAL_COLUMNS = "sent_at timestamp, partition_no bigint, offset_no bigint"
# Bucket count for merges into tables with one row per event, unless created with more buckets.
_EVENT_BUCKETS = 16

# Clean events from the last full ETL run, exported as JSON Lines for non-Spark consumers.
CLEAN_EVENTS = FolderSpec(
    "clean_events",
    "event_id string, mag double, depth_km double, latitude double, longitude double, "
    "depth_band string, mag_class string, gap double, rms double, nst int, sig int, "
    "tsunami_flag int, net string, time_iso string",
    "json",
)

CLUSTERED_EVENTS = FolderSpec(
    "clustered_events",
    "report_id bigint, event_id string, mag double, depth_km double, latitude double, "
    "longitude double, depth_band string, mag_class string, net string, cluster_id int, "
    "is_anomaly boolean",
    "json",
)

# Partitioned and sorted for the main query: the strongest earthquakes for a depth band and date.
EVENTS = TableSpec(
    "events",
    "depth_band string, event_date date, mag double, event_id string, mag_class string, "
    "latitude double, longitude double, depth_km double, net string, gap double, rms double, "
    f"nst int, sig int, tsunami_flag int, time_iso string, {_ARRIVAL_COLUMNS}",
    key=("depth_band", "event_date", "mag", "event_id"),
    version=ARRIVAL_ORDER,
    partition_by=("depth_band", "event_date"),
    sort_by=("-mag", "event_id"),
)

# A snapshot of the archive: the latest report and the report count for each event.
CURRENT_REPORTS = TableSpec(
    "current_reports",
    f"report_id bigint, {MESSAGE_COLUMNS}, copies bigint",
    key=("event_id",),
    version=REVISION_ORDER,
)

# The latest version of each event, bootstrapped from the archive and updated from the topic.
CATALOG = TableSpec(
    "catalog",
    f"{MESSAGE_COLUMNS}, origin string, {_ARRIVAL_COLUMNS}",
    key=("event_id",),
    version=("updated_ms", *ARRIVAL_ORDER),
    buckets=_EVENT_BUCKETS,
)

ALERTS = TableSpec(
    "alerts",
    "alert_date date, alert_time timestamp, event_id string, mag double, alert_level string, "
    f"tsunami_flag int, place string, latitude double, longitude double, {_ARRIVAL_COLUMNS}",
    key=("alert_date", "alert_time", "event_id"),
    version=ARRIVAL_ORDER,
    partition_by=("alert_date",),
    sort_by=("-alert_time", "event_id"),
)

# The latest finalized window for each depth band and date.
REGION_STATS = TableSpec(
    "region_stats",
    "region_code string, stat_date date, window_start timestamp, event_count bigint, "
    "max_mag double, avg_mag double, avg_depth double, tsunami_count bigint, updated_at timestamp",
    key=("region_code", "stat_date"),
    version=("window_start", "updated_at"),
    sort_by=("region_code", "-stat_date"),
)

# Running totals increase monotonically, so `event_count` serves as the version column.
DAILY_TOTALS = TableSpec(
    "daily_totals",
    "event_date date, depth_band string, event_count bigint, max_mag double, alert_count bigint",
    key=("event_date", "depth_band"),
    version=("event_count",),
)

PREDICTIONS = TableSpec(
    "predictions",
    "event_id string, actual_mag double, predicted_mag double, prediction_error double, "
    "depth_km double, depth_band string, nst int, gap double, rms double, predicted_at timestamp, "
    "score_id bigint",
    key=("event_id",),
    version=("predicted_at", "score_id"),
    buckets=_EVENT_BUCKETS,
)

LIVE_PREDICTIONS = TableSpec(
    "live_predictions",
    "event_id string, actual_mag double, predicted_mag double, prediction_error double, "
    f"predicted_at timestamp, {_ARRIVAL_COLUMNS}",
    key=("event_id",),
    version=ARRIVAL_ORDER,
    buckets=_EVENT_BUCKETS,
)

# Partitioned by measurement week, so that retention only rewrites the oldest partitions.
WAVEFORMS = TableSpec(
    "waveforms",
    "row_key string, event_id string, station_id string, timestamp_ms bigint, "
    "amplitude struct<bhz: double, bhn: double, bhe: double>, "
    "meta struct<sampling_rate: double, units: string, network_code: string>, "
    "quality struct<snr: double, gaps_count: int, completeness_pct: double>, "
    "received_at timestamp, reading_id bigint, epoch_week bigint",
    key=("event_id", "station_id", "timestamp_ms"),
    version=("received_at", "reading_id"),
    partition_by=("epoch_week",),
    sort_by=("row_key",),
)

KEYED_TABLES = (
    EVENTS,
    CURRENT_REPORTS,
    CATALOG,
    ALERTS,
    REGION_STATS,
    DAILY_TOTALS,
    PREDICTIONS,
    LIVE_PREDICTIONS,
    WAVEFORMS,
)
