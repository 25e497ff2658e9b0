"""Dashboard data: small precomputed panels, so that page views need no table scans.

Earthquake panels deduplicate events to their latest version across the archive and the topic.
Each panel is stored at `reports/dashboard/<page>/<panel>`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    unix_seconds,
)

from tremorlake.functions.decimals import floor_tenths
from tremorlake.functions.times import (
    SECONDS_PER_HOUR,
    parse_instant,
    period_start,
    utc_date,
)
from tremorlake.jobs.analytics import stage_aggregates
from tremorlake.jobs.insights import stored_insights
from tremorlake.operators.keyed import last_per_key, filter_not_null
from tremorlake.operators.ranking import top_k_rows
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans import predictions, reports, seismicity, waveforms
from tremorlake.plans.alerts import with_alert_level
from tremorlake.plans.earthquakes import (
    CLEAN_FIELDS,
    with_archive_arrival_order,
    clean_events,
    get_monitored_earthquakes,
)
from tremorlake.plans.topic import summarize_partitions
from tremorlake.schemas import ARRIVAL_ORDER
from tremorlake.sources.datasets import CATALOG
from tremorlake.sources.inputs import (
    EVENT_MESSAGES,
    QUAKE_REPORTS,
    SCORING_LOG,
    WAVEFORM_READINGS,
)
from tremorlake.sources.messages import decode_records
from tremorlake.sources.storage import observe_metrics
from tremorlake.sources.warehouse import Warehouse

LIST_LENGTH = 100
RECENT_HOURS = 48
_INDEX_SCHEMA = (
    "page string, panel string, row_count bigint, headline string, value double"
)


@dataclass(frozen=True)
class Panel:
    """The rows of one chart or list, with a headline metric given as a SQL aggregate over them."""

    name: str
    rows: DataFrame
    headline: str
    value: str


def _get_latest_quakes(quakes: DataFrame, limit: int, *extra_cols: str) -> DataFrame:
    selected = quakes.select("event_id", "event_ts", "mag", "place", *extra_cols)
    return top_k_rows(selected, [desc_nulls_last("event_ts"), "event_id"], limit)


def _build_live_monitor_panels(
    quakes: DataFrame, list_length: int, recent_hours: int
) -> list[Panel]:
    age_seconds = unix_seconds(F.max("hour").over(Window.partitionBy())) - unix_seconds(
        "hour"
    )
    hourly = (
        filter_not_null(quakes, ["event_ts"])
        .groupBy(period_start("event_ts", SECONDS_PER_HOUR).alias("hour"))
        .agg(count("*").alias("events"), F.max("mag").alias("max_mag"))
        .orderBy(desc("hour"))
        .limit(recent_hours)
        .withColumn("hours_ago", (age_seconds / SECONDS_PER_HOUR).cast("int"))
        .filter(col("hours_ago") < recent_hours)
    )
    latest = _get_latest_quakes(
        quakes, list_length, "depth_km", "depth_band", "net", "latitude", "longitude"
    )
    return [
        Panel("latest_earthquakes", latest, "strongest listed", "max(mag)"),
        Panel("recent_hours", hourly, "earthquakes in these hours", "sum(events)"),
        Panel(
            "map",
            seismicity.aggregate_by_grid_cell(quakes),
            "events in the busiest cell",
            "max(events)",
        ),
    ]


def _build_analytics_panels(events: DataFrame, warehouse: Warehouse) -> list[Panel]:
    by_kind, by_time = stage_aggregates(events, warehouse, "dashboard")
    hotspots = reports.build_hotspot_report(by_kind)
    classes = reports.build_mag_class_report(by_kind)
    depths = reports.build_depth_report(by_kind)
    tsunamis = reports.build_tsunami_report(by_kind)
    hourly = reports.build_hourly_report(by_time)
    daily = reports.build_daily_report(by_time)
    frequency = seismicity.build_frequency_table(events)
    return [
        Panel("hotspots", hotspots, "events in the top hotspot", "max(total_events)"),
        Panel("magnitude_classes", classes, "earthquakes", "sum(event_count)"),
        Panel("depth_bands", depths, "greatest magnitude", "max(max_mag)"),
        Panel("hours_of_day", hourly, "events in the busiest hour", "max(events)"),
        Panel("daily_trend", daily, "events per day", "avg(daily_count)"),
        Panel(
            "tsunami_networks", tsunamis, "flagged earthquakes", "sum(tsunami_events)"
        ),
        Panel(
            "magnitude_frequency", frequency, "events in the fullest bin", "max(events)"
        ),
    ]


def _build_alert_and_waveform_panels(
    quakes: DataFrame, readings: DataFrame, list_length: int
) -> list[Panel]:
    alerts = with_alert_level(quakes)
    daily = alerts.groupBy(utc_date("event_ts").alias("alert_date"), "alert_level").agg(
        count("*").alias("alerts"),
        count_if(col("tsunami_flag") == 1).alias("tsunami_alerts"),
    )
    latest = _get_latest_quakes(alerts, list_length, "alert_level", "tsunami_flag")
    # The list is bounded in size, so it can be broadcast to filter the readings without a shuffle.
    alert_readings = readings.join(
        broadcast(latest.select("event_id")), "event_id", "left_semi"
    )
    with_peaks = waveforms.with_waveform_peaks(latest, alert_readings)
    return [
        Panel("alerts_per_day", daily, "alerts", "sum(alerts)"),
        Panel(
            "latest_alerts",
            with_peaks,
            "listed alerts with waveforms",
            "count_if(records > 0)",
        ),
        Panel(
            "station_quality",
            waveforms.station_quality(readings),
            "records",
            "sum(records)",
        ),
    ]


def _build_model_insight_panels(scores: DataFrame) -> list[Panel]:
    scatter = (
        filter_not_null(scores, ["actual_mag", "predicted_mag"])
        .groupBy(
            floor_tenths("actual_mag").alias("actual_tenths"),
            floor_tenths("predicted_mag").alias("predicted_tenths"),
        )
        .agg(count("*").alias("predictions"))
    )
    return [
        Panel("predicted_against_actual", scatter, "predictions", "sum(predictions)"),
        Panel(
            "models",
            predictions.evaluate_models(scores),
            "models that pass",
            "count_if(passed)",
        ),
        Panel(
            "errors", predictions.profile_errors(scores), "MAE", "sum(n * mae) / sum(n)"
        ),
    ]


def _build_status_panels(
    archive: DataFrame, records: DataFrame, readings: DataFrame, scores: DataFrame
) -> list[Panel]:
    arrivals = (
        archive.select(
            lit("archive").alias("source"), parse_instant("ingested_at").alias("at")
        )
        .union(records.select(lit("topic"), "sent_at"))
        .union(readings.select(lit("waveforms"), "received_at"))
        .union(scores.select(lit("predictions"), "predicted_at"))
    )
    sources = arrivals.groupBy("source").agg(
        count("*").alias("rows"), F.max("at").alias("last_arrival")
    )
    return [
        Panel("sources", sources, "rows in all sources", "sum(rows)"),
        Panel(
            "topic_partitions",
            summarize_partitions(records),
            "lost offsets",
            "sum(lost_offsets)",
        ),
    ]


def _build_job_result_panels(warehouse: Warehouse) -> dict[str, Panel]:
    """Build panels for any stored training, clustering and validation results, keyed by page."""
    insights = stored_insights(warehouse)
    is_check = col("panel") == "checks"
    if insights.isLocal():
        return {}
    rmse_sql = "max(if(measure = 'rmse', value, NULL))"
    return {
        "model_insights": Panel(
            "results", insights.filter(~is_check), "held-out RMSE", rmse_sql
        ),
        "status": Panel(
            "checks", insights.filter(is_check), "checks passed", "sum(value)"
        ),
    }


def refresh_dashboard(
    archive: DataFrame,
    records: DataFrame,
    readings: DataFrame,
    scores: DataFrame,
    warehouse: Warehouse,
    list_length: int = LIST_LENGTH,
    recent_hours: int = RECENT_HOURS,
) -> DataFrame:
    """Store all panels, then store and return an index of the panels and their headline metrics."""
    fields = (*CLEAN_FIELDS, "place", "updated_ms")
    versions = with_archive_arrival_order(archive).select(*fields, *ARRIVAL_ORDER)
    versions = versions.union(decode_records(records, fields).select(*versions.columns))
    current = last_per_key(
        filter_not_null(versions, CATALOG.key), CATALOG.key, CATALOG.version
    )
    quakes = warehouse.stage(
        "dashboard", get_monitored_earthquakes(current).drop(*CATALOG.version)
    )
    pages = {
        "live_monitor": _build_live_monitor_panels(quakes, list_length, recent_hours),
        "analytics": _build_analytics_panels(clean_events(quakes), warehouse),
        "alerts_and_waveforms": _build_alert_and_waveform_panels(
            quakes, readings, list_length
        ),
        "model_insights": _build_model_insight_panels(scores),
        "status": _build_status_panels(archive, records, readings, scores),
    }
    for page, panel in _build_job_result_panels(warehouse).items():
        pages[page].append(panel)

    outputs, observations = {}, []
    for page, panels in pages.items():
        for panel in panels:
            df, observation = observe_metrics(
                panel.rows, lines=count("*"), value=expr(panel.value)
            )
            outputs[f"{page}/{panel.name}"] = df
            observations.append((page, panel, observation))
    warehouse.save_reports("dashboard", outputs)

    index_rows = [
        (
            page,
            panel.name,
            observation.get["lines"],
            panel.headline,
            observation.get["value"],
        )
        for page, panel, observation in observations
    ]
    index = create_local_df(warehouse.spark, index_rows, _INDEX_SCHEMA)
    warehouse.save_reports("dashboard", {"index": index})
    return warehouse.report("dashboard", "index")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_length: int = LIST_LENGTH,
    recent_hours: int = RECENT_HOURS,
) -> DataFrame:
    """Refresh the dashboard's five pages and return each panel with its headline metric.

    The lists of the latest earthquakes, and of the latest alerts with their waveforms, have up to
    `list_length` rows. The hourly chart covers the `recent_hours` ending with the latest event.
    """
    inputs = (QUAKE_REPORTS, EVENT_MESSAGES, WAVEFORM_READINGS, SCORING_LOG)
    tables = [table.read(spark, data_dir) for table in inputs]
    return refresh_dashboard(
        *tables, Warehouse(spark, output_dir), list_length, recent_hours
    )
