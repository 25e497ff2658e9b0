"""The analytics job: builds all seven standard reports and a digest of their rows in one run."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, row_number

from tremorlake.operators.ranking import top_k_rows
from tremorlake.operators.small_tables import collect_bounded, create_local_df
from tremorlake.plans import reports
from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.plans.tallies import (
    mean_from_aggregates,
    strongest,
    aggregate_events,
    aggregate_events_by_time,
    total_events,
)
from tremorlake.session import run_concurrently
from tremorlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Name of the temporary view that exposes the clean events to SQL.
CLEAN_EVENTS_VIEW = "clean_events"


def _build_digest_section(
    name: str,
    aggregates: DataFrame,
    label_sql: str,
    rank_sql: str,
    limit: int | None = None,
) -> DataFrame:
    """Build a digest section: regroup `aggregates` by `label_sql`, with `rank_sql` as sort key."""
    return (
        aggregates.groupBy(expr(label_sql).alias("label"))
        .agg(
            total_events("events"),
            strongest(),
            mean_from_aggregates("mag", 3, "avg_mag"),
        )
        .filter("label IS NOT NULL")
        .select(
            lit(name).alias("section"),
            "label",
            "events",
            "max_mag",
            expr(rank_sql).cast("double").alias("rank"),
            lit(limit).cast("int").alias("max_lines"),
        )
    )


def digest(by_kind: DataFrame, by_time: DataFrame, events: DataFrame) -> DataFrame:
    """Combine the rows of all seven reports in a common schema. Ties are ordered by label."""
    sections = [
        _build_digest_section(
            "hotspots",
            by_kind,
            "net || '/' || depth_band",
            "-events",
            reports.TOP_N_ROWS,
        ),
        _build_digest_section("classes", by_kind, "mag_class", "-events"),
        _build_digest_section("depths", by_kind, "depth_band", "-avg_mag"),
        _build_digest_section("hours", by_time, "lpad(hour_of_day, 2, '0')", "0"),
        _build_digest_section(
            "tsunami", by_kind, "if(tsunami_flag = 1, net, NULL)", "-events"
        ),
        _build_digest_section(
            "days",
            by_time,
            "string(event_date)",
            "-unix_date(date(label))",
            reports.TREND_DAYS,
        ),
    ]
    line_no = row_number().over(Window.partitionBy("section").orderBy("rank", "label"))
    grouped = (
        reduce(DataFrame.union, sections)
        .withColumn("line_no", line_no)
        .filter("max_lines IS NULL OR line_no <= max_lines")
        .select("section", "line_no", "label", "events", "max_mag")
    )
    scored = events.selectExpr("string(report_id) AS label", "mag", "sig")
    significant = top_k_rows(
        scored, [desc_nulls_last("sig"), "label"], reports.TOP_N_ROWS
    )
    return grouped.union(
        significant.selectExpr("'significant'", "position", "label", "1L", "mag")
    )


def stage_aggregates(
    events: DataFrame, warehouse: Warehouse, job_name: str
) -> list[DataFrame]:
    """Stage the two aggregates, by kind and by time, from which all grouped reports are built."""
    by_kind = aggregate_events(events, "net", "depth_band", "mag_class", "tsunami_flag")
    by_time = aggregate_events_by_time(events, "event_date", "hour_of_day")
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(f"{job_name}_by_kind", by_kind),
        lambda: warehouse.stage(f"{job_name}_by_time", by_time),
    )


def filter_significant_candidates(
    events: DataFrame, most_significant: DataFrame
) -> DataFrame:
    """Return the events that could enter the significance report under any tie-breaker.

    The filter lets the scan skip all other events.
    """
    scores = [
        row.sig
        for row in collect_bounded(most_significant, reports.TOP_N_ROWS, "lines")
    ]
    return (
        events
        if None in scores
        else events.filter(col("sig") >= min(scores, default=0))
    )


def run_reports(events: DataFrame, warehouse: Warehouse) -> int:
    """Store the seven reports, their digest and the count of events analysed. Return the count.

    The events stay available to ad hoc SQL as the view `clean_events`.
    """
    events.createOrReplaceTempView(CLEAN_EVENTS_VIEW)

    def save_significance_report() -> DataFrame:
        warehouse.save_reports(
            "analytics", {"significant": reports.build_significance_report(events)}
        )
        return filter_significant_candidates(
            events, warehouse.report("analytics", "significant")
        )

    (by_kind, by_time), significant = run_concurrently(
        warehouse.spark,
        lambda: stage_aggregates(events, warehouse, "analytics"),
        save_significance_report,
    )
    event_count = by_kind.agg(total_events("events")).first().events or 0
    warehouse.save_reports(
        "analytics",
        {
            "analysed": create_local_df(
                warehouse.spark, [(event_count,)], "events bigint"
            ),
            "digest": digest(by_kind, by_time, significant),
            "hotspots": reports.build_hotspot_report(by_kind),
            "classes": reports.build_mag_class_report(by_kind),
            "depths": reports.build_depth_report(by_kind),
            "hours": reports.build_hourly_report(by_time),
            "tsunami": reports.build_tsunami_report(by_kind),
            "days": reports.build_daily_report(by_time),
        },
    )
    log.info("Analysed %d events", event_count)
    return event_count


def sql_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all seven standard reports from the archive and return their digest.

    The full reports are stored under `reports/analytics`. The digest gives each report row a
    `section`, a `line_no` and a `label`, along with its event count and maximum magnitude.
    """
    warehouse = Warehouse(spark, output_dir)
    run_reports(archived_clean_events(spark, data_dir), warehouse)
    return warehouse.report("analytics", "digest")
