"""Tests for the dashboard panels that show stored model, zone and validation results."""

import pytest
from tests.compare import assert_rows, collect_rows
from tests.samples import APPEND_ONLY_TABLES, append_input_rows
from tremorlake.jobs.dashboard import dashboard_refresh
from tremorlake.jobs.insights import dashboard_model_insights, refresh_insights
from tremorlake.jobs.validation import validation_report
from tremorlake.operators.small_tables import create_local_df
from tremorlake.sources.datasets import CLUSTERED_EVENTS
from tremorlake.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("insights")))


@pytest.fixture(scope="module")
def panels(spark, odd_dir, filled):
    insights_pdf = dashboard_model_insights(spark, odd_dir, filled.root).toPandas()
    by_panel = insights_pdf.groupby("panel")
    return {
        name: group.pivot(index="item", columns="measure").value
        for name, group in by_panel
    }


def test_zone_and_anomaly_panels_match_stored_clusters(panels, filled):
    events_pdf = filled.read(CLUSTERED_EVENTS).toPandas()
    expected_zones = events_pdf.groupby("cluster_id").agg(
        anomalies=("is_anomaly", "sum"),
        avg_depth_km=("depth_km", "mean"),
        avg_mag=("mag", "mean"),
        centroid_lat=("latitude", "mean"),
        centroid_lon=("longitude", "mean"),
        n_events=("mag", "size"),
        threshold=("mag", lambda mags: mags.mean() + 2 * mags.std()),
    )
    assert panels["zones"][expected_zones.columns].to_numpy() == pytest.approx(
        expected_zones.to_numpy()
    )
    anomalies_pdf = events_pdf[events_pdf.is_anomaly].sort_values(
        ["mag", "report_id"], ascending=[False, True]
    )
    top_anomalies = {
        (str(row.report_id), row.cluster_id, row.mag)
        for row in anomalies_pdf[:10].itertuples()
    }
    assert set(panels["anomalies"].itertuples()) == top_anomalies


def test_checks_panel_matches_validation_report(spark, odd_dir, panels):
    checks_df = validation_report(spark, odd_dir).select("check_id", "passed")
    assert_rows(checks_df, panels["checks"].passed.items())


@pytest.mark.usefixtures("panels")
def test_full_refresh_includes_insights_and_respects_limits(spark, odd_dir, filled):
    index_df = dashboard_refresh(
        spark, odd_dir, filled.root, list_length=3, recent_hours=200
    )
    row_counts = dict(collect_rows(index_df, "panel", "row_count"))
    assert (
        row_counts["checks"],
        row_counts["latest_earthquakes"],
        row_counts["latest_alerts"],
    ) == (16, 3, 3)
    hours = collect_rows(
        filled.report("dashboard", "live_monitor/recent_hours"), "hour"
    )
    assert (
        len(hours) < 200 and (hours[-1][0] - hours[0][0]).total_seconds() < 200 * 3600
    )


def test_refresh_insights_returns_latest_stored_results(spark, warehouse):
    assert refresh_insights(spark, warehouse.root).isEmpty()
    for passed in (True, False):
        checks_df = create_local_df(
            spark, [("V1", passed)], "check_id string, passed boolean"
        )
        warehouse.save_reports("validation", {"checks": checks_df})
        assert_rows(
            refresh_insights(spark, warehouse.root),
            [("checks", "V1", "passed", passed)],
        )


def test_empty_inputs_produce_zeros_and_nulls(spark, data_dir):
    for table in APPEND_ONLY_TABLES:
        append_input_rows(data_dir, table, [])
    insights_df = dashboard_model_insights(spark, data_dir)
    assert_rows(
        insights_df.groupBy("panel").count(),
        [("summary", 6), ("features", 8), ("checks", 16)],
    )
    assert set(collect_rows(insights_df.where("panel != 'checks'"), "value")) == {
        (0,),
        (None,),
    }
