"""Tests for batch job outputs and their idempotency across repeated and resumed runs."""

import json
import logging
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.samples import (
    ALL_TABLES,
    MALFORMED_PAYLOADS,
    at,
    append_input_rows,
    feature,
    make_input_df,
    epoch_millis_at,
    odd_tables,
    make_poll,
    make_quake,
    make_reading,
    records,
    reports,
)
from tremorlake.duckdb_sql import get_query_sql
from tremorlake.jobs import events_table, publish, waveform_store
from tremorlake.jobs.alerts import backfill_alerts, stored_alerts
from tremorlake.jobs.analytics import (
    filter_significant_candidates,
    run_reports,
    sql_report_job,
)
from tremorlake.jobs.catalog import catalog_merge
from tremorlake.jobs.dashboard import dashboard_refresh
from tremorlake.jobs.end_to_end import end_to_end_run, run_phases, topic_batch_run
from tremorlake.jobs.etl import clean_events_etl, message_quarantine
from tremorlake.jobs.export import export_topic
from tremorlake.jobs.predictions import predictions_upsert, store_predictions
from tremorlake.jobs.validation import validation_report
from tremorlake.plans import reports as standard_reports
from tremorlake.plans.earthquakes import clean_events
from tremorlake.plans.etl_rules import validate_records
from tremorlake.schemas import MESSAGE_FIELDS
from tremorlake.sources.datasets import EVENTS, PREDICTIONS, WAVEFORMS
from tremorlake.sources.etl_store import FULL, EtlStore
from tremorlake.sources.inputs import (
    EVENT_MESSAGES,
    FEED_POLLS,
    QUAKE_REPORTS,
    SCORING_LOG,
    WAVEFORM_READINGS,
)


def read_json_lines(directory):
    files = Path(directory).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def fail(*_):
    raise OSError("made-up failure")


def test_etl_overwrites_output_and_reports_statistics(
    spark, data_dir, warehouse, caplog
):
    payloads = [
        make_quake("a", 2.0, net=None),
        make_quake("b", 4.5, depth_km=70),
        make_quake("c", None),
        b"junk",
    ]
    append_input_rows(data_dir, EVENT_MESSAGES, records(*payloads))
    clean_events_etl(spark, data_dir, warehouse.root)
    with caplog.at_level(logging.INFO, "tremorlake"):
        clean_events_etl(spark, data_dir, warehouse.root)

    events = read_json_lines(warehouse.path("clean_events"))
    imputed_rows = sorted(
        (event["event_id"], event["net"], event["gap"], event["nst"])
        for event in events
    )
    assert imputed_rows == [("a", "unknown", 180, 0), ("b", "aa", 180, 0)]
    assert "Read 4 raw messages, of which 2 are valid" in caplog.text
    assert "{'min_mag': 2.0, 'max_mag': 4.5, 'mean_mag': 3.25}" in caplog.text
    assert_rows(
        warehouse.report("etl", "band_counts"), [("shallow", 1), ("intermediate", 1)]
    )
    assert_rows(
        warehouse.report("etl", "network_counts"), [("aa", 1, 1), ("unknown", 1, 2)]
    )
    assert_rows(
        warehouse.report("etl", "class_stats"), [("micro", 2.0, 1), ("light", 4.5, 1)]
    )


def test_quarantine_preserves_raw_bytes(spark, data_dir, warehouse):
    rejected = records(*MALFORMED_PAYLOADS, b"\xff\xfe", make_quake(mag="4.5"))
    append_input_rows(
        data_dir, EVENT_MESSAGES, [*rejected, *records(make_quake(), first=99)]
    )
    message_quarantine(spark, data_dir, warehouse.root)
    quarantine_df = EtlStore(warehouse).quarantine().drop("event_id", "reason")
    assert_rows(quarantine_df, [record.values() for record in rejected])


def test_export_preserves_all_message_values(spark, warehouse):
    nested = make_quake(
        "a", place='two\nlines\u2028"🌋"', extra={"deep": [1, None, {"x": 2**70}]}
    )
    multiline_json = (
        json.dumps(nested, indent=2, ensure_ascii=False).replace("\n", "\r\n").encode()
    )
    topic_df = make_input_df(
        spark, EVENT_MESSAGES, records(nested, multiline_json, {}, *MALFORMED_PAYLOADS)
    )
    assert [export_topic(topic_df, warehouse) for _ in range(2)] == [3, 3]
    assert sorted(read_json_lines(warehouse.path("topic_export")), key=len) == [
        {},
        nested,
        nested,
    ]


def test_republished_payloads_round_trip_to_source_reports(spark, odd_dir):
    archived = [
        row for row in odd_tables()[QUAKE_REPORTS] if row["event_id"] is not None
    ]
    messages = collect_rows(publish.report_republish(spark, odd_dir))
    for (report_id, key, payload), row in zip(messages, archived, strict=True):
        fields = json.loads(payload)
        assert {"report_id": report_id, **fields} == row
        assert all(type(fields[name]) is type(row[name]) for name in MESSAGE_FIELDS)
        assert key == row["event_id"] and "\n" not in payload


def test_new_event_counts_per_poll_are_deduplicated_within_run(spark, warehouse):
    a = feature(make_quake("a"))
    b = feature(make_quake("b"))
    polls = [
        make_poll(1, [a, a]),
        make_poll(2, None),
        make_poll(3, [a, b]),
        make_poll(4, [a, b], run_id=2),
    ]
    assert (
        publish.publish_events(make_input_df(spark, FEED_POLLS, polls), warehouse) == 4
    )
    poll_counts_df = warehouse.report("publish", "new_events_per_poll")
    assert collect_rows(poll_counts_df, "poll_id", "new_events") == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 2),
    ]


def test_repair_removes_stale_row_left_by_event_revision(spark, warehouse):
    revisions = [
        make_quake("a", 4.2, updated_ms=2),
        make_quake("a", 4.0, depth_km=80.0, updated_ms=1),
    ]
    undated = [make_quake("b", time_iso=""), make_quake("b", time_iso=None, net="zz")]
    archive = reports(*revisions, *undated, make_quake("c", time_iso="n/a"))
    events_df = clean_events(make_input_df(spark, QUAKE_REPORTS, archive))
    run_date = date(2025, 1, 1)
    event_date = date(2024, 3, 10)
    for batch_filter in ("report_id <= 3", "report_id >= 2"):
        events_table.load_events(events_df.where(batch_filter), warehouse, run_date)
    assert events_table.verify_events(warehouse) == 3

    deleted_df = events_table.repair_events(events_df, warehouse, run_date)
    assert_rows(
        deleted_df, [("intermediate", event_date, 4.0, "a", "shallow", event_date, 4.2)]
    )
    remaining_df = (
        warehouse.table(EVENTS).read().select("event_id", "event_date", "mag", "net")
    )
    assert_rows(
        remaining_df, [("a", event_date, 4.2, "aa"), ("b", run_date, 3.0, "zz")]
    )
    assert events_table.repair_events(events_df, warehouse, run_date).isEmpty()


def test_alerts_are_partitioned_by_date_and_sorted_newest_first(spark, warehouse):
    quakes = [
        make_quake("a", 4.0, 5),
        make_quake("b", 7.0, 50),
        make_quake("c", 5.0, 20),
        make_quake("a", 3.0, 5),
    ]
    for _ in range(2):
        backfill_alerts(
            make_input_df(spark, QUAKE_REPORTS, reports(*quakes)), warehouse
        )
    levels = collect_rows(stored_alerts(warehouse), "event_id", "alert_level")
    assert levels == [("a", "green"), ("b", "red"), ("c", "yellow")]
    files = Path(
        warehouse.path("tables/alerts/layer=merged/alert_date=2024-03-10")
    ).glob("part-*")
    assert list(pd.concat(map(pd.read_parquet, sorted(files))).event_id) == [
        "b",
        "c",
        "a",
    ]


def test_catalog_merge_is_idempotent(spark, data_dir, warehouse):
    existing = [
        make_quake(event_id, 1.0, updated_ms=5)
        for event_id in ("revised", "resent", "quiet")
    ]
    changes = [
        make_quake(event_id, 2.0, updated_ms=ms)
        for event_id, ms in [("revised", 6), ("resent", 5)]
    ]
    append_input_rows(data_dir, QUAKE_REPORTS, reports(*existing))
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        records(*changes, make_quake("new", 2.0, updated_ms=None)),
    )
    expected_magnitudes = [
        ("new", 2.0),
        ("quiet", 1.0),
        ("resent", 1.0),
        ("revised", 2.0),
    ]
    actions = ("inserted", "updated", "ignored", "untouched")
    for expected_counts in [(1, 1, 1, 1), (0, 0, 3, 1)]:
        merged_df = catalog_merge(spark, data_dir, warehouse.root)
        assert collect_rows(merged_df, "event_id", "mag") == expected_magnitudes
        assert_rows(
            warehouse.report("catalog", "merge_actions"), zip(actions, expected_counts)
        )


def test_late_arriving_scores_do_not_overwrite_newer_predictions(
    spark, odd_dir, warehouse
):
    scores_df = SCORING_LOG.read(spark, odd_dir)
    is_old = f"predicted_at < TIMESTAMP '{at(1)}Z'"
    store_predictions(scores_df.where(f"NOT {is_old}"), warehouse)
    store_predictions(scores_df.where(is_old), warehouse)
    predictions_df = warehouse.table(PREDICTIONS).read().drop("score_id")
    assert_matches_sql(predictions_df, get_query_sql(predictions_upsert), odd_dir)


def test_expiry_skips_recent_weeks_and_is_idempotent(spark, warehouse):
    month_minutes = 30 * 24 * 60
    readings = [
        make_reading(1, minute=-month_minutes),
        make_reading(2, minute=0),
        make_reading(3, minute=month_minutes),
    ]
    readings += [make_reading(4, timestamp_ms=epoch_millis_at(0) - 1)]
    waveform_store.store_readings(
        make_input_df(spark, WAVEFORM_READINGS, readings), warehouse
    )
    table = warehouse.table(WAVEFORMS)
    latest_file = max(table.read().inputFiles())
    for expired_count in (2, 0):
        summary_df = waveform_store.expire_records(warehouse, epoch_millis_at(0))
        assert_rows(summary_df, [("ST1", expired_count, 2, epoch_millis_at(0))])
    assert collect_rows(table.read(), "reading_id", "amplitude.bhz") == [
        (2, 1.5),
        (3, 1.5),
    ]
    assert latest_file in table.read().inputFiles()


def test_analytics_job_writes_all_reports_and_registers_view(spark, odd_dir, warehouse):
    sql_report_job(spark, odd_dir, warehouse.root)
    for name, query in {
        "hotspots": standard_reports.network_hotspots,
        "classes": standard_reports.mag_class_share,
        "depths": standard_reports.depth_profile,
        "hours": standard_reports.hourly_activity,
        "tsunami": standard_reports.tsunami_by_network,
        "significant": standard_reports.top_significant,
        "days": standard_reports.daily_trend,
    }.items():
        assert_matches_sql(
            warehouse.report("analytics", name), get_query_sql(query), odd_dir
        )
    assert spark.table("clean_events").count() == len(
        brute_force.valid_earthquakes(brute_force.archive())
    )


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (standard_reports.network_hotspots, "total_events", True),
        (standard_reports.mag_class_share, "event_count", True),
        (standard_reports.depth_profile, "avg_mag", True),
        (standard_reports.hourly_activity, "hour_of_day", False),
        (standard_reports.tsunami_by_network, "tsunami_events", True),
        (standard_reports.top_significant, "sig", True),
        (standard_reports.daily_trend, "event_date", True),
    ],
)
def test_standard_report_has_expected_sort_order(
    spark, odd_dir, query, column, descending
):
    values = list(query(spark, odd_dir).toPandas()[column].dropna())
    assert values == sorted(values, reverse=descending)


def test_validation_errors_are_isolated_per_check(spark, odd_dir, warehouse):
    # Simulate a corrupt file in the events table; the other tables and the model are missing.
    corrupt_file = Path(warehouse.path("tables/events/layer=merged/part-0.parquet"))
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("not Parquet")
    topic_df = make_input_df(
        spark, EVENT_MESSAGES, records(*odd_tables()[QUAKE_REPORTS])
    )
    EtlStore(warehouse).add_run(validate_records(topic_df), FULL)
    assert (
        validation_report(spark, odd_dir, warehouse.root).where("passed").count() == 9
    )

    failed_df = warehouse.report("validation", "checks").where("NOT passed")
    missing_metrics = [(check_id, None, False) for check_id in ("V7a", "V7b", "V7c")]
    expected = [
        ("V4", None, True),
        ("V5", 0, False),
        ("V6", 0, False),
        ("V8", None, True),
    ]
    assert_rows(
        failed_df.selectExpr("check_id", "value", "isnotnull(error)"),
        expected + missing_metrics,
    )
    assert_rows(warehouse.report("validation", "summary"), [(16, 9, 7, 56.25)])


def test_missing_inputs_fail_only_dependent_checks(spark, data_dir):
    append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake()))
    checks_df = validation_report(spark, data_dir)
    assert checks_df.count() == 16
    assert_rows(checks_df.where("passed"), [("V1", 1, True)])


def test_run_resumes_from_failed_stage(warehouse):
    executed = []

    def make_stage(name):
        return lambda: executed.append(name) or len(name)

    phases = [
        {"a": make_stage("a")},
        {"bb": make_stage("bb"), "ccc": fail},
        {"dddd": make_stage("dddd")},
    ]
    with pytest.raises(OSError):
        run_phases(phases, warehouse, "run")
    phases[1]["ccc"] = make_stage("ccc")
    stages_df = run_phases(phases, warehouse, "run")
    assert executed == ["a", "bb", "ccc", "dddd"]
    assert_rows(stages_df, [(name, len(name)) for name in executed])
    with pytest.raises(ValueError, match="unknown stage"):
        run_phases(phases, warehouse, "run", stop_after="e")


def test_resumed_end_to_end_run_matches_full_run_counts(spark, odd_dir, warehouse):
    partial_run_df = end_to_end_run(
        spark, odd_dir, warehouse.root, stop_after="events_table"
    )
    assert partial_run_df.count() == 4
    resumed_run_df = end_to_end_run(spark, odd_dir, warehouse.root)
    assert_matches_sql(resumed_run_df, get_query_sql(end_to_end_run), odd_dir)

    counts = dict(collect_rows(resumed_run_df))
    checks = dict(
        collect_rows(warehouse.report("validation", "checks"), "check_id", "value")
    )
    stage_by_check = {
        "V1": "messages",
        "V4": "events_table",
        "V6": "alerts",
        "V10": "clean_events",
    }
    assert [checks[check_id] for check_id in stage_by_check] == [
        counts[stage] for stage in stage_by_check.values()
    ]
    predictions_pdf = warehouse.table(PREDICTIONS).read().toPandas()
    expected_metrics = brute_force.accuracy(
        predictions_pdf.actual_mag, predictions_pdf.predicted_mag
    )
    assert (checks["V7a"], checks["V7b"], checks["V7c"]) == pytest.approx(
        expected_metrics
    )
    assert (checks["V5"], checks["V8"]) == (len(predictions_pdf), 100)


def test_daily_run_supports_topic_as_source(spark, data_dir, warehouse):
    payloads = [
        make_quake("a", 5.0),
        make_quake("a", 5.0),
        make_quake("b", 6.0, depth_km=None),
        b"junk",
    ]
    append_input_rows(data_dir, EVENT_MESSAGES, records(*payloads))
    stages_df = topic_batch_run(spark, data_dir, warehouse.root, stop_after="alerts")
    assert_rows(stages_df, [("clean_events", 2), ("events_table", 1), ("alerts", 2)])


def test_dashboard_deduplicates_events_to_latest_version(spark, data_dir, warehouse):
    archive = odd_tables()[QUAKE_REPORTS]
    live_events = [
        make_quake("ev1", 7.7, 30),
        make_quake("ev2", 9.9, updated_ms=0),
        make_quake("fresh", 4.1, 60),
    ]
    append_input_rows(data_dir, QUAKE_REPORTS, archive)
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        [*records(*live_events), *records(*MALFORMED_PAYLOADS, first=8)],
    )
    append_input_rows(
        data_dir,
        WAVEFORM_READINGS,
        [make_reading(1, "fresh"), make_reading(1, "fresh"), make_reading(2)],
    )
    append_input_rows(data_dir, SCORING_LOG, odd_tables()[SCORING_LOG])
    index_pdf = dashboard_refresh(spark, data_dir, warehouse.root).toPandas()

    assert index_pdf.page.nunique() == 5
    for panel in index_pdf.itertuples():
        panel_pdf = pd.read_parquet(
            warehouse.path("reports/dashboard", panel.page, panel.panel)
        )
        assert len(panel_pdf) == panel.row_count > 0
    current_pdf = brute_force.current(
        pd.DataFrame([*archive, *reports(*live_events, first=10**13)])
    )
    quakes_pdf = brute_force.valid_earthquakes(current_pdf)
    metrics = index_pdf.set_index("panel").value
    assert metrics.magnitude_classes == len(quakes_pdf)
    assert metrics.depth_bands == quakes_pdf.mag.max() < 9.9
    assert metrics.tsunami_networks == quakes_pdf.tsunami.sum()
    assert metrics.alerts_per_day == len(
        current_pdf.query("event_type == 'earthquake' and mag >= 4")
    )
    assert (metrics.latest_alerts, metrics.station_quality) == (1, 2)
    assert metrics.topic_partitions == 5
    latest_df = warehouse.report("dashboard", "live_monitor/latest_earthquakes")
    monitored_pdf = current_pdf[current_pdf.event_type == "earthquake"].dropna(
        subset="mag"
    )
    timestamped_pdf = monitored_pdf.assign(
        time=brute_force.parse_timestamps(monitored_pdf.time_iso)
    )
    expected_ids = timestamped_pdf.sort_values(
        ["time", "event_id"], ascending=[False, True]
    ).event_id.head(100)
    assert collect_rows(latest_df, "position", "event_id") == list(
        enumerate(expected_ids, start=1)
    )


def test_dashboard_panels_are_empty_for_empty_inputs(spark, data_dir):
    for table in ALL_TABLES:
        append_input_rows(data_dir, table, [])
    assert set(collect_rows(dashboard_refresh(spark, data_dir), "row_count")) == {(0,)}


def test_top_ten_lists_use_own_tiebreakers_and_digest_pushes_down_filter(
    spark, data_dir, warehouse
):
    sig_by_report_id = {**dict.fromkeys(range(1, 13), 500), 13: 499, 14: None}
    rows = [
        make_quake("e", 3.0, sig=sig, report_id=report_id)
        for report_id, sig in sig_by_report_id.items()
    ]
    append_input_rows(data_dir, QUAKE_REPORTS, rows)
    events_df = clean_events(QUAKE_REPORTS.read(spark, data_dir))
    run_reports(events_df, warehouse)
    report_df, digest_df = (
        warehouse.report("analytics", name) for name in ("significant", "digest")
    )
    labels = collect_rows(
        digest_df.where("section = 'significant'"), "line_no", "label"
    )
    assert collect_rows(report_df, "report_id") == [(n,) for n in range(1, 11)]
    assert [label for _, label in labels] == "1 10 11 12 2 3 4 5 6 7".split()
    assert "GreaterThanOrEqual(sig,500)" in get_physical_plan(
        filter_significant_candidates(events_df, report_df)
    )
