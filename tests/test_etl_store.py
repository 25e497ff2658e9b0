"""Tests for ETL runs, quarantine replay, and downstream jobs that read the ETL store."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.samples import (
    START_TIME,
    append_input_rows,
    make_input_df,
    make_quake,
    records,
)
from tremorlake.jobs import etl
from tremorlake.jobs.alerts import stored_alerts
from tremorlake.jobs.end_to_end import topic_batch_run
from tremorlake.jobs.validation import validation_report
from tremorlake.plans.etl_rules import EtlRules, validate_records
from tremorlake.sources.datasets import EVENTS
from tremorlake.sources.etl_store import FULL, VALIDATED_RECORDS, EtlStore
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.streaming.live import stream_alerts


def fail_before_commit(monkeypatch, run_job):
    def raise_error(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EtlStore, "_log", raise_error)
        run_job()


def get_clean_event_ids(warehouse):
    return [
        event_id
        for (event_id,) in collect_rows(etl.stored_clean_events(warehouse), "event_id")
    ]


@pytest.mark.usefixtures("large_lookups")
def test_incremental_runs_do_not_require_broadcasting_offsets(
    spark, data_dir, warehouse
):
    for offset in (0, 5):
        append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake(), first=offset))
        run_log_df = etl.etl_increment(spark, data_dir, warehouse.root)
    assert_rows(run_log_df, [(1, 0, 1, 0, 0, 1), (2, 0, 1, 5, 5, 1)])


def test_interrupted_incremental_run_creates_no_duplicates(
    spark, data_dir, warehouse, monkeypatch
):
    append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake("a"), b"junk"))
    etl.etl_increment(spark, data_dir, warehouse.root)
    append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake("b"), first=10))
    fail_before_commit(
        monkeypatch, lambda: etl.etl_increment(spark, data_dir, warehouse.root)
    )
    assert get_clean_event_ids(warehouse) == ["a"]

    append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake("c"), partition=1))
    run_log_df = etl.etl_increment(spark, data_dir, warehouse.root)
    assert_rows(
        run_log_df, [(1, 0, 2, 0, 1, 1), (2, 0, 1, 10, 10, 1), (2, 1, 1, 0, 0, 1)]
    )
    assert get_clean_event_ids(warehouse) == ["a", "b", "c"]


@pytest.mark.parametrize(("bounds", "pushed"), [(64, [0, 8]), (1, [0])])
def test_partition_offset_filters_are_pushed_down(
    spark, data_dir, monkeypatch, bounds, pushed
):
    monkeypatch.setattr(etl, "_PUSHED_BOUNDS", bounds)
    for partition, start_offset in [(0, 0), (1, 8), (2, 0)]:
        append_input_rows(
            data_dir,
            EVENT_MESSAGES,
            records({}, {}, first=start_offset, partition=partition),
        )
    unread_df = etl.filter_unread_records(
        EVENT_MESSAGES.read(spark, data_dir), {0: 0, 1: 8}
    )
    assert collect_rows(unread_df, "partition_no", "offset_no") == [
        (0, 1),
        (1, 9),
        (2, 0),
        (2, 1),
    ]
    assert all(
        f"GreaterThan(offset_no,{offset})" in get_physical_plan(unread_df)
        for offset in pushed
    )


def test_full_run_replaces_earlier_incremental_runs(spark, data_dir, warehouse):
    jobs = (etl.etl_increment, etl.clean_events_etl, etl.etl_increment)
    for i, (event_id, job) in enumerate(zip("abc", jobs)):
        append_input_rows(
            data_dir,
            EVENT_MESSAGES,
            records(make_quake(event_id), b"junk", first=2 * i),
        )
        job(spark, data_dir, warehouse.root)
    assert get_clean_event_ids(warehouse) == ["a", "b", "c"]
    assert sorted(
        pd.read_parquet(warehouse.path(VALIDATED_RECORDS.name)).offset_no
    ) == [*range(6)]


def test_quarantine_replay_moves_records_exactly_once_after_failure(
    spark, warehouse, monkeypatch
):
    recoverable = [
        make_quake("case", event_type=" EarthQuake "),
        make_quake("text", "-0.5", depth_km="70"),
    ]
    invalid = [
        make_quake(event_type="earthquake\t"),
        make_quake(mag="1e1"),
        make_quake(mag="4", latitude=None),
    ]
    topic_records = records(make_quake("fine"), *recoverable, *invalid, b"\xff")
    etl.run_increment(make_input_df(spark, EVENT_MESSAGES, topic_records), warehouse)
    fail_before_commit(
        monkeypatch, lambda: etl.replay_quarantine(warehouse, EtlRules(True))
    )

    replayed_df = etl.quarantine_replay(spark, "no topic is read", warehouse.root)
    assert collect_rows(
        replayed_df, "offset_no", "old_reason", "new_reason", "mag", "depth_band"
    ) == [
        (1, "not_earthquake", None, 3.0, "shallow"),
        (2, "no_mag", None, -0.5, "intermediate"),
        (3, "not_earthquake", "not_earthquake", None, None),
        (4, "no_mag", "no_mag", None, None),
        (5, "no_mag", "no_position", None, None),
        (6, "malformed", "malformed", None, None),
    ]
    etl.quarantine_replay(spark, "no topic is read", warehouse.root)
    imputed_rows = collect_rows(
        etl.stored_clean_events(warehouse), "event_id", "gap", "nst"
    )
    assert imputed_rows == [(event_id, 180, 0) for event_id in ("case", "fine", "text")]
    quarantine_df = EtlStore(warehouse).quarantine().drop("event_id", "reason")
    assert_rows(quarantine_df, [record.values() for record in topic_records[3:]])


def test_daily_batch_and_streaming_job_use_same_tiebreaker(spark, data_dir, warehouse):
    revisions = records(
        make_quake("a", 4.2),
        make_quake("a", 7.1),
        *(make_quake("b", nst=n) for n in range(9)),
    )
    other_partition = records(make_quake("b", nst=77), partition=1)
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        [r | {"sent_at": START_TIME} for r in other_partition + revisions],
    )
    topic_batch_run(spark, data_dir, warehouse.root, stop_after="alerts")
    assert collect_rows(stored_alerts(warehouse), "mag", "alert_level") == [
        (7.1, "red")
    ]
    assert_rows(stored_alerts(warehouse), collect_rows(stream_alerts(spark, data_dir)))
    assert collect_rows(
        warehouse.table(EVENTS).read().where("event_id = 'b'"), "nst"
    ) == [(77,)]
    assert (
        etl.stored_clean_events(warehouse).select("report_id").distinct().count() == 12
    )


def test_next_daily_run_reads_and_writes_only_new_data(spark, data_dir, warehouse):
    files_per_run = []
    for day, event_id in enumerate("ab"):
        append_input_rows(
            data_dir,
            EVENT_MESSAGES,
            records(make_quake(event_id, 5.0, day * 1440), first=day),
        )
        run_date = date(2024, 4, day + 1)
        stages_df = topic_batch_run(spark, data_dir, warehouse.root, run_date, "alerts")
        files_per_run.append(set(warehouse.table(EVENTS).read().inputFiles()))
    assert_rows(stages_df, [("clean_events", 2), ("events_table", 2), ("alerts", 2)])
    assert collect_rows(EtlStore(warehouse).run_log(), "run_no", "messages") == [
        (1, 1),
        (2, 1),
    ]
    assert files_per_run[0] < files_per_run[1]


def test_validation_detects_invalid_stored_events(spark, data_dir, warehouse):
    validated_df = validate_records(
        make_input_df(spark, EVENT_MESSAGES, records(make_quake()))
    )
    corrupted_df = validated_df.withColumns(
        {"mag": lit(None).cast("double"), "depth_band": lit("?")}
    )
    EtlStore(warehouse).add_run(corrupted_df, FULL)
    checks_df = validation_report(spark, data_dir, warehouse.root).where(
        "check_id IN ('V2', 'V3')"
    )
    assert_rows(checks_df, [("V2", 1, False), ("V3", 0, False)])
