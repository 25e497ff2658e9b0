"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

import re
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.samples import (
    at,
    append_input_rows,
    odd_tables,
    make_quake,
    make_reading,
    records,
)
from tremorlake.duckdb_sql import get_query_sql
from tremorlake.plans.windows import SlidingWindows
from tremorlake.schemas import ARRIVAL_ORDER
from tremorlake.sources.datasets import REGION_STATS
from tremorlake.sources.inputs import (
    EVENT_MESSAGES,
    FEED_POLLS,
    QUAKE_REPORTS,
    WAVEFORM_READINGS,
    ZONE_ANCHORS,
)
from tremorlake.sources.keyed_table import KeyedTable
from tremorlake.streaming import live, windows
from tremorlake.streaming.catalog import stream_backfill_then_tail
from tremorlake.streaming.dedup import stream_dedup, stream_feed_versions
from tremorlake.streaming.escalations import stream_alert_escalations
from tremorlake.streaming.runtime import BACKLOG, await_all_queries
from tremorlake.streaming.totals import stream_daily_totals
from tremorlake.streaming.waveform_topic import waveform_topic_ingest
from tremorlake.streaming.waveforms import ARRIVALS, stream_alert_waveforms

STREAM_SORT_KEYS = {
    EVENT_MESSAGES: ARRIVAL_ORDER,
    FEED_POLLS: ("fetched_at", "poll_id"),
    WAVEFORM_READINGS: ("received_at",),
}


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits = Path(warehouse.path("checkpoints")).glob("*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: commit.name.partition(".")[0])
    batch_id = last_commit.name.partition(".")[0]
    for file in last_commit.parent.iterdir():
        if file.name.lstrip(".").partition(".")[0] == batch_id:
            file.unlink()


def advance_checkpoint_clock(warehouse):
    """Move the first batch's checkpoint timestamp decades ahead to simulate clock skew."""
    for offset_file in Path(warehouse.path("checkpoints")).glob("*/offsets/0"):
        offset_file.write_text(
            re.sub(r'(?<="batchTimestampMs":)1', "2", offset_file.read_text())
        )
        for checksum in offset_file.parent.glob("*.crc"):
            checksum.unlink()


def assert_survives_restarts(spark, data_dir, warehouse, job):
    """Run the job on two input increments, replay the last batch and compare with reference SQL."""
    for table in (QUAKE_REPORTS, ZONE_ANCHORS):
        append_input_rows(data_dir, table, odd_tables()[table])
    for half in (0, 1):
        for table, sort_keys in STREAM_SORT_KEYS.items():
            rows = sorted(odd_tables()[table], key=itemgetter(*sort_keys))
            append_input_rows(
                data_dir, table, (rows[: len(rows) // 2], rows[len(rows) // 2 :])[half]
            )
        job(spark, data_dir, warehouse.root)
        advance_checkpoint_clock(warehouse)
    delete_last_commit(warehouse)
    assert_matches_sql(
        job(spark, data_dir, warehouse.root), get_query_sql(job), data_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        live.stream_alerts,
        live.stream_monitor,
        stream_dedup,
        stream_feed_versions,
        stream_alert_escalations,
        stream_alert_waveforms,
        stream_backfill_then_tail,
        waveform_topic_ingest,
    ],
)
def test_restarts_and_replays_do_not_change_output(spark, data_dir, warehouse, job):
    assert_survives_restarts(spark, data_dir, warehouse, job)


@pytest.mark.usefixtures("large_lookups")
@pytest.mark.parametrize("job", [live.stream_alerts, stream_alert_waveforms])
def test_compaction_and_large_lookups_do_not_change_output(
    spark, data_dir, warehouse, job, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "_buckets_due", lambda _: [0])
    assert_survives_restarts(spark, data_dir, warehouse, job)


def test_dedup_drops_earlier_duplicate_from_lagging_partition(
    spark, data_dir, warehouse
):
    append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake("a", 2.0), first=50))
    stream_dedup(spark, data_dir, warehouse.root)
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        records(make_quake("a", 1.0), make_quake("b", 3.0), partition=1),
    )
    deduped_df = stream_dedup(spark, data_dir, warehouse.root)
    assert collect_rows(deduped_df, "event_id", "mag") == [("a", 2.0), ("b", 3.0)]


def test_escalation_notifies_only_on_new_highest_alert_level(
    spark, data_dir, warehouse
):
    for start_offset, magnitudes in [
        (0, [3.0, 4.5, 6.1, 6.2]),
        (10, [5.5, 4.0, 7.0, 7.5]),
    ]:
        append_input_rows(
            data_dir,
            EVENT_MESSAGES,
            records(*(make_quake(mag=m) for m in magnitudes), first=start_offset),
        )
        escalations_df = stream_alert_escalations(spark, data_dir, warehouse.root)
    expected = [(4.5, "green", None), (6.1, "orange", "green"), (7.0, "red", "orange")]
    assert (
        collect_rows(escalations_df, "mag", "alert_level", "previous_level") == expected
    )


def test_alerts_and_readings_join_exactly_once_in_any_arrival_order(
    spark, data_dir, warehouse
):
    early_alert = make_quake("early", 5.0)
    late_alert = make_quake("late", 5.0)
    future_alert = make_quake("other", 5.0, 10**6)
    first_reading = make_reading(1, "late", minute=30)
    batches = [
        (
            [early_alert, future_alert],
            [first_reading, make_reading(2, "late", minute=31)],
        ),
        (
            [early_alert, late_alert],
            [make_reading(3, "early", minute=0), make_reading(4, "early", minute=-1)],
        ),
        ([late_alert], [first_reading]),
    ]
    for batch_index, (alerts, readings) in enumerate(batches):
        append_input_rows(
            data_dir, EVENT_MESSAGES, records(*alerts, first=10 * batch_index)
        )
        append_input_rows(data_dir, WAVEFORM_READINGS, readings)
        matches_df = stream_alert_waveforms(spark, data_dir, warehouse.root)
        if batch_index == 0:
            delete_last_commit(warehouse)
    expected = [("early", 3, 0), ("late", 1, 1_800_000)]
    assert collect_rows(matches_df, "event_id", "reading_id", "delay_ms") == expected


def test_batch_skips_files_outside_matching_dates(spark, data_dir, warehouse):
    days = {"old": -30, "between": -15, "fresh": 0}
    minutes = {event_id: day * 24 * 60 + 600 for event_id, day in days.items()}
    append_input_rows(data_dir, EVENT_MESSAGES, [])
    readings = [
        make_reading(days[event_id], event_id, minutes[event_id]) for event_id in days
    ]
    append_input_rows(data_dir, WAVEFORM_READINGS, readings)
    stream_alert_waveforms(spark, data_dir, warehouse.root)
    table = warehouse.table(ARRIVALS)
    table.compact()
    _, middle_day_file, _ = sorted(Path(table.path).glob("layer=merged/*/*.parquet"))
    # Corrupt the file so that any read of that day fails.
    middle_day_file.write_text("not Parquet")

    alerts = [
        make_quake(event_id, 5.0, minutes[event_id]) for event_id in ("old", "fresh")
    ]
    append_input_rows(data_dir, EVENT_MESSAGES, records(*alerts))
    matches_df = stream_alert_waveforms(spark, data_dir, warehouse.root)
    assert collect_rows(matches_df, "event_id") == [("fresh",), ("old",)]


def test_backlog_is_processed_in_bounded_batches(spark, data_dir, warehouse):
    for offset, event_id in enumerate("aba"):
        append_input_rows(
            data_dir, EVENT_MESSAGES, records(make_quake(event_id), first=offset)
        )
    deduped_df = stream_dedup(spark, data_dir, warehouse.root, files_per_batch=1)
    assert collect_rows(deduped_df, "event_id") == [("a",), ("b",)]
    assert len(list(Path(warehouse.path("new_events")).glob("batch=*"))) == 3


def test_closed_window_is_emitted_once_and_evicted_from_state(
    spark, data_dir, warehouse
):
    for batch_index, minutes in enumerate([(1, 7, 40), (3, 28, 70)]):
        quakes = [make_quake(minute=minute) for minute in minutes]
        append_input_rows(
            data_dir, EVENT_MESSAGES, records(*quakes, first=10 * batch_index)
        )
        messages_df = EVENT_MESSAGES.stream(spark, data_dir)
        query = windows.start_window_counts(messages_df, warehouse, BACKLOG)
        await_all_queries(query)

    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    counts = {-5: 1, 0: 2, 5: 1, 20: 1, 25: 1, 35: 1, 40: 1}
    expected = [(at(start), at(start + 10), count) for start, count in counts.items()]
    assert_rows(windows.stream_window_counts(spark, data_dir, warehouse.root), expected)


def test_region_stats_upserts_latest_closed_window_per_band_and_date(
    spark, data_dir, warehouse
):
    for start_offset, minutes, latest_closed_start in [
        (0, (7, 40), 5),
        (10, (100,), 40),
    ]:
        quakes = [make_quake(minute=minute) for minute in minutes]
        append_input_rows(
            data_dir, EVENT_MESSAGES, records(*quakes, first=start_offset)
        )
        stats_df = windows.stream_region_stats(spark, data_dir, warehouse.root)
        assert collect_rows(stats_df, "region_code", "window_start") == [
            ("shallow", at(latest_closed_start))
        ]
    assert warehouse.table(REGION_STATS).read().first().updated_at is not None


def test_daily_totals_include_late_messages_and_are_idempotent(
    spark, data_dir, warehouse
):
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        records(make_quake(mag=4.0), make_quake(minute=50_000), b"junk"),
    )
    stream_daily_totals(spark, data_dir, warehouse.root)
    delete_last_commit(warehouse)
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        records(make_quake(mag=2.0), make_quake(depth_km=None), first=10),
    )
    expected = [
        (at(0).date(), "shallow", 2, 4.0, 1),
        (at(0).date(), "deep", 1, 3.0, 0),
        (at(50_000).date(), "shallow", 1, 3.0, 0),
    ]
    assert_rows(stream_daily_totals(spark, data_dir, warehouse.root), expected)


def test_live_job_stops_when_one_sink_fails(spark, data_dir, warehouse, monkeypatch):
    def failing_upsert(*_, **__):
        raise OSError("made-up failure")

    append_input_rows(data_dir, EVENT_MESSAGES, records(make_quake(mag=5.0)))
    monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        live.run_live_job(
            EVENT_MESSAGES.stream(spark, data_dir), warehouse, console=True
        )
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        SlidingWindows(length=timedelta(minutes=10), slide=timedelta(minutes=4))
