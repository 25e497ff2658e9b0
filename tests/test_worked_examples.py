"""Query tests with hand-computed results, covering ties, nulls and boundary values."""

import math

import pytest

from tests.compare import assert_rows, collect_rows
from tests.samples import (
    at,
    append_input_rows,
    feature,
    make_poll,
    make_quake,
    make_reading,
    records,
    reports,
)
from tremorlake.jobs.catalog import current_catalog
from tremorlake.jobs.events_table import strongest_per_band_day
from tremorlake.jobs.export import topic_preview
from tremorlake.jobs.publish import alert_feed_publish
from tremorlake.ml.features import feature_scaling, model_features
from tremorlake.plans import (
    completeness,
    polling,
    revisions,
    seismicity,
    topic,
    waveforms,
    windows,
)
from tremorlake.plans.predictions import prediction_error_profile
from tremorlake.plans.summaries import band_total_enrich
from tremorlake.sources.inputs import (
    EVENT_MESSAGES,
    FEED_POLLS,
    QUAKE_REPORTS,
    SCORING_LOG,
    STATIONS,
    WAVEFORM_READINGS,
)
from tremorlake.streaming.windows import stream_window_stats

DAY, SECOND = 24 * 60, 1 / 60


@pytest.fixture
def on_archive(spark, data_dir):
    """Return a helper that archives messages (report IDs start at 1) and runs a query."""

    def run_query(query, *messages, **options):
        append_input_rows(data_dir, QUAKE_REPORTS, reports(*messages))
        return query(spark, data_dir, **options)

    return run_query


@pytest.fixture
def on_topic(spark, data_dir):
    """Return a helper that writes payloads to the topic (offsets start at 0) and runs a query."""

    def run_query(query, *payloads, **options):
        append_input_rows(data_dir, EVENT_MESSAGES, records(*payloads))
        return query(spark, data_dir, **options)

    return run_query


def features(*messages):
    return [feature(message) for message in messages]


def test_catalog_keeps_entire_last_report_of_latest_version(on_archive):
    a = [
        make_quake("a", 1.0, updated_ms=7),
        make_quake("a", None, updated_ms=7),
        make_quake("a", updated_ms=6),
    ]
    b = [
        make_quake("A", 2.0, updated_ms=-1),
        make_quake("A", 3.0, updated_ms=None),
        make_quake(None),
    ]
    catalog_df = on_archive(current_catalog, *a, *b)
    actual = collect_rows(catalog_df, "event_id", "report_id", "mag", "copies")
    assert actual == [("A", 4, 2.0, 2), ("a", 2, None, 3)]


def test_strongest_per_band_day_deduplicates_and_breaks_ties_by_id(on_archive):
    shallow = [
        make_quake("b", 5.0),
        make_quake("b", 5.0),
        make_quake("B", 5.0, depth_km=69.9),
        make_quake("c", 4.9),
    ]
    others = [
        make_quake("d", depth_km=70.0, time_iso=""),
        make_quake("e", time_iso="n/a"),
        make_quake(None, 9.0),
    ]
    assert_rows(
        on_archive(strongest_per_band_day, *shallow, *others, k=2),
        [
            ("shallow", at(0).date(), 1, "B", 5.0),
            ("shallow", at(0).date(), 2, "b", 5.0),
            ("intermediate", at(7 * DAY).date(), 1, "d", 3.0),
        ],
    )


def test_model_features_impute_nulls_and_preserve_zeros(on_archive):
    zeros = make_quake(
        "z", 0.0, depth_km=300.0, gap=0.0, rms=0.0, nst=0, sig=0, tsunami=1
    )
    assert_rows(
        on_archive(
            model_features,
            make_quake(None, tsunami=None),
            zeros,
            make_quake(latitude=None),
        ),
        [
            (1, None, 3.0, 10.0, 180.0, 0.5, 5, 0, 10.0, 20.0, 0, "shallow"),
            (2, "z", 0.0, 300.0, 0.0, 0.0, 0, 0, 10.0, 20.0, 1, "deep"),
        ],
    )


def test_scaling_runs_after_imputation_and_zeroes_constant_features(on_archive):
    quakes = [
        make_quake(gap=170.0, nst=9),
        make_quake(gap=None, nst=1),
        make_quake(gap=190.0, nst=None),
    ]
    scaled_df = on_archive(feature_scaling, *quakes).select(
        "report_id", "z_gap", "z_nst", "z_rms"
    )
    assert_rows(
        scaled_df, [(1, -1.0, 1.0, 0.0), (2, 0.0, -1.0, 0.0), (3, 1.0, 0.0, 0.0)]
    )


def test_band_totals_and_magnitude_classes_use_inclusive_lower_bounds(on_archive):
    cases = [
        (2.49, 69.99),
        (2.5, 70.0),
        (4.0, 299.99),
        (5.0, 300.0),
        (6.0, 300.0),
        (7.0, 700.0),
    ]
    quakes = [
        make_quake(mag=mag, depth_km=depth) for mag, depth in [*cases, (None, 5.0)]
    ]
    enriched_df = on_archive(band_total_enrich, *quakes)
    assert collect_rows(
        enriched_df, "mag", "mag_class", "depth_band", "band_total"
    ) == [
        (2.49, "micro", "shallow", 1),
        (2.5, "minor", "intermediate", 2),
        (4.0, "light", "intermediate", 2),
        (5.0, "moderate", "deep", 3),
        (6.0, "strong", "deep", 3),
        (7.0, "major", "deep", 3),
    ]


def test_magnitude_binning_floors_decimal_value(on_archive):
    quakes = [make_quake(str(mag), mag) for mag in (2.3, 2.39, 2.39, -0.01, 4.6)]
    expected = [(-1, 1, 4, math.log10(4)), (23, 2, 3, math.log10(3)), (46, 1, 1, 0.0)]
    assert_rows(on_archive(seismicity.magnitude_frequency, *quakes), expected)


def test_b_value_fit_starts_at_lowest_modal_bin(on_archive):
    mags_by_network = {"aa": [1.0, *[2.05] * 9, 3.0], "tied": [1.0, 2.0], None: [4.0]}
    quakes = [
        make_quake(f"{net}{n}", mag, net=net)
        for net in mags_by_network
        for n, mag in enumerate(mags_by_network[net])
    ]
    assert_rows(
        on_archive(seismicity.b_value_by_network, *quakes),
        [
            ("aa", 2.0, 10, 2, 3.0, 1.0),
            ("tied", 1.0, 2, 2, 2 * math.log10(2), math.log10(2)),
            ("unknown", 4.0, 1, 1, None, None),
        ],
    )


def test_map_grid_floors_coordinates_and_handles_pole_and_antimeridian(on_archive):
    quakes = [
        make_quake("b", 4.0, latitude=-0.2, longitude=0.9, tsunami=1),
        make_quake("a", 4.0, latitude=-1.0, longitude=0.0, tsunami=None),
        make_quake("c", 1.0, latitude=-0.5, longitude=0.5),
        make_quake("pole", 2.0, latitude=90.0, longitude=180.0),
        make_quake("beyond", latitude=90.1),
    ]
    expected = [(-1, 0, 3, 4.0, 3.0, 1, "a"), (89, -180, 1, 2.0, 2.0, 0, "pole")]
    assert_rows(on_archive(seismicity.map_grid_density, *quakes), expected)


def test_versions_are_numbered_by_update_time_not_arrival_order(on_archive):
    versions = [(30, None), (10, 2.0), (20, 9.0), (20, 2.5), (None, 1.0)]
    quakes = [make_quake("a", mag, updated_ms=ms) for ms, mag in versions]
    history_df = on_archive(revisions.event_version_history, *quakes).drop(
        "depth_km", "status"
    )
    assert_rows(
        history_df,
        [
            ("a", 10, 1, 20, 2.0, None, None, 1),
            ("a", 20, 2, 30, 2.5, 2.0, 0.5, 2),
            ("a", 30, 3, None, None, 2.5, None, 1),
        ],
    )


def test_republish_audit_counts_event_in_each_reporting_network(on_archive):
    republished = [make_quake("a", updated_ms=ms) for ms in (1, 1, None, None)]
    audit_df = on_archive(
        revisions.republish_audit,
        *republished,
        make_quake("b"),
        make_quake("a", net=None),
        make_quake(None),
    )
    assert_rows(audit_df, [("aa", 5, 2, 3, 4, 2.5), ("unknown", 1, 1, 1, 1, 1.0)])


def test_completeness_distinguishes_null_empty_and_whitespace(on_archive):
    quakes = [
        make_quake(net=None, place=None),
        make_quake(net="unknown", place=""),
        make_quake(place=" "),
    ]
    counts_df = on_archive(completeness.field_completeness, *quakes)
    assert counts_df.count() == 44
    assert_rows(
        counts_df.filter("field IN ('net', 'place')"),
        [
            ("unknown", "net", 2, 1, 0),
            ("unknown", "place", 2, 1, 1),
            ("aa", "net", 1, 0, 0),
            ("aa", "place", 1, 0, 0),
        ],
    )


def test_network_volume_check_requires_more_than_500_reports(on_archive):
    invalid_quakes = [make_quake(net=None, mag=None, depth_km=None)]
    invalid_quakes += [make_quake(net=None, time_iso="2024-02-30T01:00:00")]
    quakes = [
        *[make_quake(net="big")] * 501,
        *[make_quake(net="edge")] * 500,
        *invalid_quakes,
    ]
    assert_rows(
        on_archive(
            completeness.network_validation_summary,
            *quakes,
            make_quake(event_type="blast"),
        ),
        [
            ("big", 501, 0, 0, 0, 4, 0, 100.0),
            ("edge", 500, 0, 0, 0, 3, 1, 75.0),
            ("unknown", 2, 1, 1, 1, 0, 4, 0.0),
        ],
    )


WINDOW_EVENTS = [
    make_quake(mag=2.38, minute=0, depth_km=1.0, tsunami=1),
    make_quake(mag=2.39, minute=5, depth_km=2.01),
    make_quake(mag=6.0, minute=25, depth_km=None, tsunami=None),
    make_quake(time_iso="n/a"),
]
EXPECTED_WINDOW_STATS = [
    ("shallow", at(-5), at(5), 1, 2.38, 2.38, 1.0, 1),
    ("shallow", at(0), at(10), 2, 2.39, 2.39, 1.51, 1),
    ("shallow", at(5), at(15), 1, 2.39, 2.39, 2.01, 0),
    ("deep", at(20), at(30), 1, 6.0, 6.0, None, None),
    ("deep", at(25), at(35), 1, 6.0, 6.0, None, None),
]


def test_window_stats_use_exclusive_end_and_round_half_up(on_archive):
    assert_rows(
        on_archive(windows.window_stats_backfill, *WINDOW_EVENTS), EXPECTED_WINDOW_STATS
    )


def test_stream_emits_only_windows_closed_by_watermark(on_topic):
    assert_rows(
        on_topic(stream_window_stats, *WINDOW_EVENTS), EXPECTED_WINDOW_STATS[:2]
    )


def test_lateness_is_measured_against_earlier_slots_only(spark, data_dir):
    first_slot = records(make_quake(minute=30), make_quake(minute=0), first=28)
    second_slot = records(
        *(make_quake(minute=minute) for minute in (15, 14, 10, 9)), first=30
    )
    append_input_rows(data_dir, EVENT_MESSAGES, first_slot + second_slot)
    assert_rows(
        windows.late_arrival_audit(spark, data_dir), [(at(0).date(), 6, 3, 2, 1)]
    )


def test_etl_stage_counts_reflect_messages_dropped_per_stage(on_topic):
    invalid_payloads = [
        b"junk",
        {},
        make_quake(event_type="Earthquake"),
        make_quake(mag="4.5"),
    ]
    valid_payloads = [
        make_quake("a"),
        make_quake("a"),
        make_quake("A"),
        make_quake(None),
    ]
    assert_rows(
        on_topic(topic.etl_stage_counts, *invalid_payloads, *valid_payloads),
        [(8, 7, 5, 4, 2)],
    )


def test_significance_labels_start_at_magnitudes_5_and_7(on_topic):
    payloads = [
        make_quake(mag=4.99, place="", time_iso="2024-03-10T00:00:00.123"),
        make_quake(mag=5, place=None, time_iso="n/a"),
        make_quake(mag=7.0, time_iso=None),
        {},
        b"junk",
    ]
    summaries_df = on_topic(topic.message_significance, *payloads)
    assert collect_rows(summaries_df, "offset_no", "place", "time_text", "mark") == [
        (0, "", "2024-03-10T00:00:00", ""),
        (1, "Unknown", "n/a", "SIGNIFICANT"),
        (2, "somewhere", "", "MAJOR EVENT"),
        (3, "Unknown", "", ""),
    ]


def test_topic_preview_parses_keys_and_quoted_numbers_and_saves_count(
    on_topic, warehouse
):
    payloads = [
        make_quake(mag="4.5", depth_km="deep"),
        b'{"mag": 1',
        {"x": {"mag": 9}, "depth_km": 2},
    ]
    assert_rows(
        on_topic(topic_preview, *payloads, output_dir=warehouse.root),
        [
            (0, 0, None, at(0), 4.5, "somewhere", None),
            (0, 1, "key1", at(SECOND), None, None, None),
            (0, 2, "key2", at(2 * SECOND), None, None, 2.0),
        ],
    )
    assert_rows(warehouse.report("topic", "message_count"), [(3,)])


def test_offset_gaps_are_detected_between_records_within_partition(spark, data_dir):
    records_with_gaps = (
        records(None, b"junk", first=3)
        + records({}, first=6)
        + records({}, first=120_000)
    )
    append_input_rows(
        data_dir,
        EVENT_MESSAGES,
        records_with_gaps + records({}, {}, first=5, partition=1),
    )
    assert_rows(
        topic.topic_offset_gaps(spark, data_dir),
        [
            (0, 5, 5, 1, at(4 * SECOND), at(6 * SECOND)),
            (0, 7, 119_999, 119_993, at(6 * SECOND), at(2000)),
        ],
    )


def test_alert_feed_publishes_first_occurrence_meeting_threshold_per_run(
    spark, data_dir
):
    polls = [
        make_poll(1, features(make_quake("a", 9.0)), "4.5_day", minute=5),
        make_poll(
            2,
            features(make_quake("a", 4.49), make_quake("a", 4.5), make_quake("a", 8.0)),
            "4.5_day",
            minute=0,
        ),
        make_poll(
            3,
            features(make_quake("a", 6.0), make_quake("b", 7.0), make_quake(None, 7.0)),
            "4.5_day",
            run_id=2,
        ),
        make_poll(4, features(make_quake("c", 5.0)), "all_hour"),
    ]
    append_input_rows(data_dir, FEED_POLLS, polls)
    published_df = alert_feed_publish(spark, data_dir)
    assert collect_rows(
        published_df, "run_id", "event_id", "poll_id", "mag", "alert_level"
    ) == [
        (1, "a", 2, 4.5, "green"),
        (2, "a", 3, 6.0, "orange"),
        (2, "b", 3, 7.0, "red"),
    ]


def test_waveform_requests_use_first_event_occurrence_for_each_station(spark, data_dir):
    first_features = features(
        make_quake("a", 2.5, time_ms=0),
        make_quake("a", 2.5, time_ms=-5),
        make_quake("weak", 2.49),
    )
    later_poll = make_poll(2, features(make_quake("a", 6.0)), "2.5_day", run_id=2)
    append_input_rows(
        data_dir, FEED_POLLS, [make_poll(1, first_features, "2.5_day"), later_poll]
    )
    append_input_rows(
        data_dir,
        STATIONS,
        [{"station_id": station, "network_code": "N"} for station in "XY"],
    )
    expected = [("a", station, f"a#{station}#-5", "N", -5, 2.5) for station in "XY"]
    assert_rows(waveforms.waveform_request_keys(spark, data_dir), expected)


def test_poll_health_distinguishes_failed_and_empty_polls(spark, data_dir):
    feed_features = features(
        make_quake("a"), make_quake("a"), make_quake("A"), make_quake(None)
    )
    append_input_rows(
        data_dir,
        FEED_POLLS,
        [
            make_poll(0, feed_features),
            make_poll(1, []),
            make_poll(59, "{}"),
            make_poll(60, None),
        ],
    )
    expected = [("all_hour", at(0), 3, 1, 1, 4, 2), ("all_hour", at(60), 1, 1, 0, 0, 0)]
    assert_rows(polling.feed_poll_health(spark, data_dir), expected)


def test_reconciliation_treats_null_version_as_oldest(data_dir, on_archive):
    feed_versions = {"new": 1, "same": 5, "behind": 6, "undated": 0, "void": None}
    feed_features = features(
        *(make_quake(event_id, updated_ms=ms) for event_id, ms in feed_versions.items())
    )
    append_input_rows(data_dir, FEED_POLLS, [make_poll(1, feed_features)])
    append_input_rows(
        data_dir, EVENT_MESSAGES, records(make_quake("same", updated_ms=5))
    )
    archive_versions = {
        "same": 4,
        "behind": 5,
        "undated": None,
        "void": None,
        "unlisted": 1,
    }
    archived_quakes = (
        make_quake(event_id, updated_ms=ms) for event_id, ms in archive_versions.items()
    )
    assert_rows(
        on_archive(polling.feed_catalog_reconcile, *archived_quakes),
        [
            ("new", "missing", 1, None),
            ("same", "current", 5, 5),
            ("behind", "outdated", 6, 5),
            ("undated", "outdated", 0, None),
            ("void", "current", None, None),
        ],
    )


def test_peak_uses_absolute_amplitude_and_breaks_ties_by_lowest_station_id(
    data_dir, on_archive
):
    readings = [
        make_reading(1, "a", station_id="Y", bhz=99.0),
        make_reading(2, "a", station_id="Y", bhz=7.0),
        make_reading(3, "a", station_id="X", bhz=None, bhe=-7.0),
        make_reading(4, "a", minute=2, station_id="X"),
        make_reading(5, "b", bhz=None),
    ]
    append_input_rows(data_dir, WAVEFORM_READINGS, readings)
    quakes = [
        make_quake("a", 4.0),
        make_quake("b", 5.0),
        make_quake("c", 7.0),
        make_quake("weak", 3.99),
    ]
    assert_rows(
        on_archive(waveforms.alert_waveform_peaks, *quakes),
        [
            ("a", 4.0, "green", 3, 2, 7.0, "X"),
            ("b", 5.0, "yellow", 1, 1, None, None),
            ("c", 7.0, "red", 0, 0, None, None),
        ],
    )


def test_station_quality_ignores_nulls_and_superseded_readings(spark, data_dir):
    readings = [
        make_reading(1, "a", snr=99.0, gaps_count=9),
        make_reading(2, "a", snr=2.0, gaps_count=1),
        make_reading(3, "a", minute=2, snr=5.0, completeness_pct=80.0),
        make_reading(4, "b", minute=DAY - 1),
        make_reading(5, "b", minute=DAY, station_id="st1"),
    ]
    append_input_rows(data_dir, WAVEFORM_READINGS, readings)
    append_input_rows(data_dir, STATIONS, [{"station_id": "ST1"}])
    assert_rows(
        waveforms.station_quality_daily(spark, data_dir),
        [
            ("ST1", at(0).date(), True, 3, 2, 3.5, 80.0, 1),
            ("st1", at(DAY).date(), False, 1, 1, None, None, None),
        ],
    )


def test_error_profile_uses_latest_prediction_per_event(spark, data_dir):
    columns = ("event_id", "predicted_at", "actual_mag", "predicted_mag", "depth_km")
    scores = [
        ("a", at(1), 4.0, 7.0, 70.0),
        ("a", at(0), 4.0, 0.0, 70.0),
        ("b", at(0), 4.5, 9.0, 80.0),
        ("b", at(0), 4.5, 0.5, 80.0),
        ("c", at(0), 1.0, 1.0, 5.0),
        ("c", at(1), 1.0, None, 5.0),
    ]
    rows = [dict(zip(columns, score), score_id=n) for n, score in enumerate(scores)]
    append_input_rows(data_dir, SCORING_LOG, rows)
    expected = [("intermediate", "light", 2, -0.5, 3.5, math.sqrt(12.5), 4.0)]
    assert_rows(prediction_error_profile(spark, data_dir), expected)
