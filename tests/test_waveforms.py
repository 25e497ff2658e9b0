"""Tests for the waveform topic round trip, store keys and magnitude estimation from amplitudes."""

import numpy as np
import pandas as pd

from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.samples import (
    MALFORMED_PAYLOADS,
    at,
    append_input_rows,
    make_input_df,
    make_quake,
    make_reading,
    reports,
)
from tremorlake.jobs.waveform_store import waveform_expiry, waveform_store_load
from tremorlake.ml.calibration import CALIBRATIONS, waveform_magnitude
from tremorlake.operators.small_tables import create_local_df
from tremorlake.sources.datasets import WAVEFORMS
from tremorlake.sources.inputs import QUAKE_REPORTS, STATIONS, WAVEFORM_READINGS
from tremorlake.streaming import waveform_topic
from tremorlake.streaming.runtime import BACKLOG, await_all_queries


def test_topic_round_trip_is_lossless_and_tolerates_malformed_messages(
    spark, warehouse
):
    edge_values = dict(
        bhz=5e-324, bhn=0.1 + 0.2, bhe=-1e308, units=" ", network_code="", gaps_count=-1
    )
    edge_reading = make_reading(
        2**62 + 1, ' é"\n🌋 ', received_at=at(0).replace(microsecond=1), **edge_values
    )
    readings_df = make_input_df(
        spark, WAVEFORM_READINGS, [edge_reading, make_reading(2, None)]
    )
    outbox = waveform_topic.WAVEFORM_OUTBOX
    malformed_df = create_local_df(
        spark, [(None, payload) for payload in MALFORMED_PAYLOADS], outbox.schema
    )
    warehouse.overwrite(
        outbox, waveform_topic.encode_readings(readings_df).union(malformed_df)
    )

    messages_df = waveform_topic.read_waveform_stream(warehouse)
    await_all_queries(waveform_topic.start_ingest(messages_df, warehouse, 0, BACKLOG))
    reconciled_df = waveform_topic.reconcile_readings(warehouse, 0)
    assert collect_rows(reconciled_df, *readings_df.columns) == collect_rows(
        readings_df
    )
    expected = [(edge_reading["event_id"], "stored"), (None, "incomplete")]
    assert collect_rows(reconciled_df, "msg_key", "outcome") == expected
    assert collect_rows(warehouse.table(WAVEFORMS).read(), "meta.units") == [(" ",)]


def test_store_keeps_distinct_records_on_row_key_collision(spark, data_dir, warehouse):
    readings = [
        make_reading(1, "a#b", station_id="c", bhz=1.0),
        make_reading(2, "a", station_id="b#c"),
    ]
    append_input_rows(data_dir, WAVEFORM_READINGS, readings)
    assert collect_rows(
        waveform_store_load(spark, data_dir, warehouse.root), "bhz"
    ) == [(1.5,)]
    expiry_df = waveform_expiry(spark, data_dir, warehouse.root)
    assert collect_rows(expiry_df, "station_id", "kept_rows") == [("b#c", 1), ("c", 1)]


def to_unit_vectors(latitude, longitude):
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.c_[
        np.cos(lat_rad) * np.cos(lon_rad),
        np.cos(lat_rad) * np.sin(lon_rad),
        np.sin(lat_rad),
    ]


def test_magnitudes_match_numpy_least_squares(spark, sample_root, warehouse):
    sample_dir = str(sample_root / "sf0.01")
    tables = QUAKE_REPORTS, WAVEFORM_READINGS, STATIONS
    archive, readings, stations = (
        pd.read_parquet(table.path(sample_dir)) for table in tables
    )
    valid_quake_filter = (
        "event_type == 'earthquake' and abs(latitude) <= 90 and abs(longitude) <= 180"
    )
    events = brute_force.current(archive).query(valid_quake_filter).dropna(subset="mag")
    key_cols = ["event_id", "station_id", "timestamp_ms"]
    latest_readings = readings.dropna(subset=key_cols).sort_values(
        ["received_at", "reading_id"]
    )
    latest_readings = latest_readings.drop_duplicates(key_cols, keep="last").set_index(
        key_cols[:2]
    )
    peaks = (
        latest_readings[["bhz", "bhn", "bhe"]]
        .abs()
        .max(axis=1)
        .groupby(key_cols[:2])
        .max()
        .rename("peak")
    )
    pairs = (
        peaks[peaks > 0].reset_index().merge(events).merge(stations, on="station_id")
    )

    expected_calibrations = []
    for station, station_rows in pairs.groupby("station_id"):
        station_vectors = to_unit_vectors(
            station_rows.latitude_y, station_rows.longitude_y
        )
        chords = np.linalg.norm(
            to_unit_vectors(station_rows.latitude_x, station_rows.longitude_x)
            - station_vectors,
            axis=1,
        )
        distances = np.maximum(2 * 6371 * np.arcsin(chords / 2), 1)
        design_matrix = np.c_[
            np.ones(len(station_rows)), np.log10(station_rows.peak), np.log10(distances)
        ]
        coefficients, *_ = np.linalg.lstsq(design_matrix, station_rows.mag)
        pairs.loc[station_rows.index, "fitted"] = design_matrix @ coefficients
        expected_calibrations.append((station, *coefficients, len(station_rows)))
    expected = (
        pairs.groupby(["event_id", "mag"]).fitted.agg(["size", "mean"]).reset_index()
    )
    assert_rows(
        waveform_magnitude(spark, sample_dir, warehouse.root),
        expected.itertuples(index=False),
    )
    assert_rows(warehouse.read(CALIBRATIONS), expected_calibrations)


def test_stations_without_unique_fit_are_excluded(spark, data_dir):
    quakes = [
        make_quake(str(n), n + 2.0, latitude=0.0, longitude=10.0**n / 10)
        for n in range(3)
    ]
    peaks = {
        "good": [1, 10, 1000],
        "flat": [0.1] * 3,
        "in step": [1, 10, 100],
        "few": [1, 5, 0],
    }
    readings = [
        make_reading(0, str(n), station_id=station, bhz=float(peak))
        for station in peaks
        for n, peak in enumerate(peaks[station])
    ]
    append_input_rows(data_dir, QUAKE_REPORTS, reports(*quakes))
    append_input_rows(data_dir, WAVEFORM_READINGS, readings)
    append_input_rows(
        data_dir,
        STATIONS,
        [dict(station_id=station, latitude=0, longitude=0) for station in peaks],
    )
    assert_rows(
        waveform_magnitude(spark, data_dir),
        [(str(n), n + 2, 1, n + 2) for n in range(3)],
    )
