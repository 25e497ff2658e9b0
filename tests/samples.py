"""Builders for test input rows. All events, places and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.operators.small_tables import create_local_df
from tremorlake.schemas import MESSAGE_FIELDS, column_names
from tremorlake.sources.inputs import (
    EVENT_MESSAGES,
    FEED_POLLS,
    QUAKE_REPORTS,
    SCORING_LOG,
    STATIONS,
    WAVEFORM_READINGS,
    ZONE_ANCHORS,
)

APPEND_ONLY_TABLES = (
    QUAKE_REPORTS,
    EVENT_MESSAGES,
    FEED_POLLS,
    WAVEFORM_READINGS,
    SCORING_LOG,
)
ALL_TABLES = (*APPEND_ONLY_TABLES, STATIONS, ZONE_ANCHORS)

# Daylight saving time starts on this date in the test session's time zone.
START_TIME = datetime(2024, 3, 10)
# Latitude, longitude and depth of eight seismic belts.
SEISMIC_BELTS = (
    (55, -150, 20),
    (35, -115, 8),
    (-25, -70, 110),
    (38, 25, 12),
    (36, 140, 45),
    (-6, 120, 200),
    (-20, 165, 550),
    (-55, -25, 30),
)
# Start above the sample tables' IDs so both datasets can share a directory without collisions.
_FIRST_ID = 10**12
_EDGE_CASE_VALUES = {
    "event_id": [None, "", "EV1", " ev1", "év#1"],
    "mag": [None, -0.01, 0.0, 2.3, 2.5, 4.0, 4.5, 5.0, 6.0, 7.0, 2.385, 9.1],
    "depth_km": [None, -2.0, 0.0, 69.99, 70.0, 300.0],
    "latitude": [None, 90.0, -90.0, -0.2, 135.5],
    "longitude": [None, 180.0, -180.0, 200.0],
    "time_iso": [
        *(None, "", "n/a", "2024-02-30T10:15:00", "2024-03-10", "1906-04-18T13:12:21"),
        *(f"2024-03-10T02:30:{seconds}" for seconds in ("00.5", "00.", "00Z", "60")),
    ],
    "ingested_at": [None, "", "soon", "2024-03-10 10:00:00"],
    "time_ms": [None, 0],
    "net": [None, "", "unknown", "AA", "aa "],
    "event_type": [None, "Earthquake", "earthquake ", "quarry blast"],
    "place": [None, "", 'Ōsumi "north"\r\nridge \\ 地震 🌋', "x" * 3000],
    **{
        name: [None]
        for name in ("updated_ms", "gap", "rms", "nst", "sig", "tsunami", "status")
    },
}
MALFORMED_PAYLOADS = (
    None,
    b"",
    b"   ",
    b"null",
    b"42",
    b"gateway timeout",
    b'[{"event_id": "listed"}]',
    b'{"event_id": "cut", "mag": 4.2',
    b'{"event_id": "cut", "place": "nor',
    b'{"event_id": "tail"} junk',
    b'{"event_id": "twice"}{"event_id": "twice"}',
    b'{"event_id": "closed"}}',
    b'{"event_id": "escaped"}],"z":[1',
    b'{"event_id": "forged"}],"complete":true}',
    b'1],"values":[{"event_id": "restarted"}',
    b"{'event_id': 'quoted'}",
)


def at(minutes: float) -> datetime:
    """Return `START_TIME` plus `minutes` as a naive UTC datetime."""
    return START_TIME + timedelta(minutes=minutes)


def epoch_millis_at(minutes: float) -> int:
    return round(at(minutes).replace(tzinfo=UTC).timestamp() * 1000)


def make_quake(event_id="ev", mag=3.0, minute=0, **overrides) -> dict:
    """Build a typical earthquake message with all 22 fields."""
    defaults = {
        "event_id": event_id,
        "mag": mag,
        "place": "somewhere",
        "time_ms": epoch_millis_at(minute),
        "time_iso": at(minute).isoformat(),
        "updated_ms": epoch_millis_at(minute + 1),
        "longitude": 20.0,
        "latitude": 10.0,
        "depth_km": 10.0,
        "net": "aa",
        "event_type": "earthquake",
        "tsunami": 0,
        "status": "automatic",
        "ingested_at": at(minute + 2).isoformat(),
    }
    return dict.fromkeys(MESSAGE_FIELDS) | defaults | overrides


def reports(*messages: dict, first: int = 1) -> list[dict]:
    """Build archive rows with sequential report IDs starting at `first`."""
    return [
        {"report_id": report_id, **message}
        for report_id, message in enumerate(messages, first)
    ]


def records(
    *payloads: dict | bytes | None, first: int = 0, partition: int = 0
) -> list[dict]:
    """Build topic records with consecutive offsets and timestamps one second apart."""
    return [
        {
            "offset_no": offset,
            "partition_no": partition,
            "topic": "events",
            "msg_key": f"key{offset}".encode() if offset % 5 else None,
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
            "sent_at": START_TIME + timedelta(seconds=offset),
            "timestamp_type": 0,
        }
        for offset, payload in enumerate(payloads, first)
    ]


def feature(message: dict) -> dict:
    """Build the GeoJSON feature that a poller would convert into `message`."""
    property_names = dict(
        time_ms="time", updated_ms="updated", mag_type="magType", event_type="type"
    )
    coordinates = [message["longitude"], message["latitude"], message["depth_km"]]
    return {
        "id": message["event_id"],
        "properties": {
            property_names.get(name, name): value for name, value in message.items()
        },
        "geometry": {"type": "Point", "coordinates": coordinates},
    }


def make_poll(
    poll_id: int, body: list | str | None, feed="all_hour", run_id=1, minute=None
) -> dict:
    """Build a feed poll row from a list of features or a raw response body."""
    return {
        "poll_id": poll_id,
        "run_id": run_id,
        "feed": feed,
        "fetched_at": at(poll_id if minute is None else minute),
        "http_status": 200,
        "body": json.dumps({"features": body}) if isinstance(body, list) else body,
    }


def make_reading(reading_id: int, event_id="ev", minute=1, **overrides) -> dict:
    defaults = {
        "station_id": "ST1",
        "timestamp_ms": epoch_millis_at(minute),
        "received_at": at(minute + 1),
    }
    return {
        "reading_id": reading_id,
        "event_id": event_id,
        "bhz": 1.5,
        **defaults,
        **overrides,
    }


def make_input_df(spark, table, rows: list[dict]):
    """Create a DataFrame with the input table's schema. Missing fields default to null."""
    columns = column_names(table.schema)
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in rows], table.schema
    )


def append_input_rows(data_dir, table, rows: list[dict]) -> None:
    """Append rows to an input table under `data_dir` as a new Parquet file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(table.schema))
    )
    pq.write_table(
        arrow_table, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def _random_belt_quake(rng: random.Random, event_id: str, minute: int) -> dict:
    latitude, longitude, depth = rng.choice(SEISMIC_BELTS)
    mag = round(min(1 + rng.expovariate(0.6), 8.5), 2)
    return make_quake(
        event_id,
        mag,
        minute,
        latitude=round(rng.gauss(latitude, 2), 3),
        longitude=round(rng.gauss(longitude, 2), 3),
        depth_km=round(rng.gauss(depth, 3), 2),
        net=rng.choice(["aa", "aa", "bb", "cc"]),
        gap=round(rng.uniform(200, 300) / mag, 1),
        rms=round(rng.random(), 2),
        nst=round(12 * mag + rng.uniform(0, 8)),
        sig=round(15 * mag * mag),
        tsunami=int(mag > 6),
        ingested_at=at(
            minute + rng.choice([-1, 2, 15, 16, 5000]) + rng.random()
        ).isoformat(),
    )


def edge_case_messages(num_events: int, minute_range: range, seed: int) -> list[dict]:
    """Generate shuffled messages for seismic belt events, with duplicates, revisions and edge cases."""
    rng = random.Random(seed)
    originals = [
        _random_belt_quake(rng, f"ev{n}", rng.choice(minute_range))
        for n in range(num_events)
    ]
    revisions = [
        dict(
            original,
            mag=round(original["mag"] + 0.3, 2),
            updated_ms=original["updated_ms"] + rng.choice([0, 9]),
        )
        for original in rng.choices(originals, k=num_events // 3)
    ]
    edge_cases = [
        rng.choice(originals) | {name: value}
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    messages = [
        *originals,
        *revisions,
        *edge_cases,
        *rng.choices(originals, k=num_events // 2),
    ]
    return rng.sample(messages, len(messages))


def _edge_case_records() -> list[dict]:
    schema_edge_cases = [
        make_quake("text", "4.5", depth_km="deep"),
        make_quake("fraction", 5, nst=5.0, updated_ms=7.0),
        make_quake("overflow", 6.5, sig=2**31, time_ms=2**63),
        make_quake(
            "nested",
            4.4,
            extra={"mag": 9.9, "place": "inner", "more": [1, {"depth_km": 1}]},
        ),
        {"MAG": 7.5, "event_type": "earthquake"},
        {},
        json.dumps(
            make_quake("spread", 7.2, place="Ōsumi"), indent=2, ensure_ascii=False
        ).encode(),
    ]
    messages = edge_case_messages(120, range(-60, 400), seed=2)
    return [
        *records(*messages[:100], partition=90),
        *records(*messages[100:], first=30, partition=91),
        *records(*MALFORMED_PAYLOADS, first=105, partition=90),
        *records(*schema_edge_cases, first=200_000, partition=90),
    ]


def _edge_case_polls() -> list[dict]:
    rng = random.Random(3)
    features = [
        feature(message) for message in edge_case_messages(60, range(300), seed=3)
    ]
    incomplete_features = [
        {"id": "bare"},
        {"id": "void", "properties": None, "geometry": None},
        {
            "id": "flat",
            "properties": {"mag": 5, "time": 1500},
            "geometry": {"coordinates": [1, 2]},
        },
        {},
        None,
    ]
    invalid_bodies = [
        None,
        "",
        "bad gateway",
        '{"features": [{"id": "cut"}',
        '{"features": null}',
        "{}",
    ]
    bodies = [
        *(rng.choices(features, k=25) for _ in range(24)),
        *[incomplete_features] * 4,
        [],
        *invalid_bodies,
    ]
    feeds = ("all_month", "all_hour", "4.5_day", "2.5_day")
    return [
        make_poll(
            _FIRST_ID + n, body, feeds[n % 4], _FIRST_ID + n % 3, minute=n // 2 * 7.0001
        )
        for n, body in enumerate(bodies)
    ]


def _edge_case_readings(alerts: list[dict]) -> list[dict]:
    rng = random.Random(4)
    rows = [
        make_reading(
            _FIRST_ID + n,
            event["event_id"],
            station_id=rng.choice(["ST1", "ST2", "st1", None]),
            timestamp_ms=(event["time_ms"] or 0)
            + rng.choice([-1, 0, 9000, 1_800_000, 1_800_001]),
            received_at=at(rng.randrange(3)),
            **{
                name: rng.choice([None, -7.5, 2.0, 7.5])
                for name in ("bhz", "bhn", "bhe", "snr")
            },
            gaps_count=rng.choice([None, 0, 3]),
        )
        for n, event in enumerate(rng.choices(alerts, k=400))
    ]
    retention_cutoff = (7 - 180) * 24 * 60
    boundary_rows = [
        make_reading(-1, minute=retention_cutoff),
        make_reading(
            -2, timestamp_ms=epoch_millis_at(retention_cutoff) - 1, station_id="RETIRED"
        ),
        make_reading(-3, timestamp_ms=None),
    ]
    return [*rows, *rows[:20], *boundary_rows]


def _edge_case_scores() -> list[dict]:
    rng = random.Random(5)
    scores = [
        {
            "model_tag": rng.choice(["first", "second"]),
            "event_id": rng.choice([None, *(f"old{n}" for n in range(30))]),
            "actual_mag": rng.choice([None, 1.5, 2.5, 4.0, 7.0]),
            "predicted_mag": rng.choice([None, 1.4, 2.75, 4.0, 6.5]),
            "depth_km": rng.choice([None, 5.0, 70.0, 300.0]),
        }
        for _ in range(100)
    ]
    scores += [{"model_tag": "flat", "actual_mag": 0.1, "predicted_mag": 0.3}] * 3
    scores += [{"model_tag": "silent", "actual_mag": 2.0}]
    return [
        {"score_id": _FIRST_ID + n, "predicted_at": at(rng.randrange(3)), **score}
        for n, score in enumerate(scores)
    ]


@cache
def odd_tables() -> dict:
    """Return the edge-case rows for every input table, keyed by table."""
    archived_messages = edge_case_messages(500, range(-50 * 24 * 60, 0), seed=1)
    strong_quakes = [
        m
        for m in edge_case_messages(120, range(-60, 400), seed=2)
        if (m["mag"] or 0) > 3.5
    ]
    anchors = [(n, *map(float, belt), 3.0) for n, belt in enumerate(SEISMIC_BELTS)]
    # Add a duplicate anchor that ties with the original for every row, and one far from all rows.
    anchors += [(8, *anchors[0][1:]), (9, 0.0, 0.0, 5000.0, 3.0)]
    return {
        QUAKE_REPORTS: reports(*archived_messages, first=_FIRST_ID),
        EVENT_MESSAGES: _edge_case_records(),
        FEED_POLLS: _edge_case_polls(),
        WAVEFORM_READINGS: _edge_case_readings(strong_quakes),
        SCORING_LOG: _edge_case_scores(),
        STATIONS: [
            {"station_id": name, "network_code": "NET"} for name in ("ST1", "ST2")
        ],
        ZONE_ANCHORS: [
            dict(zip(column_names(ZONE_ANCHORS.schema), row)) for row in anchors[::-1]
        ],
    }
