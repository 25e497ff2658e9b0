"""Tests for message and feed parsing, the Kafka and Cassandra connectors, and shared storage."""

import json
import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows, collect_rows
from tests.samples import (
    MALFORMED_PAYLOADS,
    START_TIME,
    append_input_rows,
    feature,
    make_input_df,
    make_poll,
    make_quake,
    records,
)
from tremorlake.jobs.publish import publish_events
from tremorlake.operators.small_tables import create_local_df
from tremorlake.schemas import MESSAGE_FIELDS, column_names
from tremorlake.session import session_settings
from tremorlake.sources.cassandra import CassandraKeyspace
from tremorlake.sources.datasets import DAILY_TOTALS, EVENTS, PREDICTIONS
from tremorlake.sources.feeds import (
    explode_feed_features,
    parse_polls,
    read_saved_polls,
)
from tremorlake.sources.inputs import EVENT_MESSAGES, FEED_POLLS
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.messages import decode_records
from tremorlake.sources.storage import make_unique_path, shared_root
from tremorlake.streaming.runtime import BACKLOG, await_all_queries, start

# The broker address is a placeholder; no test connects to it.
KAFKA_SETTINGS = {
    "spark.tremorlake.kafka.servers": "broker.invalid:9092",
    "spark.tremorlake.kafka.topic.events": "quakes",
    "spark.tremorlake.kafka.partitions.events": "2",
    "spark.tremorlake.kafka.option.startingOffsets": "latest",
    "spark.tremorlake.kafka.stream.maxOffsetsPerTrigger": "9",
}
KAFKA_COLUMNS = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def test_malformed_payloads_decode_to_null_fields(spark):
    decoded_df = decode_records(
        make_input_df(spark, EVENT_MESSAGES, records(*MALFORMED_PAYLOADS, {}))
    )
    nulls = [None] * len(MESSAGE_FIELDS)
    expected = [(False, *nulls)] * len(MALFORMED_PAYLOADS) + [(True, *nulls)]
    assert_rows(decoded_df.select("well_formed", *MESSAGE_FIELDS), expected)


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def generate_corrupted_copies(text):
    """Yield copies of the text truncated at either or both ends, or with random character edits."""
    rng = random.Random(0)
    for start in [0, *(pos for pos, char in enumerate(text) if char in '{["')]:
        yield from (text[start:end] for end in range(start, len(text) + 1))
    for _ in range(20_000):
        mutated = text
        for pos in rng.sample(range(len(text)), rng.choice([1, 2])):
            inserted = rng.choice(["", "'", "''", *'{}[]",:\\ \n0-.ex'])
            mutated = mutated[:pos] + inserted + mutated[pos + rng.choice([0, 1]) :]
        yield mutated


def test_well_formed_flag_matches_reference_json_parser(spark):
    message = dict(
        event_id="a", x={"mag": [1, {}], "y": "z"}, place='é"', mag=-1.5, nst=7
    )
    texts = list(generate_corrupted_copies(json.dumps(message)))
    topic_df = make_input_df(
        spark, EVENT_MESSAGES, records(*(text.encode() for text in texts))
    )
    results = collect_rows(
        decode_records(topic_df.repartition(4)), "offset_no", "well_formed"
    )
    assert [
        texts[offset]
        for offset, well_formed in results
        if well_formed != is_json_object(texts[offset])
    ] == []


def test_poll_feature_counts_match_reference_json_parser(spark):
    input_features = [{"id": "a", "properties": {"mag": 1, "place": "b"}}]
    input_features += [{"geometry": {"coordinates": [1]}}]
    texts = list(
        generate_corrupted_copies(json.dumps({"features": input_features, "bbox": [0]}))
    )
    polls_df = make_input_df(
        spark, FEED_POLLS, [make_poll(*id_and_text) for id_and_text in enumerate(texts)]
    )
    parsed_df = parse_polls(polls_df.repartition(4))
    actual_sizes = dict(
        collect_rows(parsed_df.selectExpr("poll_id", "array_size(features) AS size"))
    )
    expected_features = [
        is_json_object(text) and json.loads(text).get("features") for text in texts
    ]
    expected_sizes = [
        len(value) if isinstance(value, list) else None for value in expected_features
    ]
    assert [
        text
        for poll_id, text in enumerate(texts)
        if actual_sizes[poll_id] != expected_sizes[poll_id]
    ] == []


def test_numeric_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        {"mag": mag, "nst": nst, "event_id": event_id}
        for event_id, mag, nst in [
            ("text", "4.5", 3),
            ("fraction", 4, 5.0),
            ("overflow", 1e0, 2**31),
            ("object", {"event_id": "inner"}, [1]),
            ("words", "NaN", True),
        ]
    ]
    decoded_df = decode_records(
        make_input_df(spark, EVENT_MESSAGES, records(*payloads))
    )
    assert collect_rows(decoded_df.filter("well_formed"), "event_id", "mag", "nst") == [
        ("fraction", 4.0, None),
        ("object", None, None),
        ("overflow", 1.0, None),
        ("text", None, 3),
        ("words", None, None),
    ]


def test_invalid_array_element_does_not_drop_other_features(spark):
    input_features = [
        feature(make_quake("a", "4.5")),
        17,
        feature(make_quake("b", 2.0)),
    ]
    features_df = explode_feed_features(
        make_input_df(spark, FEED_POLLS, [make_poll(1, input_features)])
    )
    expected = [(1, "a", None, 10.0), (2, None, None, None), (3, "b", 2.0, 10.0)]
    assert (
        collect_rows(features_df, "feature_no", "event_id", "mag", "depth_km")
        == expected
    )


def test_saved_documents_are_read_as_polls(spark, tmp_path):
    (tmp_path / "1.geojson").write_text(
        json.dumps({"features": [feature(make_quake("a"))]}, indent=1)
    )
    (tmp_path / "2.geojson").write_text("bad gateway")
    polls_df = read_saved_polls(spark, str(tmp_path), "all_hour", run_id=7)
    assert polls_df.dtypes == make_input_df(spark, FEED_POLLS, []).dtypes
    assert collect_rows(
        explode_feed_features(polls_df), "run_id", "feed", "event_id"
    ) == [(7, "all_hour", "a")]


def test_kafka_topics_are_configured_from_session_settings(spark):
    assert KafkaTopic.configured(spark, "events") is None
    with session_settings(spark, KAFKA_SETTINGS):
        topic = KafkaTopic.configured(spark, "events")
        assert KafkaTopic.configured(spark, "alerts") is None
    batch_options = topic.batch_options()
    stream_options = topic.stream_options()
    assert batch_options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert (batch_options["subscribe"], batch_options["failOnDataLoss"]) == (
        "quakes",
        "false",
    )
    assert (batch_options["startingOffsets"], stream_options["startingOffsets"]) == (
        "earliest",
        "latest",
    )
    assert set(stream_options) - set(batch_options) - set(topic.write_options()) == {
        "maxOffsetsPerTrigger"
    }
    resume_offsets = json.loads(topic.batch_options({1: 41})["startingOffsets"])
    assert resume_offsets == {"quakes": {"0": -2, "1": 42}}


def stream_with_missing_file(spark, data_dir, warehouse, table, rows):
    """Run a stream whose input file is deleted after it is listed but before it is read."""
    append_input_rows(data_dir, table, rows)

    def delete_file_and_collect(batch_df, _):
        next(Path(table.path(data_dir)).iterdir()).unlink()
        batch_df.collect()

    writer = table.stream(spark, data_dir).writeStream
    await_all_queries(
        start(
            writer.foreachBatch(delete_file_and_collect), warehouse, table.name, BACKLOG
        )
    )


def test_only_topic_stream_ignores_missing_files(spark, data_dir, warehouse):
    stream_with_missing_file(
        spark, data_dir, warehouse, EVENT_MESSAGES, records(make_quake())
    )
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        stream_with_missing_file(
            spark, data_dir, warehouse, FEED_POLLS, [make_poll(1, [])]
        )


@pytest.fixture
def topic_folder(monkeypatch, tmp_path):
    """Stub the configured Kafka topic with a Parquet directory and return its path."""
    topic_dir = str(tmp_path / "topic")
    stub_options = {"option.path": topic_dir}
    topic = KafkaTopic(
        "broker.invalid:9092", "quakes", stub_options, connector="parquet"
    )
    monkeypatch.setattr(KafkaTopic, "configured", lambda *_: topic)
    return topic_dir


def test_kafka_records_match_message_table_schema(spark, topic_folder):
    kafka_df = create_local_df(
        spark, [(b"k", b"{}", "quakes", 3, 17, START_TIME, 0)], KAFKA_COLUMNS
    )
    kafka_df.write.parquet(topic_folder)
    batch_df = EVENT_MESSAGES.read(spark, "unused")
    with session_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        stream_df = EVENT_MESSAGES.stream(spark, "unused")
    assert stream_df.isStreaming
    assert (
        batch_df.dtypes
        == stream_df.dtypes
        == make_input_df(spark, EVENT_MESSAGES, []).dtypes
    )
    assert_rows(batch_df, [(17, 3, "quakes", b"k", b"{}", START_TIME, 0)])


def test_messages_are_published_to_configured_topic(spark, warehouse, topic_folder):
    publish_events(
        make_input_df(spark, FEED_POLLS, [make_poll(2, [feature(make_quake("é"))])]),
        warehouse,
    )
    [(key, value)] = collect_rows(spark.read.parquet(topic_folder), "key", "value")
    assert (key.decode(), json.loads(value)) == ("é", make_quake("é"))


def test_cassandra_primary_key_and_clustering_order_match_warehouse(spark):
    with session_settings(spark, {"spark.tremorlake.cassandra.keyspace": "quakes"}):
        keyspace = CassandraKeyspace.configured(spark)
    statement = keyspace.create_statement(EVENTS)
    assert statement.startswith(
        "CREATE TABLE IF NOT EXISTS quakes.events (depth_band text, "
    )
    assert statement.endswith(
        "PRIMARY KEY ((depth_band, event_date), mag, event_id)) "
        "WITH CLUSTERING ORDER BY (mag DESC, event_id ASC);"
    )
    assert keyspace.create_statement(PREDICTIONS).endswith("PRIMARY KEY ((event_id)));")


def test_upserts_into_serving_tables_are_mirrored_to_cassandra(
    spark, warehouse, monkeypatch, tmp_path
):
    stub_options = {"path": str(tmp_path / "mirror")}
    keyspace = CassandraKeyspace(
        "quakes", (DAILY_TOTALS.name,), stub_options, connector="parquet"
    )
    monkeypatch.setattr(CassandraKeyspace, "configured", lambda _: keyspace)
    totals = [(date(2024, 3, 1), "deep", count, 4.0, 1) for count in (1, 2)]
    totals_df = create_local_df(spark, totals, DAILY_TOTALS.schema)
    warehouse.table(DAILY_TOTALS).upsert(totals_df)
    warehouse.table(replace(DAILY_TOTALS, name="not_served")).upsert(totals_df)
    mirrored_df = keyspace.read(spark, DAILY_TOTALS)
    assert mirrored_df.columns == column_names(DAILY_TOTALS.schema)
    assert_rows(mirrored_df, totals[1:])


def session_stub(master, checkpoint_dir):
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = session_stub("yarn", "hdfs:///shared/")
    first_path = make_unique_path(cluster_session, "stage")
    second_path = make_unique_path(cluster_session, "stage")
    assert (
        first_path.startswith("hdfs:///shared/tremorlake/stage-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session_stub(master, None))
