"""Read and write Kafka topics using the `event_messages` table schema.

Requires Spark's Kafka connector on the classpath. With these session settings, jobs read the event
topic from Kafka instead of the data directory, and publishers also send their output to Kafka:

    spark.tremorlake.kafka.servers            the bootstrap servers
    spark.tremorlake.kafka.topic.<role>       the topic for 'events', 'alerts' or 'waveforms'
    spark.tremorlake.kafka.partitions.<role>  the partition count, which lets the incremental ETL
                                              resume each partition from its saved offset
    spark.tremorlake.kafka.option.<name>      a connector option for all reads and writes
    spark.tremorlake.kafka.stream.<name>      a streaming read option; likewise `batch` and `write`
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_SETTINGS_PREFIX = "spark.tremorlake.kafka."
# Cap the records per task, so that large topic partitions are split and read in parallel.
_RECORDS_PER_TASK = 500_000


def _extract_prefixed_settings(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key[len(prefix) :]: value
        for key, value in settings.items()
        if key.startswith(prefix)
    }


def _from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.selectExpr(
        "offset AS offset_no",
        "bigint(partition) AS partition_no",
        "topic",
        "key AS msg_key",
        "value AS payload",
        "timestamp AS sent_at",
        "timestampType AS timestamp_type",
    )


def _to_kafka_columns(records: DataFrame) -> DataFrame:
    return records.selectExpr("msg_key AS key", "payload AS value")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` keys follow the session settings, e.g. `option.<name>`."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 0
    connector: str = "kafka"

    @classmethod
    def configured(cls, spark: SparkSession, role: str) -> Self | None:
        """Return the topic configured in the session for `role`, or None if unset."""
        name = spark.conf.get(f"{_SETTINGS_PREFIX}topic.{role}", None)
        if not name:
            return None
        settings = _extract_prefixed_settings(_SETTINGS_PREFIX, spark.conf.getAll)
        return cls(
            settings["servers"],
            name,
            settings,
            int(settings.get(f"partitions.{role}", 0)),
        )

    def batch_options(
        self, consumed_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Return batch read options, overriding any `startingOffsets` to avoid skipping records."""
        starting_offsets = "earliest"
        if consumed_offsets and self.partitions:
            # The connector requires an offset for every partition; -2 means earliest.
            offsets = dict.fromkeys(range(self.partitions), -2)
            offsets |= {
                partition: offset + 1 for partition, offset in consumed_offsets.items()
            }
            starting_offsets = json.dumps({self.name: offsets})
        return self._read_options("batch") | {"startingOffsets": starting_offsets}

    def stream_options(self) -> dict[str, str]:
        """Return streaming read options. `startingOffsets` only applies if no checkpoint exists."""
        return {"startingOffsets": "earliest"} | self._read_options("stream")

    def write_options(self) -> dict[str, str]:
        """Return the options for writing to the topic."""
        return {"topic": self.name} | self._options("write")

    def read(
        self, spark: SparkSession, consumed_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read the topic as a batch. May skip records up to each partition's consumed offset."""
        reader = spark.read.format(self.connector).options(
            **self.batch_options(consumed_offsets)
        )
        return _from_kafka_columns(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        reader = spark.readStream.format(self.connector).options(
            **self.stream_options()
        )
        return _from_kafka_columns(reader.load())

    def send(self, records: DataFrame) -> None:
        """Publish each record's `msg_key` and `payload` with at-least-once delivery."""
        writer = _to_kafka_columns(records).write.format(self.connector)
        writer.options(**self.write_options()).mode("append").save()

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer, the streaming equivalent of `send`."""
        writer = _to_kafka_columns(records).writeStream.format(self.connector)
        return writer.options(**self.write_options())

    def _options(self, mode: str) -> dict[str, str]:
        overrides = _extract_prefixed_settings(
            "option.", self.options
        ) | _extract_prefixed_settings(f"{mode}.", self.options)
        return {"kafka.bootstrap.servers": self.servers} | overrides

    def _read_options(self, mode: str) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        return defaults | self._options(mode)
