"""Input tables, stored as Parquet files or directories at `<data_dir>/<table>.parquet`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tremorlake.schemas import MESSAGE_COLUMNS
from tremorlake.sources.kafka import KafkaTopic


@dataclass(frozen=True)
class InputTable:
    """An input table with an explicit schema, which avoids schema inference from Parquet footers.

    A table with a `topic_role` is read from Kafka instead if a topic is configured for that role.
    Its file stream skips files that expire before being read, just as the Kafka stream skips lost
    offsets. For any other table, a missing file fails the stream.
    """

    name: str
    schema: str
    topic_role: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        consumed_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Read the table as a batch. Kafka reads may skip records up to `consumed_offsets`."""
        if topic := self._topic(spark):
            return topic.read(spark, consumed_offsets)
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 0
    ) -> DataFrame:
        """Read the table as a stream, processing existing files first and then new ones.

        Set `files_per_batch` to split a backlog into separately checkpointed micro-batches.
        """
        if topic := self._topic(spark):
            return topic.stream(spark)
        ignore_missing = self.topic_role is not None
        reader = spark.readStream.schema(self.schema).option(
            "ignoreMissingFiles", ignore_missing
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def _topic(self, spark: SparkSession) -> KafkaTopic | None:
        return (
            KafkaTopic.configured(spark, self.topic_role) if self.topic_role else None
        )


# The archive: one typed row per message ever sent.
QUAKE_REPORTS = InputTable("quake_reports", f"report_id bigint, {MESSAGE_COLUMNS}")
# Raw records from the live topic.
EVENT_MESSAGES = InputTable(
    "event_messages",
    "offset_no bigint, partition_no bigint, topic string, msg_key binary, payload binary, "
    "sent_at timestamp, timestamp_type int",
    topic_role="events",
)
# One row per poll request to the GeoJSON feed.
FEED_POLLS = InputTable(
    "feed_polls",
    "poll_id bigint, run_id bigint, feed string, fetched_at timestamp, http_status int, "
    "body string",
)
# Station measurements, as delivered by the waveform topic.
WAVEFORM_READINGS = InputTable(
    "waveform_readings",
    "reading_id bigint, event_id string, station_id string, timestamp_ms bigint, bhz double, "
    "bhn double, bhe double, sampling_rate double, units string, network_code string, snr double, "
    "gaps_count int, completeness_pct double, received_at timestamp",
)
# Log of the predictions that scoring runs submitted to the predictions table.
SCORING_LOG = InputTable(
    "scoring_log",
    "score_id bigint, event_id string, model_tag string, actual_mag double, predicted_mag double, "
    "depth_km double, nst int, gap double, rms double, predicted_at timestamp",
)
# Small lookup table of the stations that record waveforms.
STATIONS = InputTable(
    "stations",
    "station_id string, network_code string, latitude double, longitude double, "
    "sampling_rate double",
)
# Small lookup table of manually defined tectonic zone centroids.
ZONE_ANCHORS = InputTable(
    "zone_anchors",
    "zone_id bigint, latitude double, longitude double, depth_km double, mag double",
)
