"""Helpers to start and await streaming queries that write to the warehouse.

Each query checkpoints its offsets and state under `checkpoints/<output name>`. All sinks here are
idempotent, so replaying a batch after a failure gives the same result.
"""

import math
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tremorlake.schemas import conform_to_schema
from tremorlake.session import session_settings, get_shuffle_partitions
from tremorlake.sources.keyed_table import TableSpec
from tremorlake.sources.warehouse import FolderSpec, Warehouse

# Pass instead of a trigger interval to process all available data and then stop (`availableNow`).
BACKLOG = "backlog"
_POLL_SECONDS = 0.2
# A query copies the session config on start, so concurrent starts must not modify it at once.
_QUERY_START_LOCK = threading.Lock()

Settings = Mapping[str, str]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark rejects a stateful operator after an aggregation because a watermark could drop the
# aggregation's updates as late data. Change logs have no watermark, so the check is safe to skip.
_SKIP_CORRECTNESS_CHECK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def get_event_state_settings(spark: SparkSession) -> Settings:
    """Return settings for state that grows per event: RocksDB with changelog checkpointing.

    Settings already configured on the session are not overridden.
    """
    return {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }


def get_period_state_settings(spark: SparkSession) -> Settings:
    """Return settings for small, pre-aggregated state with a few rows per window or day.

    Each state partition writes files in every batch, so use far fewer than for a regular shuffle.
    """
    return {
        "spark.sql.shuffle.partitions": str(math.isqrt(get_shuffle_partitions(spark)))
    }


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger: str,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. `settings` apply only to this query."""
    trigger_options = (
        {"availableNow": True} if trigger == BACKLOG else {"processingTime": trigger}
    )
    with _QUERY_START_LOCK, session_settings(warehouse.spark, settings or {}):
        return writer.trigger(**trigger_options).start(
            checkpointLocation=warehouse.path("checkpoints", name)
        )


def start_append_stream(
    df: DataFrame,
    warehouse: Warehouse,
    folder: FolderSpec,
    trigger: str,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Append a stream to a folder with exactly-once semantics, using Spark's file sink."""
    writer = conform_to_schema(df, folder.schema).writeStream.format(folder.file_format)
    writer = writer.option("path", warehouse.path(folder.name))
    return start(writer, warehouse, folder.name, trigger, settings)


def append_batch(
    batch_df: DataFrame, warehouse: Warehouse, folder: FolderSpec, batch_id: int
) -> DataFrame:
    """Write a micro-batch to its own partition and read it back. A replay overwrites it."""
    warehouse.overwrite(folder, batch_df, f"batch={batch_id}")
    return warehouse.read(folder, f"batch={batch_id}")


def start_change_log(
    changes: DataFrame, warehouse: Warehouse, folder: FolderSpec, trigger: str
) -> StreamingQuery:
    """Append a per-event aggregation's update-mode output, which the file sink doesn't support."""
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: append_batch(batch_df, warehouse, folder, batch_id)
    )
    settings = {
        **get_event_state_settings(warehouse.spark),
        **_SKIP_CORRECTNESS_CHECK_SETTINGS,
    }
    return start(writer, warehouse, folder.name, trigger, settings)


def start_upsert_stream(
    df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    trigger: str,
    settings: Settings | None = None,
    output_mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert a stream into a keyed table, applying `prepare` to each micro-batch first."""
    table = warehouse.table(spec)
    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: table.upsert(prepare(batch_df), defer=True)
    )
    return start(writer, warehouse, spec.name, trigger, settings)


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    `awaitAnyTermination` isn't used because it also reacts to unrelated queries in the session.
    """
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
