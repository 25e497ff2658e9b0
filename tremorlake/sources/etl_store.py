"""ETL output storage: every consumed topic record is stored as a clean event or quarantined.

    etl/records/run=N/outcome=clean|quarantined/   the records validated by run N
    etl/run_log/run=N/                             one row per topic partition, written last

A run is committed once it is in the log. If it fails before that, the retry reuses run number N and
overwrites its records, so nothing is lost or duplicated. There are three run types: an incremental
run appends the topic's unread records, a full run supersedes all earlier runs, and a replay
supersedes the quarantine. Only one writer at a time is supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tremorlake.operators.small_tables import create_local_df
from tremorlake.schemas import column_names, conform_to_schema
from tremorlake.sources.datasets import CLEAN_EVENTS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.storage import read_if_present, write_empty
from tremorlake.sources.warehouse import FolderSpec, Warehouse

INCREMENT = "increment"
FULL = "full"
REPLAY = "replay"
CLEAN, QUARANTINED = "clean", "quarantined"

# Clean events keep their nulls here, because the reports and the model fill them differently. Only
# quarantined records keep their key and payload. `old_reason` is the `reason` before a replay.
VALIDATED_RECORDS = FolderSpec(
    "etl/records",
    f"{CLEAN_EVENTS.schema}, place string, report_id bigint, {EVENT_MESSAGES.schema}, "
    "reason string, old_reason string",
)
RUN_LOG = FolderSpec(
    "etl/run_log",
    "run_no int, partition_no bigint, messages bigint, first_offset bigint, last_offset bigint, "
    "clean_rows bigint, kind string",
)
_QUARANTINE_ONLY_COLUMNS = (
    "topic",
    "msg_key",
    "payload",
    "timestamp_type",
    "reason",
    "old_reason",
)


class EtlStore:
    """A warehouse's ETL records, as of the runs committed when the store was opened."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._last_of_kind = dict(
            warehouse.read(RUN_LOG).groupBy("kind").max("run_no").collect()
        )

    def last_run(self, *run_types: str) -> int:
        """Return the last committed run number, optionally filtered by run type, or 0 if none."""
        return max(
            self._last_of_kind.get(run_type, 0)
            for run_type in run_types or (INCREMENT, FULL, REPLAY)
        )

    def run_log(self) -> DataFrame:
        """Return offset ranges and record counts per run and topic partition, excluding replays."""
        return self.warehouse.read(RUN_LOG).filter(col("kind") != REPLAY).drop("kind")

    def read_offsets(self) -> dict[int, int]:
        """Return the last consumed offset for each topic partition."""
        active_entries = self.run_log().filter(
            f"run_no >= {self.last_run(FULL)} AND messages > 0"
        )
        return dict(active_entries.groupBy("partition_no").max("last_offset").collect())

    def earthquakes(self, after_run: int = 0) -> DataFrame:
        """Return clean events added after `after_run`, classified but with nulls left unfilled."""
        return self._in_force(CLEAN, after_run).drop(*_QUARANTINE_ONLY_COLUMNS)

    def quarantine(self, after_run: int = 0) -> DataFrame:
        """Return the raw rejected records with their `event_id` and `reason`."""
        columns = [*column_names(EVENT_MESSAGES.schema), "event_id", "reason"]
        return self._in_force(QUARANTINED, after_run).select(columns)

    def records_of(self, run_no: int) -> DataFrame:
        """Return all records validated by the given run."""
        return self.warehouse.read(VALIDATED_RECORDS, f"run={run_no}")

    def add_run(self, validated_df: DataFrame, run_type: str) -> int:
        """Write and commit a run, quarantining records with a `reason`. Returns the run number."""
        run_no = self.last_run() + 1
        previous_runs = {
            outcome: self._runs_in_force(outcome) for outcome in (CLEAN, QUARANTINED)
        }
        is_rejected = isnotnull("reason")
        records = conform_to_schema(validated_df, VALIDATED_RECORDS.schema).withColumns(
            {name: when(is_rejected, col(name)) for name in ("msg_key", "payload")}
        )
        (
            records.withColumn(
                "outcome", when(is_rejected, QUARANTINED).otherwise(CLEAN)
            )
            .write.partitionBy("outcome")
            .option("partitionOverwriteMode", "static")
            .parquet(
                self.warehouse.path(VALIDATED_RECORDS.name, f"run={run_no}"),
                mode="overwrite",
            )
        )

        self._log(run_no, run_type)
        superseded_paths = [
            self.warehouse.path(
                VALIDATED_RECORDS.name, f"run={previous_run}", f"outcome={outcome}"
            )
            for outcome, runs in previous_runs.items()
            for previous_run in runs
            if previous_run not in self._runs_in_force(outcome)
        ]
        write_empty(records, superseded_paths)
        return run_no

    def hand_over(self, consumer_name: str, consume: Callable[[int], None]) -> None:
        """If there are new runs, call `consume` with the last consumed run, then checkpoint.

        The consumer must be idempotent: a failure before the checkpoint redelivers the same runs.
        """
        checkpoint = FolderSpec(f"etl/handed_over/{consumer_name}", "run_no int")
        last_consumed_run = (
            self.warehouse.read(checkpoint).agg(F.max("run_no")).first()[0] or 0
        )
        if last_consumed_run < self.last_run():
            consume(last_consumed_run)
            checkpoint_df = create_local_df(
                self.spark, [(self.last_run(),)], checkpoint.schema
            )
            self.warehouse.overwrite(checkpoint, checkpoint_df)

    def _runs_in_force(self, outcome: str) -> Sequence[int]:
        first_run = (
            self.last_run(FULL) if outcome == CLEAN else self.last_run(FULL, REPLAY)
        )
        return range(max(first_run, 1), self.last_run() + 1)

    def _in_force(self, outcome: str, after_run: int) -> DataFrame:
        runs = self._runs_in_force(outcome)
        path = self.warehouse.path(VALIDATED_RECORDS.name)
        schema = f"{VALIDATED_RECORDS.schema}, run int, outcome string"
        records = read_if_present(self.spark, path, schema)
        in_run_range = col("run").between(max(runs.start, after_run + 1), runs.stop - 1)
        return records.filter(in_run_range & (col("outcome") == outcome)).drop(
            "run", "outcome"
        )

    def _log(self, run_no: int, run_type: str) -> None:
        records = self.records_of(run_no).select(
            "partition_no", "offset_no", isnull("reason")
        )
        known_partitions = self.warehouse.read(RUN_LOG).select(
            "partition_no", lit(None), lit(False)
        )
        entries = (
            records.union(known_partitions)
            .toDF("partition_no", "offset_no", "is_clean")
            .groupBy("partition_no")
            .agg(
                count("offset_no").alias("messages"),
                F.min("offset_no").alias("first_offset"),
                F.max("offset_no").alias("last_offset"),
                count_if("is_clean").alias("clean_rows"),
            )
            .withColumns({"run_no": lit(run_no), "kind": lit(run_type)})
        )
        # Write a single file so that the run's log entries are committed atomically.
        self.warehouse.overwrite(RUN_LOG, entries.coalesce(1), f"run={run_no}")
        self._last_of_kind[run_type] = run_no
