"""End-to-end pipeline from feed documents or the topic to tables, models, reports and validation.

Each stage reads the persisted output of earlier stages and is idempotent. Completed stages are
recorded in the run log, so an interrupted run resumes with its pending stages.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.defaults import RUN_DATE
from tremorlake.jobs.analytics import run_reports
from tremorlake.jobs.downstream import load_new_events, upsert_new_alerts
from tremorlake.jobs.etl import update_etl_store, run_etl, stored_clean_events
from tremorlake.jobs.publish import (
    filter_event_polls,
    read_outbox_records,
    publish_events,
)
from tremorlake.jobs.validation import validate
from tremorlake.ml.clustering import run_clustering
from tremorlake.ml.magnitude import run_model_job
from tremorlake.operators.small_tables import collect_bounded, create_local_df
from tremorlake.session import map_concurrently
from tremorlake.sources.datasets import PREDICTIONS
from tremorlake.sources.etl_store import EtlStore
from tremorlake.sources.feeds import build_feature_schema, good_polls
from tremorlake.sources.inputs import EVENT_MESSAGES, FEED_POLLS
from tremorlake.sources.warehouse import FolderSpec, Warehouse

log = logging.getLogger(__name__)

VALID_POLLS = FolderSpec(
    "good_polls",
    FEED_POLLS.schema.replace(
        "body string", f"features array<{build_feature_schema()}>"
    ),
)
# Stages whose row count depends only on the input data, not on a trained model.
DATA_STAGES = (
    "polls",
    "messages",
    "clean_events",
    "events_table",
    "alerts",
    "clustered_events",
)

# Independent stages, keyed by name. Each returns its output row count.
Phase = Mapping[str, Callable[[], int]]


def run_phases(
    phases: Sequence[Phase],
    warehouse: Warehouse,
    run_name: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Run pending stages in phase order. Return each completed `stage` and its `row_count`."""
    stages = {name: stage for phase in phases for name, stage in phase.items()}
    stage_names = list(stages)
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(stage_names)}"
        )
    selected = stage_names[: stage_names.index(stop_after or stage_names[-1]) + 1]
    stage_log = FolderSpec(f"runs/{run_name}", "stage string, row_count bigint")
    completed = dict(
        collect_bounded(warehouse.read(stage_log), len(stages), "log entries")
    )
    if completed:
        log.info("Resuming run %s after the stages %s", run_name, ", ".join(completed))

    def run_stage(name: str) -> None:
        log_entry = create_local_df(
            warehouse.spark, [(name, stages[name]())], stage_log.schema
        )
        warehouse.overwrite(stage_log, log_entry, f"step={stage_names.index(name)}")

    for phase in phases:
        pending = [name for name in phase if name in selected and name not in completed]
        map_concurrently(warehouse.spark, run_stage, pending)
    return warehouse.read(stage_log)


def publishing_phases(polls: DataFrame, warehouse: Warehouse) -> list[Phase]:
    """Build the phases that publish feed polls to the event outbox."""
    return [
        {
            "polls": lambda: warehouse.overwrite(
                VALID_POLLS, good_polls(filter_event_polls(polls))
            )
        },
        {"messages": lambda: publish_events(warehouse.read(VALID_POLLS), warehouse)},
    ]


def processing_phases(
    read_records: Callable[[], DataFrame], warehouse: Warehouse, run_date: date
) -> list[Phase]:
    """Build the phases downstream of the ETL. Only validation reads the topic, to count records."""

    def read_events() -> DataFrame:
        return stored_clean_events(warehouse)

    def train_model() -> int:
        run_model_job(EtlStore(warehouse).earthquakes(), warehouse)
        return warehouse.table(PREDICTIONS).read().count()

    return [
        {
            "events_table": lambda: load_new_events(warehouse, run_date),
            "alerts": lambda: upsert_new_alerts(warehouse),
            "predictions": train_model,
            "clustered_events": lambda: run_clustering(read_events(), warehouse),
            "reports": lambda: run_reports(read_events(), warehouse),
        },
        {"validation": lambda: validate(read_records, read_events, warehouse)},
    ]


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume the pipeline from feed to validation. Return the data stages' row counts.

    A run is identified by its date. A new date starts a new run and upserts into the same tables.
    """
    warehouse = Warehouse(spark, output_dir)
    phases = [
        *publishing_phases(FEED_POLLS.read(spark, data_dir), warehouse),
        {"clean_events": lambda: run_etl(read_outbox_records(warehouse), warehouse)},
        *processing_phases(lambda: read_outbox_records(warehouse), warehouse, run_date),
    ]
    completed = run_phases(phases, warehouse, f"feed/{run_date}", stop_after)
    return completed.filter(col("stage").isin(*DATA_STAGES))


def topic_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume the pipeline from topic to validation. Return the data stages' row counts.

    This is the daily batch for deployments whose pollers publish directly to the topic. It is
    incremental: only records added since the last run are parsed and upserted into the tables.
    """
    warehouse = Warehouse(spark, output_dir)
    phases = [
        {
            "clean_events": lambda: update_etl_store(data_dir, warehouse)
            .earthquakes()
            .count()
        },
        *processing_phases(
            lambda: EVENT_MESSAGES.read(spark, data_dir), warehouse, run_date
        ),
    ]
    completed = run_phases(phases, warehouse, f"topic/{run_date}", stop_after)
    return completed.filter(col("stage").isin(*DATA_STAGES))
