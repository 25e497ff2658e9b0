"""Tests that task failures and retries do not change any table, count or model."""

from pyspark import TaskContext

from tests.compare import assert_matches_sql, assert_rows
from tremorlake.duckdb_sql import get_query_sql
from tremorlake.jobs.etl import clean_events_etl, run_etl
from tremorlake.jobs.events_table import events_table_load, load_events
from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.sources.datasets import CLEAN_EVENTS, EVENTS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.streaming.dedup import NEW_EVENTS, start_new_events, stream_dedup
from tremorlake.streaming.runtime import BACKLOG, await_all_queries


def inject_task_failures(df):
    """Return the same rows, failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def test_etl_writes_and_counts_each_message_exactly_once(spark, odd_dir, warehouse):
    records_df = EVENT_MESSAGES.read(spark, odd_dir)
    run_etl(inject_task_failures(records_df), warehouse)
    output_df = warehouse.read(CLEAN_EVENTS)
    assert_matches_sql(output_df, get_query_sql(clean_events_etl), odd_dir)
    assert_rows(
        warehouse.report("etl", "counts"), [(records_df.count(), output_df.count())]
    )


def test_upsert_preserves_existing_rows_when_rewriting_partitions(
    spark, odd_dir, warehouse
):
    events_df = archived_clean_events(spark, odd_dir)
    load_events(events_df.filter("report_id % 2 = 0"), warehouse)
    load_events(inject_task_failures(events_df.filter("report_id % 2 = 1")), warehouse)
    stored_df = warehouse.table(EVENTS).read().drop(*EVENTS.version)
    assert_matches_sql(stored_df, get_query_sql(events_table_load), odd_dir)


def test_stateful_stream_emits_each_event_exactly_once(spark, odd_dir, warehouse):
    records_df = inject_task_failures(EVENT_MESSAGES.stream(spark, odd_dir))
    await_all_queries(start_new_events(records_df, warehouse, BACKLOG))
    assert_matches_sql(warehouse.read(NEW_EVENTS), get_query_sql(stream_dedup), odd_dir)
