"""Warehouse maintenance jobs: table compaction, ad hoc SQL queries and export to Cassandra."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.jobs.etl import stored_clean_events
from tremorlake.operators.small_tables import create_local_df
from tremorlake.session import map_concurrently
from tremorlake.sources.cassandra import CassandraKeyspace
from tremorlake.sources.datasets import CLEAN_EVENTS, CLUSTERED_EVENTS, KEYED_TABLES
from tremorlake.sources.keyed_table import KeyedTable
from tremorlake.sources.warehouse import Warehouse


def compact_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact pending changes in the warehouse's tables and return each table's row count.

    Upserts compact automatically once enough changes accumulate. Not safe with concurrent writers.
    """

    def compact(table: KeyedTable) -> tuple[str, int]:
        table.compact()
        return table.spec.name, table.read().count()

    tables = map(Warehouse(spark, output_dir).table, KEYED_TABLES)
    row_counts = map_concurrently(spark, compact, filter(KeyedTable.exists, tables))
    return create_local_df(spark, row_counts, "table_name string, row_count bigint")


def warehouse_sql(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run SQL over a warehouse's keyed tables, `clean_events` and `clustered_events`."""
    warehouse = Warehouse(spark, output_dir)
    view_readers = {spec.name: warehouse.table(spec).read for spec in KEYED_TABLES} | {
        CLEAN_EVENTS.name: lambda: stored_clean_events(warehouse),
        CLUSTERED_EVENTS.name: lambda: warehouse.read(CLUSTERED_EVENTS),
    }
    for name, read in view_readers.items():
        # Reading a table triggers a file listing, so skip tables the statement doesn't mention.
        if name in statement.lower():
            read().createOrReplaceTempView(name)
    return spark.sql(statement)


def serve_table(
    spark: SparkSession, output_dir: str, table: str, keyspace: str
) -> DataFrame:
    """Copy a full keyed table to Cassandra as the initial load for upserts. Return the copy."""
    specs = {spec.name: spec for spec in KEYED_TABLES}
    if table not in specs:
        raise ValueError(f"unknown table {table!r}; the tables are {', '.join(specs)}")
    spec = specs[table]
    target = CassandraKeyspace(keyspace)
    target.write(spec, Warehouse(spark, output_dir).table(spec).read())
    return target.read(spark, spec)
