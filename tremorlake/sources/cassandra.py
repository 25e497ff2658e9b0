"""Cassandra serving layer for single-partition lookups on keyed tables.

Requires the Spark Cassandra connector on the classpath, with its own connection settings. Set these
session options to replicate the upserts and deletes of served tables to Cassandra:

    spark.tremorlake.cassandra.keyspace   the keyspace containing the tables
    spark.tremorlake.cassandra.tables     comma-separated list of tables to serve

Cassandra is last-write-wins, so it receives the row retained by the warehouse merge for each key.
The warehouse remains the source of truth.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorlake.schemas import conform_to_schema
from tremorlake.sources.keyed_table import TableSpec

_SETTINGS_PREFIX = "spark.tremorlake.cassandra."
SERVED_TABLES = ("events", "alerts", "region_stats", "predictions")


@dataclass(frozen=True)
class CassandraKeyspace:
    """A keyspace and the names of the tables that it serves."""

    name: str
    tables: tuple[str, ...] = SERVED_TABLES
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.apache.spark.sql.cassandra"

    @classmethod
    def configured(cls, spark: SparkSession) -> Self | None:
        """Return the keyspace configured in the session, or None if unset."""
        name = spark.conf.get(f"{_SETTINGS_PREFIX}keyspace", None)
        if not name:
            return None
        tables = spark.conf.get(f"{_SETTINGS_PREFIX}tables", ",".join(SERVED_TABLES))
        return cls(name, tuple(table.strip() for table in tables.split(",")))

    def create_statement(self, spec: TableSpec) -> str:
        """Build CREATE TABLE CQL with the warehouse key and sort order (primitive types only)."""
        column_defs = [
            f"{column.name} {column.dataType.simpleString().replace('string', 'text')}"
            for column in StructType.fromDDL(spec.schema)
        ]
        partition_key = spec.partition_by or spec.key[:1]
        clustering_cols = [name for name in spec.key if name not in partition_key]
        primary_key = ", ".join([f"({', '.join(partition_key)})", *clustering_cols])
        order = [
            f"{name} {'DESC' if f'-{name}' in spec.sort_by else 'ASC'}"
            for name in clustering_cols
        ]
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name}.{spec.name} "
            f"({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"
            + (f" WITH CLUSTERING ORDER BY ({', '.join(order)});" if order else ";")
        )

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a table from Cassandra."""
        reader = spark.read.format(self.connector).options(**self._options(spec))
        return conform_to_schema(reader.load(), spec.schema)

    def write(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert rows, which should already be deduplicated by key."""
        self._append(spec, df)

    def delete(self, spec: TableSpec, df: DataFrame) -> None:
        """Delete rows by rewriting them with a one-second TTL, as DataFrames have no delete API."""
        self._append(spec, df, ttl="1")

    def _append(self, spec: TableSpec, df: DataFrame, **options: str) -> None:
        writer = conform_to_schema(df, spec.schema).write.format(self.connector)
        writer.options(**self._options(spec) | options).mode("append").save()

    def _options(self, spec: TableSpec) -> dict[str, str]:
        return {"keyspace": self.name, "table": spec.name, **self.options}
