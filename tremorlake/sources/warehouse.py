"""Warehouse storage for job tables, exports, models, reports and streaming checkpoints."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tremorlake.schemas import column_names, conform_to_schema
from tremorlake.session import map_concurrently
from tremorlake.sources.cassandra import CassandraKeyspace
from tremorlake.sources.keyed_table import KeyedTable, TableSpec
from tremorlake.sources.storage import (
    make_unique_path,
    is_committed,
    materialize,
    observe_metrics,
    read_if_present,
)

log = logging.getLogger(__name__)

LOGGED_REPORT_LINES = 30


@dataclass(frozen=True)
class FolderSpec:
    """The definition of a file-based dataset without a primary key."""

    name: str
    schema: str
    file_format: str = "parquet"


class Warehouse:
    """Named outputs under one root path. Jobs that share a root can read each other's results.

    The root defaults to a new folder under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or make_unique_path(spark, "warehouse")).rstrip("/")

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return a keyed table, mirrored to Cassandra if the session is configured to do so."""
        keyspace = CassandraKeyspace.configured(self.spark)
        is_mirrored = keyspace is not None and spec.name in keyspace.tables
        mirror = keyspace if is_mirrored else None
        return KeyedTable(self.spark, self.path("tables", spec.name), spec, mirror)

    def read(self, folder: FolderSpec, *subpath: str) -> DataFrame:
        """Read a dataset folder or one of its subfolders."""
        path = self.path(folder.name, *subpath)
        df = read_if_present(self.spark, path, folder.schema, folder.file_format)
        return df.select(*column_names(folder.schema))

    def overwrite(self, folder: FolderSpec, df: DataFrame, *subpath: str) -> int:
        """Overwrite a dataset folder or one of its subfolders and return the written row count."""
        observed_df, observation = observe_metrics(
            conform_to_schema(df, folder.schema), rows=count("*")
        )
        writer = observed_df.write.format(folder.file_format).mode("overwrite")
        writer.save(self.path(folder.name, *subpath))
        return observation.get["rows"]

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a job's intermediate result, overwriting that of the previous run."""
        return materialize(df, self.path("staging", name))

    def save_reports(self, job: str, reports: Mapping[str, DataFrame]) -> None:
        """Save a job's reports, overwriting the previous versions, and log their first rows."""

        def save_report(name: str) -> None:
            # Coalesce local DataFrames, which would otherwise write one file per row and lose order.
            df = reports[name].coalesce(1) if reports[name].isLocal() else reports[name]
            df.write.mode("overwrite").parquet(self.path("reports", job, name))

        map_concurrently(self.spark, save_report, reports)
        if log.isEnabledFor(logging.INFO):
            for name in reports:
                rows = self.report(job, name).take(LOGGED_REPORT_LINES)
                preview = "".join(f"\n  {row.asDict()}" for row in rows)
                log.info("Report %s/%s:%s", job, name, preview)

    def has_report(self, job: str, name: str) -> bool:
        """Return whether the job has saved this report."""
        return is_committed(self.spark, self.path("reports", job, name))

    def report(self, job: str, name: str) -> DataFrame:
        """Read the latest saved version of a job's report."""
        return self.spark.read.parquet(self.path("reports", job, name))
