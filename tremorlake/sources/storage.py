"""Helpers for the cluster's shared storage and for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tremorlake.operators.small_tables import create_local_df
from tremorlake.session import map_concurrently, get_shuffle_partitions

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class FolderSize(NamedTuple):
    """Total bytes and file count of a folder, including its subfolders."""

    bytes: int
    files: int


@cache
def _local_temp_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tremorlake-')}"


def shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_root()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared storage root."""
    return f"{shared_root(spark)}/tremorlake/{purpose}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches a file or folder on any Spark-supported file system."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob. Intended for a small number of matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_folder_size(spark: SparkSession, path: str) -> FolderSize:
    """Return a folder's total bytes and file count, or zeros if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return FolderSize(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return FolderSize(summary.getLength(), summary.getFileCount())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def read_if_present(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a path with the given schema, or return an empty DataFrame if it doesn't exist."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.format(file_format).schema(schema).load(path)


def write_empty(template: DataFrame, paths: Iterable[str]) -> None:
    """Overwrite each path with an empty Parquet dataset that has the schema of `template`."""
    spark = template.sparkSession
    empty_df = create_local_df(template.sparkSession, [], template.schema.toDDL())
    map_concurrently(
        spark, lambda path: empty_df.write.mode("overwrite").parquet(path), paths
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to `path` (by default a new folder in shared storage) and read them back.

    Use this for results that feed several branches of a plan. Unlike a cache, the copy survives
    executor loss and doesn't need to be unpersisted.
    """
    path = path or make_unique_path(rows.sparkSession, "stage")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Materialize rows bucketed by `key`, so repeated joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"tremorlake_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=make_unique_path(spark, "stage"))
    try:
        return spark.table(table_name)
    finally:
        # Bucketed writes require a named table. The files and DataFrame stay valid after the drop.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes tables in a new scratch folder, which is deleted on exit.

    A table can be passed as several DataFrames. They are written sequentially, so their shuffle
    files don't have to be on disk at the same time.
    """
    folder = make_unique_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)

    def materialize_parts(*parts: DataFrame) -> DataFrame:
        paths = [f"{folder}/{uuid.uuid4().hex}" for _ in parts]
        for part, path in zip(parts, paths):
            part.write.parquet(path)
        return spark.read.schema(parts[0].schema).parquet(*paths)

    try:
        yield materialize_parts
    finally:
        fs.delete(hadoop_path, True)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a committed result from `folder`, or call `compute` and materialize its result there.

    Each attempt writes to its own subfolder, so partial output is never read or deleted.
    """
    if success_markers := glob_paths(spark, f"{folder}/attempt-*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    return materialize(compute(), f"{folder}/attempt-{uuid.uuid4().hex}")


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the DataFrame."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation
