"""Skew mitigation: hot key detection, weighted deduplication and repartitioning of small inputs."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

HOT_KEY_ROW_THRESHOLD = 100_000
MAX_HOT_KEYS = 10_000
# Partition count for iterative jobs. Seeded sampling is per partition, so this affects the trained
# model. If unset, it is derived from the distinct row count, never from the cluster size.
TRAINING_PARTITIONS_SETTING = "spark.tremorlake.training.partitions"
MIN_TRAINING_PARTITIONS = 4
# A 100-tree random forest stores 1.5 kB per row, so each task reads about 150 MB.
TRAINING_PARTITION_ROWS = 100_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return the most frequent keys whose row count (`_size`) exceeds `hot_key_threshold`.

    This only affects how work is distributed, never query results. An omitted key has at most
    `hot_key_threshold` rows, or less than `1 / MAX_HOT_KEYS` of all rows.
    """
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys_df = key_counts_df.filter(col("_size") > hot_key_threshold)
    return hot_keys_df.orderBy(desc("_size"), *keys).limit(MAX_HOT_KEYS)


@contextmanager
def _cache_and_count(rows: DataFrame) -> Iterator[int]:
    """Cache `rows` for the duration of the context and yield the row count."""
    try:
        # Populate the cache eagerly so that concurrent jobs don't each scan the input.
        yield rows.persist().count()
    finally:
        rows.unpersist()


@contextmanager
def weighted_rows(
    rows: DataFrame, columns: Sequence[str], partitions: int | None = None
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame of the distinct `columns` values, with row counts as `weight`.

    This lets iterative jobs account for duplicates while processing each value only once. Values
    are hash-partitioned and sorted within partitions. `partitions` defaults to the session setting
    or, if unset, is derived from the distinct row count. Each partition is therefore identical on
    any cluster, even when recomputed after an executor is lost.
    """
    configured_partitions = partitions or int(
        rows.sparkSession.conf.get(TRAINING_PARTITIONS_SETTING, "0")
    )
    weighted_df = rows.groupBy(*columns).agg(count("*").alias("weight"))
    with ExitStack() as stack:
        with _cache_and_count(weighted_df) as distinct_count:
            default_partitions = max(
                math.ceil(distinct_count / TRAINING_PARTITION_ROWS),
                MIN_TRAINING_PARTITIONS,
            )
            partitioned_df = weighted_df.repartition(
                configured_partitions or default_partitions, *columns
            ).sortWithinPartitions(*columns)
            stack.enter_context(_cache_and_count(partitioned_df))
        yield partitioned_df


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
