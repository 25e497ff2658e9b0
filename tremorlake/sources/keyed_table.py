"""Parquet tables with a primary key, supporting upserts and deletes via partition overwrite.

When two rows share a key, the one with the greater `version` columns wins. Upserts are therefore
idempotent and can be split into batches or applied out of order with the same result, which makes
job retries and replayed micro-batches safe. A table supports only one writer at a time.

    <table>/layer=merged/<partitions or bucket>/   one row per key
    <table>/layer=pending/<bucket>/                deferred upserts, merged on read
    <table>/_buckets-<number>/                     empty marker for a non-default bucket count
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)

from tremorlake.operators.joins import MAX_BROADCAST_BYTES, lookup_join, measure_bytes
from tremorlake.operators.keyed import last_per_key, filter_not_null
from tremorlake.schemas import column_names, conform_to_schema
from tremorlake.session import get_shuffle_partitions
from tremorlake.sources.storage import (
    exists,
    get_folder_size,
    glob_paths,
    read_if_present,
    write_empty,
)

# Compact a bucket when its pending changes reach a quarter of its size, which bounds write
# amplification, or when they span enough files to slow down reads.
MIN_BYTES_TO_COMPACT = 8 * 2**20
MAX_PENDING_FILES = 200
# An upsert compacts at most this many buckets (the fullest) to keep micro-batches short.
BUCKETS_PER_COMPACTION = 2
# Bucket count for large tables, applied at creation. Aim for a few gigabytes per bucket.
BUCKETS_SETTING = "spark.tremorlake.table.buckets"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a keyed table.

    `partition_by` must be determined by the key, so that all versions of a row share a partition.
    An unpartitioned table is hashed by key into `buckets` buckets. If `buckets` is greater than 1,
    `BUCKETS_SETTING` can override it for a new table. `sort_by` sets the stored row order and
    defaults to the key; prefix a column name with '-' to sort descending.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    buckets: int = 1


class TableMirror(Protocol):
    """A secondary store that replicates a keyed table."""

    def write(self, spec: TableSpec, rows: DataFrame) -> None:
        """Upsert the given rows by key."""

    def delete(self, spec: TableSpec, rows: DataFrame) -> None:
        """Delete the given rows."""


class KeyedTable:
    """A keyed table stored at a path that may not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        mirror: TableMirror | None = None,
        max_pending_files: int = MAX_PENDING_FILES,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._mirror = mirror
        self._max_pending_files = max_pending_files
        self._merged = f"{path}/layer=merged"
        self._pending = f"{path}/layer=pending"
        self._partitioning = list(spec.partition_by or ("bucket",))

    @cached_property
    def buckets(self) -> int:
        """The bucket count of the existing table, or the count that a new table would use."""
        if self.spec.buckets == 1:
            return 1
        if marker_paths := glob_paths(self.spark, f"{self.path}/_buckets-*"):
            return int(marker_paths[0].rpartition("-")[2])
        configured = self.spark.conf.get(BUCKETS_SETTING, None)
        return (
            int(configured) if configured and not self.exists() else self.spec.buckets
        )

    def exists(self) -> bool:
        """Return whether a write of at least one row has ever been committed."""
        # Skip hidden files left by failed writes, whose names start with a dot or an underscore.
        return exists(self.spark, f"{self.path}/layer=*/[^._]*")

    def read(self, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
        """Read the table with pending changes applied, shuffling at most the affected buckets.

        If the pending keys are small enough to broadcast, only matching stored rows are shuffled.
        """
        rows = self._layer(self._merged)
        if exists(self.spark, self._pending):
            key_cols = list(self.spec.key)
            pending = self._layer(self._pending)
            if measure_bytes(pending.select(key_cols)) > max_broadcast_bytes:
                partition_filter = self._shares_partition_with(pending)
                changed = rows.filter(partition_filter)
                unchanged = rows.filter(~partition_filter)
            else:
                keys = broadcast(pending.select(key_cols))
                changed, unchanged = (
                    rows.join(keys, key_cols, how) for how in ("semi", "anti")
                )
            rows = self._apply(pending, changed).unionByName(unchanged)
        return rows.drop("bucket")

    def lookup(self, keys: DataFrame, within: Column | str = "true") -> DataFrame:
        """Return the rows matching `keys`, which contains some or all of the key columns.

        `within` is a predicate on key or partition columns that prunes the scan. Only matching
        rows are merged.
        """
        pending, merged = (
            lookup_join(
                self._layer(path).filter(within), keys, keys.columns, "left_semi"
            )
            for path in (self._pending, self._merged)
        )
        return self._apply(pending, merged).select(column_names(self.spec.schema))

    def upsert(self, rows: DataFrame, defer: bool = False) -> None:
        """Insert new keys and replace older versions. Rows with a null key column are dropped.

        This rewrites the affected partitions. If `defer` is set or the table is unpartitioned, the
        rows are appended as pending changes instead, at a cost proportional to the input size.
        """
        incoming = self._accepted(rows)
        if not self.exists():
            self._overwrite(last_per_key(incoming, self.spec.key, self.spec.version))
        elif defer or not self.spec.partition_by:
            self._append(incoming)
        else:
            self._merge(incoming)
        self._mirror_winners(incoming)

    def append(self, rows: DataFrame) -> None:
        """Upsert rows as pending changes, even if the table doesn't exist yet."""
        self._append(incoming := self._accepted(rows))
        self._mirror_winners(incoming)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, which must have unique keys.

        Existing rows are kept until all new rows are written, so a failure causes no data loss.
        """
        self._rewrite(lit(True), self._accepted(rows))
        self._clear_pending(self._pending_buckets())

    def compact(self, buckets: Sequence[int] | None = None) -> None:
        """Merge the pending changes in `buckets` (default: all). Safe to rerun if interrupted."""
        buckets = self._pending_buckets() if buckets is None else buckets
        pending = self._layer(self._pending).filter(col("bucket").isin(list(buckets)))
        if buckets and not pending.isEmpty():
            self._merge(pending)
            self._clear_pending(buckets)

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which the condition is true."""
        self.compact()
        to_delete = self._layer(self._merged).filter(condition)
        self._delete(to_delete, lambda rows: rows.filter(~condition.eqNullSafe(True)))

    def delete_keys(self, keys: DataFrame) -> None:
        """Delete the rows whose key is in `keys`, which must include the partition columns."""
        self.compact()
        key_cols = list(self.spec.key)
        typed_keys = keys.to(
            self.read().select(*{*key_cols, *self.spec.partition_by}).schema
        )
        self._delete(
            self._with_bucket(typed_keys),
            lambda rows: rows.join(typed_keys, key_cols, "anti"),
        )

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(*self.spec.key), lit(self.buckets)).cast("int")
        return rows.withColumn("bucket", bucket if self.buckets > 1 else lit(0))

    def _layer(self, path: str) -> DataFrame:
        schema = f"{self.spec.schema}, bucket int"
        return read_if_present(self.spark, path, schema).select(column_names(schema))

    def _accepted(self, rows: DataFrame) -> DataFrame:
        """Conform rows, drop null keys and assign buckets. The first call pins the bucket count."""
        marker_path = f"{self.path}/_buckets-{self.buckets}"
        if self.buckets != self.spec.buckets and not exists(self.spark, marker_path):
            write_empty(self.read(), [marker_path])
        return self._with_bucket(
            filter_not_null(conform_to_schema(rows, self.spec.schema), self.spec.key)
        )

    def _apply(self, changes: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the latest row per key, preferring `changes` over `stored` on version ties."""
        combined = changes.withColumn("_is_change", lit(True)).unionByName(stored, True)
        latest = last_per_key(
            combined, self.spec.key, (*self.spec.version, "_is_change")
        )
        return latest.drop("_is_change")

    def _shares_partition_with(self, rows: DataFrame) -> Column:
        """Build a predicate that prunes a scan to the partitions of `rows`.

        Collects the partition values to the driver, comparable to Spark's own partition discovery.
        """
        *parent_cols, leaf_col = self._partitioning
        partition_filter = lit(False)
        for *parent_values, leaf_values in (
            rows.groupBy(*parent_cols).agg(collect_set(leaf_col)).collect()
        ):
            condition = col(leaf_col).isin(leaf_values)
            for name, value in zip(parent_cols, parent_values):
                condition &= col(name) == value
            partition_filter |= condition
        return partition_filter

    def _stored_under(self, rows: DataFrame) -> DataFrame:
        return self.lookup(
            rows.select(*self.spec.key), self._shares_partition_with(rows)
        )

    def _mirror_winners(self, incoming: DataFrame) -> None:
        if self._mirror:
            self._mirror.write(self.spec, self._stored_under(incoming))

    def _merge(self, changes: DataFrame) -> None:
        stored = self._layer(self._merged).filter(self._shares_partition_with(changes))
        self._overwrite(self._apply(changes, stored))

    def _append(self, incoming: DataFrame) -> None:
        latest = self._arranged(
            last_per_key(incoming, self.spec.key, self.spec.version), "bucket"
        )
        latest.write.partitionBy("bucket").mode("append").parquet(self._pending)
        if buckets_to_compact := self._buckets_due():
            self.compact(buckets_to_compact)

    def _pending_buckets(self) -> list[int]:
        if not exists(self.spark, self._pending):
            return []
        buckets = range(self.buckets)
        return [
            bucket for bucket in buckets if exists(self.spark, self._pending_of(bucket))
        ]

    def _pending_of(self, bucket: int) -> str:
        return f"{self._pending}/bucket={bucket}"

    def _buckets_due(self) -> list[int]:
        total_size = get_folder_size(self.spark, self._pending)
        if (
            total_size.bytes < MIN_BYTES_TO_COMPACT
            and total_size.files < self._max_pending_files
        ):
            return []
        avg_bucket_bytes = (
            get_folder_size(self.spark, self._merged).bytes / self.buckets
        )
        threshold_bytes = max(avg_bucket_bytes / 4, MIN_BYTES_TO_COMPACT)
        sizes = [
            get_folder_size(self.spark, self._pending_of(n))
            for n in range(self.buckets)
        ]
        fill_ratios = [
            max(size.bytes / threshold_bytes, size.files / self._max_pending_files)
            for size in sizes
        ]
        candidates = sorted(range(len(fill_ratios)), key=fill_ratios.__getitem__)[
            -BUCKETS_PER_COMPACTION:
        ]
        return [bucket for bucket in candidates if fill_ratios[bucket] >= 1]

    def _clear_pending(self, buckets: Sequence[int]) -> None:
        write_empty(
            self._layer(self._pending).drop("bucket"), map(self._pending_of, buckets)
        )

    def _delete(
        self, to_delete: DataFrame, keep: Callable[[DataFrame], DataFrame]
    ) -> None:
        if self._mirror:
            self._mirror.delete(self.spec, self._stored_under(to_delete))
        partition_filter = self._shares_partition_with(to_delete)
        self._rewrite(
            partition_filter, keep(self._layer(self._merged).filter(partition_filter))
        )

    def _rewrite(self, partition_filter: Column, rows: DataFrame) -> None:
        """Overwrite the matching partitions with `rows`, truncating any that receive no rows."""
        to_truncate = []
        if exists(self.spark, self._merged):
            folder = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
                "folder"
            )
            stored = self._layer(self._merged).filter(partition_filter)
            old_partitions = stored.select(*self._partitioning, folder).distinct()
            new_partitions = rows.select(self._partitioning).distinct()
            to_truncate = old_partitions.join(
                new_partitions, self._partitioning, "anti"
            ).collect()
        self._overwrite(rows)
        # Dynamic partition overwrite only replaces partitions that receive at least one row.
        write_empty(
            rows.drop("bucket", *self._partitioning),
            (unquote(p.folder) for p in to_truncate),
        )

    def _arranged(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition and sort rows so that each partition is written as a few sorted files."""
        sort_cols = [
            desc(name[1:]) if name.startswith("-") else asc(name)
            for name in (*partition_cols, *(self.spec.sort_by or self.spec.key))
        ]
        if partition_cols != ("bucket",):
            # Range partitioning splits large partitions into sorted files and keeps small ones whole.
            rows = rows.drop("bucket").repartitionByRange(
                get_shuffle_partitions(self.spark), *sort_cols
            )
        elif self.buckets > 1:
            rows = rows.hint("rebalance", "bucket")
        return rows.sortWithinPartitions(*sort_cols)

    def _overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions of `rows`. Existing files are kept until all tasks finish."""
        writer = self._arranged(rows, *self._partitioning).write.partitionBy(
            *self._partitioning
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._merged
        )
