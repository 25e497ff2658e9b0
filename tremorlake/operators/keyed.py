"""Deduplicate to one complete row per key.

Each input task deduplicates its own partition before the shuffle, so even a hot key that holds a
third of the rows costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    desc_nulls_last,
    max_by,
    row_number,
    struct,
    xxhash64,
)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Spark plans `row_number() = 1` as a partial and a final WindowGroupLimit, which reduce
    # map-side like an aggregate but still allow column pruning. A leading hash speeds up their
    # sorts, which first compare an eight-byte prefix that most ids would share.
    key_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    return (
        df.withColumn("_rank", row_number().over(key_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, [desc_nulls_last(name) for name in order_by])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, [asc_nulls_first(name) for name in order_by])


def last_per_key_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `last_per_key` and add `copies`, the key's original row count.

    Each row is shuffled as a single struct, so select only the required columns beforehand.
    """
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(xxhash64(*keys), *keys)
        .agg(
            max_by(value_struct, struct(*order_by)).alias("_last"),
            count("*").alias("copies"),
        )
        .select(*keys, "_last.*", "copies")
        .select(*df.columns, "copies")
    )


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
