"""Join a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tremorlake.operators.skew import HOT_KEY_ROW_THRESHOLD, find_hot_keys
from tremorlake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20


def measure_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory broadcast size of `rows` in bytes, using a single pass."""
    # Per row: a hash table entry, a null bitmap and a slot per column, plus variable-length data.
    size_exprs = [f"{32 + 8 * len(rows.columns)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)) + 8, 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `rows` in proportion to its row count.

    Only the lookup rows of hot keys are replicated, once per salt value.
    """
    num_tasks = least(
        ceil(col("_size") / hot_key_threshold),
        lit(get_shuffle_partitions(rows.sparkSession)),
    )
    hot_keys_df = broadcast(
        find_hot_keys(rows, join_keys, hot_key_threshold).select(
            *join_keys, num_tasks.alias("_tasks")
        )
    )
    num_salts = coalesce("_tasks", lit(1))
    # Include the input partition id in the hash so that exact duplicates are distributed too.
    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), num_salts)
    salted_df = rows.join(hot_keys_df, list(join_keys), "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, list(join_keys), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` to `lookup_df` without letting a skewed key in `rows` overload a task.

    The lookup is scanned first to estimate its size, so it should be cheap to read. If it fits the
    limit, it is broadcast and `rows` isn't shuffled; otherwise this falls back to `salted_join`.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(
            f"a lookup join is 'inner', 'left' or 'left_semi', not {how!r}"
        )
    if measure_bytes(lookup_df) <= max_broadcast_bytes:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how)
