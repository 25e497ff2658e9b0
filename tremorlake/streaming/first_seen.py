"""Streaming deduplication that keeps the first row per key, however late duplicates arrive.

On its own, `dropDuplicates` keeps an arbitrary row of a batch and shuffles all duplicates of a key
to one task. Aggregating with `min` first combines duplicates before the shuffle and yields only the
earliest row per key in each batch. `dropDuplicates` then emits it if the key isn't in its state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_seen_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, by batch and then `order_cols`. Use with `start_change_log`."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    return (
        df.groupBy(*key_cols)
        .agg(F.min(struct(*order_cols, *value_cols)).alias("_first"))
        # Spark can't run both stateful operators in one task; a struct key forces a shuffle between them.
        .select(struct(*key_cols).alias("_key"), "_first")
        .dropDuplicates(["_key"])
        .select("_key.*", "_first.*")
        .select(*df.columns)
    )
