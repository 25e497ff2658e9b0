"""`row_number`, `lag` and `lead` for sequences that are too long for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

BLOCK_BITS = 16


def with_neighbours(
    df: DataFrame,
    key_column: str,
    position_column: str,
    value_columns: Sequence[str],
    long_keys: Sequence | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add each row's `ordinal` within its key, and its `previous` and `next` row as structs.

    `position_column` must be an integer that is unique within a key; neither may be null. The
    structs hold `position_column` and `value_columns`, and are null at the ends of a sequence.

    A window partitioned by key alone would send a hot key to a single task. Instead, the sequences
    of `long_keys` (all keys by default) are split into blocks of `2 ** block_bits` positions.
    Windows run within each block and over one summary row per block, which provides the block's
    row offset and the boundary rows of the adjacent blocks.
    """
    is_long_key = (
        lit(True) if long_keys is None else col(key_column).isin(list(long_keys))
    )
    block_keys = [key_column, "_block"]
    blocks_df = df.withColumns(
        {
            "_block": when(
                is_long_key, shiftright(position_column, block_bits)
            ).otherwise(0),
            "_row": struct(position_column, *value_columns),
        }
    )
    block_window = Window.partitionBy(*block_keys).orderBy(position_column)
    windowed_df = blocks_df.withColumns(
        {
            "_ordinal": row_number().over(block_window),
            "_previous": lag("_row").over(block_window),
            "_next": lead("_row").over(block_window),
        }
    )
    key_window = Window.partitionBy(key_column).orderBy("_block")
    boundaries_df = (
        blocks_df.filter(is_long_key)
        .groupBy(*block_keys)
        .agg(
            count("*").alias("size"),
            F.min("_row").alias("head"),
            F.max("_row").alias("tail"),
        )
        .select(
            *block_keys,
            (F.sum("size").over(key_window) - col("size")).alias("_rows_before"),
            lag("tail").over(key_window).alias("_before"),
            lead("head").over(key_window).alias("_after"),
        )
    )
    # The merge hint reuses the block window's partitioning and prevents a broadcast of the block
    # summaries, whose number grows with the data.
    return windowed_df.join(boundaries_df.hint("merge"), block_keys, "left").selectExpr(
        *df.columns,
        "_ordinal + coalesce(_rows_before, 0) AS ordinal",
        "coalesce(_previous, _before) AS previous",
        "coalesce(_next, _after) AS next",
    )
