"""Top-k queries. End each sort order with a unique column to break ties deterministically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tremorlake.functions.columns import ColumnOrName


def top_k_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Spark also applies the `row_number` limit before the shuffle, so a skewed group's task
    receives at most `k` rows from each input partition.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
