"""Helpers for passing rows of any schema through an operator and detecting duplicate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def wrap_row(df: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `extra_cols` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def has_duplicates(df: DataFrame, key_col: str) -> bool:
    """Return whether `key_col` contains duplicate values. Only that column is read."""
    return not df.groupBy(key_col).count().filter("count > 1").isEmpty()
