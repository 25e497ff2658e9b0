"""Helpers for running NumPy code on a DataFrame's text column in size-bounded chunks.

Task memory scales with `chunk_bytes` or the longest single text, not with partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm.arrays import prefix_sums, run_bounds

CHUNK_BYTES = 2 * 2**20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def sanitize_utf8(column_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(col(column_name).cast("string"))


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split texts into consecutive slices that exceed `chunk_bytes` by less than their last text."""
    byte_offsets = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds) for bounds in pairwise(run_bounds(byte_offsets // chunk_bytes))
    )


@contextmanager
def sent_once(spark: SparkSession, work: Callable) -> Iterator[Callable]:
    """Broadcast a function with a large closure and yield a lightweight wrapper that calls it.

    Spark normally ships a function with every plan that uses it, and each copy stays on disk on
    every node. Jobs run inside this context share one broadcast, which is destroyed on exit.
    """
    broadcast_func = spark.sparkContext.broadcast(work)
    try:
        yield lambda chunk: broadcast_func.value(chunk)
    finally:
        broadcast_func.destroy()


def apply_text_udf(
    work: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    text: Column | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column with an Arrow UDF. `work` maps texts to one array per struct field."""
    schema = arrow_schema(schema_ddl)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = (list(work(texts[chunk])) for chunk in chunks(texts, chunk_bytes))
        return pa.concat_arrays(
            [
                pa.record_batch(columns, schema=schema).to_struct_array()
                for columns in results
            ]
        )

    # Marked nondeterministic only so the optimizer doesn't re-evaluate it for a filter on its result.
    text_udf = arrow_udf(evaluate, StructType.fromDDL(schema_ddl)).asNondeterministic()
    return text_udf(sanitize_utf8() if text is None else text)


def per_chunk(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[Sequence]],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map chunks of rows that have a `text` column. `work` yields lists of column arrays."""
    schema = arrow_schema(columns)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], chunk_bytes):
                for result in work(batch[chunk]):
                    yield pa.record_batch(list(result), schema=schema)

    return rows.withColumn("text", sanitize_utf8()).mapInArrow(evaluate, columns)
