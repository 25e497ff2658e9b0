"""Exact substring deduplication by compacting a word-level de Bruijn graph.

Each k-gram is an edge from the node of its first k - 1 words to the node of its last k - 1 words,
and each document is a walk through the graph. Deduplication has four steps:

1. Group edges by a short hash and pair each occurrence with the previous one (the `twin_*` columns).
   Each occurrence is in at most two pairs, regardless of the edge's frequency.
2. Self-join on the nodes to merge paired edges into paths, ending where the two walks diverge.
3. Read each path's words at both source locations. A span is a duplicate only if its SHA-256 occurs
   at two or more locations, which eliminates false positives from short-hash collisions.
4. Remove the verified spans from the texts.

There is about one edge per word, so edges are packed into eight bytes each for the shuffle.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lead,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from tremorlake.llm.arrays import run_bounds
from tremorlake.llm.tasks import CHUNK_BYTES, arrow_schema, per_chunk
from tremorlake.llm.words import split_words
from tremorlake.operators.joins import lookup_join
from tremorlake.session import session_settings, get_shuffle_partitions
from tremorlake.sources.storage import materialize

# Input text bytes per bucket. A task groups about one million edges at a time, three million at most.
BUCKET_BYTES = 6 * 2**20

# `places` encodes locations as `(row - first_row) * stride + position`. A pack holds either `tags`
# (short hashes of unpaired edges) or `twins` (locations of previous occurrences in the same chunk).
_PACK_SCHEMA = "bucket bigint, first_row bigint, stride bigint, size int, places binary, tags binary, "
_PACK_SCHEMA += "twins binary"
_PASSAGE_SCHEMA = "row bigint, position int, twin_row bigint, twin_position int"
_DIGEST_SCHEMA = "row bigint, start int, end int, digest binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
_RESULT_SCHEMA += "removed array<struct<start: int, end: int>>"
_DUPLICATES_PER_PACK = 4_096
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


def _materialize_step(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage so Spark can clean up its shuffle files."""
    with session_settings(df.sparkSession, _STEP_SPARK_CONF):
        return materialize(df)


def _pack_consecutive_rows(
    texts: pa.Array, first_row: int, k: int, buckets: int
) -> Iterator[tuple]:
    """Yield packed edges for consecutively numbered rows, with one hash tag per distinct edge."""
    words = split_words(texts)
    starts, text_indices = words.windows(k)
    stride = int(words.counts.max())
    edges = words.window_hashes(k)[starts]
    order = np.argsort(edges, kind="stable")
    edges = edges[order]
    locations = (text_indices * stride + starts - words.bounds[text_indices])[order]
    locations = locations.astype(np.min_scalar_type(len(texts) * stride))

    first_indices = run_bounds(edges)[:-1]
    bucket_ids = ((edges[first_indices] >> 32) * np.uint64(buckets)) >> 32
    for start, end in pairwise(run_bounds(bucket_ids)):
        indices = first_indices[start:end]
        payload = (
            locations[indices].tobytes(),
            edges[indices].astype(np.uint32).tobytes(),
            None,
        )
        yield int(bucket_ids[start]), first_row, stride, len(indices), *payload

    # Duplicates within the chunk are already paired, so any bucket works. Distribute them
    # round-robin to avoid skew, since they may all belong to one edge.
    duplicate_indices = np.flatnonzero(edges[1:] == edges[:-1]) + 1
    for pack_index, start in enumerate(
        range(0, len(duplicate_indices), _DUPLICATES_PER_PACK), first_row
    ):
        indices = duplicate_indices[start : start + _DUPLICATES_PER_PACK]
        payload = locations[indices].tobytes(), None, locations[indices - 1].tobytes()
        yield pack_index % buckets, first_row, stride, len(indices), *payload


def _pack_edges(chunk: pa.RecordBatch, k: int, buckets: int) -> Iterator[list]:
    row_ids = chunk["row"].to_numpy()
    for start, end in pairwise(run_bounds(row_ids - np.arange(len(row_ids)))):
        if packs := list(
            _pack_consecutive_rows(
                chunk["text"][start:end], int(row_ids[start]), k, buckets
            )
        ):
            yield [list(column) for column in zip(*packs)]


def _unpack_coordinates(packs: list[dict], column: str) -> np.ndarray:
    """Decode the packed locations in `column` into a (2, n) array of row IDs and word positions."""
    parts = [np.zeros((2, 0), np.int64)]
    for pack in packs:
        locations = np.frombuffer(pack[column], f"u{len(pack[column]) // pack['size']}")
        row_offsets, positions = np.divmod(locations.astype(np.int64), pack["stride"])
        parts.append(np.stack([pack["first_row"] + row_offsets, positions]))
    return np.hstack(parts)


def _find_duplicate_edges(texts: DataFrame, k: int, bucket_bytes: int) -> DataFrame:
    """Pair each repeated occurrence of an edge with the location of an earlier occurrence."""
    text_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(
        math.ceil(text_bytes / bucket_bytes), get_shuffle_partitions(texts.sparkSession)
    )
    schema = arrow_schema(_PASSAGE_SCHEMA)

    def pair_duplicates(bucket: pa.Table) -> pa.Table:
        packs = bucket.sort_by("first_row").to_pylist()
        unpaired = [pack for pack in packs if pack["tags"]]
        paired = [pack for pack in packs if pack["twins"]]
        hashes = np.frombuffer(b"".join(pack["tags"] for pack in unpaired), np.uint32)
        order = np.argsort(hashes, kind="stable")
        matches = np.flatnonzero(np.diff(hashes[order]) == 0)
        coordinates = _unpack_coordinates(unpaired, "places")
        current = np.hstack(
            [coordinates[:, order[matches + 1]], _unpack_coordinates(paired, "places")]
        )
        previous = np.hstack(
            [coordinates[:, order[matches]], _unpack_coordinates(paired, "twins")]
        )
        return pa.table([*current, *previous], schema=schema)

    pack_chunk = partial(_pack_edges, k=k, buckets=buckets)
    packs = per_chunk(texts.select("row", "text"), pack_chunk, _PACK_SCHEMA)
    return packs.groupBy("bucket").applyInArrow(pair_duplicates, _PASSAGE_SCHEMA)


def _compact_paths(edge_pairs: DataFrame) -> DataFrame:
    """Merge consecutive edge pairs into non-branching paths from node `first` to node `last`."""
    path_keys = ["row", "twin_row", "shift"]
    shifted = edge_pairs.withColumn("shift", col("twin_position") - col("position"))
    outgoing = shifted.select(*path_keys, col("position").alias("node")).alias(
        "leaving"
    )
    incoming = shifted.select(*path_keys, (col("position") + 1).alias("node")).alias(
        "entering"
    )
    sides = [
        [col(f"{alias}.{key}") for key in outgoing.columns]
        for alias in ("leaving", "entering")
    ]
    # Use a hash as the first join key so the join's sort can compare rows by their 8-byte prefix.
    join_keys = zip(*([xxhash64(*side), *side] for side in sides))
    nodes = outgoing.join(
        incoming, [left == right for left, right in join_keys], "full"
    )
    endpoints = nodes.filter("leaving.node IS NULL OR entering.node IS NULL").select(
        *(
            coalesce(*columns).alias(name)
            for name, *columns in zip(outgoing.columns, *sides)
        ),
        isnotnull("leaving.node").alias("leaves"),
    )
    next_node = lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    paths = endpoints.withColumn("last", next_node).filter("leaves")
    return paths.select(*path_keys, col("node").alias("first"), "last")


def _join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to its sorted `spans` array, which holds at most three spans per word."""
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return texts.join(
        spans.groupBy("row").agg(sorted_spans).hint("shuffle_hash"), "row", how
    )


def _hash_spans(chunk: pa.RecordBatch) -> Iterator[list]:
    words = split_words(chunk["text"])
    spans = chunk["spans"].flatten()
    text_indices = np.repeat(
        np.arange(len(chunk)), chunk["spans"].value_lengths().to_numpy()
    )
    starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
    word_ranges = zip(
        words.bounds[text_indices] + starts, words.bounds[text_indices] + ends
    )
    digests = [
        hashlib.sha256(words.passage(start, end)).digest() for start, end in word_ranges
    ]
    yield [chunk["row"].take(text_indices), starts, ends, digests]


def _verify_duplicate_spans(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return the spans of `paths` whose SHA-256 digest occurs at two or more locations."""
    spans = paths.selectExpr(
        f"stack(2, row, first, last + {k - 1}, twin_row, first + shift, last + shift + {k - 1}) "
        "AS (row, start, end)"
    )
    texts_with_spans = _join_spans(texts.select("row", "text"), spans, "inner")
    digests = _materialize_step(
        per_chunk(texts_with_spans, _hash_spans, _DIGEST_SCHEMA)
    )
    duplicate_digests = (
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return lookup_join(
        digests, _materialize_step(duplicate_digests), ["digest"], "left_semi"
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(chunk: pa.RecordBatch) -> Iterator[list]:
    words = split_words(chunk["text"])
    removed = [_merge_spans(spans or []) for spans in chunk["spans"].to_pylist()]
    kept_texts = []
    for offset, word_count, spans in zip(words.bounds, words.counts, removed):
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            word_count,
        ]
        kept_ranges = (
            (offset + a, offset + b) for a, b in zip(bounds[::2], bounds[1::2]) if a < b
        )
        kept_texts.append(
            b" ".join(words.passage(start, end) for start, end in kept_ranges)
        )
    n_removed = [
        sum(span["end"] - span["start"] for span in spans) for spans in removed
    ]
    yield [chunk["doc_id"], words.counts, n_removed, kept_texts, removed]


def remove_repeated_spans(
    docs: DataFrame, k: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of `k` words that occurs more than once in the input.

    Returns `doc_id`, `n_words`, `n_removed`, `kept_text` (the remaining words, joined by spaces) and
    `removed` (zero-based, end-exclusive word ranges) for each row. Words are split on whitespace and
    compared without normalization. All occurrences are removed, including the first, even if they
    overlap or are in the same document. `bucket_bytes` does not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Rows are identified by a
    generated ID, so `doc_id` may be null or non-unique, and identical rows count as duplicates of
    each other. Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Materialize the generated row IDs so they are stable across later steps and task retries.
    texts = _materialize_step(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col("text").cast("string"),
            octet_length("text").alias("bytes"),
        )
    )
    edge_pairs = _materialize_step(_find_duplicate_edges(texts, k, bucket_bytes))
    spans = _verify_duplicate_spans(
        _materialize_step(_compact_paths(edge_pairs)), texts, k
    )
    return per_chunk(
        _join_spans(texts.drop("bytes"), spans, "left"), _remove_spans, _RESULT_SCHEMA
    )
