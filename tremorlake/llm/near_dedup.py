"""Near-duplicate detection using SimHash and a binary trie self-join.

Fingerprints are deduplicated before comparison. Their 64 bits are split into blocks, and two
matching fingerprints can differ in at most `max_distance` blocks. Each combination of shared blocks
forms a trie prefix that must match exactly, so the subtrees below it are independent and Spark
distributes them across tasks. Each task traverses node pairs in its subtrees and emits a spanning
forest of the matches instead of every pair. The forests are then merged into connected components.
"""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tremorlake.llm.arrays import expand_ranges, prefix_sums, run_bounds, simhash
from tremorlake.llm.components import find_component_roots, union_components
from tremorlake.llm.hamming_trie import CompressedTries
from tremorlake.llm.rows import has_duplicates, unwrap_row, wrap_row
from tremorlake.llm.tasks import apply_text_udf
from tremorlake.llm.words import split_words
from tremorlake.operators.joins import lookup_join
from tremorlake.session import get_shuffle_partitions
from tremorlake.sources.storage import materialize

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching criteria and partitioning settings.

    `shared_blocks` and `task_rows` do not affect the result. More `shared_blocks` give smaller
    subtrees but replicate each fingerprint more: at distance 4, two give 15 replicas with 21-bit
    prefixes and three give 35 with 27-bit prefixes. `task_rows` is the approximate number of
    fingerprints processed at once.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shared_blocks: int = 2
    task_rows: int = 100_000

    def root_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of shared blocks."""
        num_blocks = self.max_distance + self.shared_blocks
        bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
        block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        masks = [
            sum(subset) for subset in combinations(block_masks, self.shared_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def text_fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes."""

    def hash_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, lower=True)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts, doc_indices = expand_ranges(words.bounds[:-1], shingle_counts)
        ends = np.minimum(starts + shingle_words, words.bounds[1:][doc_indices])
        spans = zip(words.offsets[starts].tolist(), (words.offsets[ends] - 1).tolist())
        hash_fn = xxhash.xxh64_intdigest
        text_bytes = words.spaced
        hashes = np.array(
            [hash_fn(text_bytes[a:b], _HASH_SEED) for a, b in spans], np.uint64
        )
        bounds = prefix_sums(shingle_counts)
        return [simhash(hashes, bounds[:-1], bounds[1:]).view(np.int64)]

    return apply_text_udf(hash_batch, "bits bigint", chunk_bytes=2**18)["bits"]


def _partition_into_subtrees(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Replicate each fingerprint to every `subtree` in which it must be compared.

    Subtrees larger than `task_rows` are salted into slices, and each pair of slices is a subtree.
    """
    masks = array(*(lit(mask).cast("bigint") for mask in settings.root_masks()))
    keyed_df = fingerprints_df.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS root")
    num_slices = ceil(count("*") / settings.task_rows).alias("slices")
    hot_keys_df = materialize(
        keyed_df.groupBy("root").agg(num_slices).filter("slices > 1")
    )
    return (
        lookup_join(keyed_df, hot_keys_df, ["root"], "left")
        .fillna({"slices": 1})
        .withColumn("own", expr("pmod(xxhash64(fingerprint), slices)"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .selectExpr(
            "fingerprint", "xxhash64(root, least(own, other), own + other) AS subtree"
        )
    )


def _find_spanning_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return spanning edges that connect distinct fingerprints within the Hamming threshold."""
    max_distance = settings.max_distance

    def build_forest(table: pa.Table) -> pa.Table:
        nodes = table["fingerprint"].to_numpy()
        subtrees = table["subtree"].to_numpy()
        order = np.lexsort((nodes.view(np.uint64), subtrees))
        unique_nodes, node_indices = np.unique(nodes[order], return_inverse=True)
        roots = np.arange(len(unique_nodes))
        tries = CompressedTries(
            nodes[order].view(np.uint64), run_bounds(subtrees[order])
        )
        for left, right in tries.close_pairs(max_distance):
            union_components(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(unique_nodes)))
        return pa.table(
            {"node": unique_nodes[non_roots], "target": unique_nodes[roots[non_roots]]}
        )

    num_rows = fingerprints_df.count() * len(settings.root_masks())
    num_tasks = max(
        math.ceil(num_rows / settings.task_rows),
        get_shuffle_partitions(fingerprints_df.sparkSession),
    )
    tasks_df = _partition_into_subtrees(fingerprints_df, settings).withColumn(
        "task", pmod("subtree", lit(num_tasks))
    )
    return tasks_df.groupBy("task").applyInArrow(
        build_forest, "node bigint, target bigint"
    )


def _compute_fingerprints(
    docs_df: DataFrame, key: Column, settings: SimHashSettings
) -> DataFrame:
    fingerprint = text_fingerprint(settings.shingle_words).alias("fingerprint")
    return materialize(docs_df.select(key, fingerprint))


def _with_component_roots(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Add `root`, the minimum fingerprint in each row's connected component."""
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    roots_df = find_component_roots(_find_spanning_edges(distinct_df, settings))
    joined_df = lookup_join(
        fingerprints_df, roots_df.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Texts are split on whitespace, ASCII-lowercased and never truncated. A text shorter than one
    shingle is treated as a single shingle. Null or blank texts get fingerprint zero, which is
    matched like any other. Duplicate rows are preserved. `component_id` is null only if all ids in
    the component are null. Other columns are ignored.
    """
    components_df = materialize(
        _with_component_roots(
            _compute_fingerprints(docs_df, col("doc_id"), settings), settings
        )
    )
    labels_df = components_df.groupBy("root").agg(
        F.min("doc_id").alias("name"), count("*").alias("size")
    )
    duplicate_groups_df = materialize(labels_df.filter("size > 1").drop("size"))
    return lookup_join(components_df, duplicate_groups_df, ["root"], "left").select(
        "doc_id", "fingerprint", coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the minimum id is kept (nulls last), with ties broken by content. Texts go through
    a single hash join. They are only sorted when rows share both id and text, so that those
    duplicates collapse before the shuffle.
    """
    key = struct("doc_id", xxhash64("text").alias("text_hash"))
    fingerprints_df = _compute_fingerprints(docs_df, key.alias("key"), settings)
    min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
    canonical_keys_df = (
        _with_component_roots(fingerprints_df, settings).groupBy("root").agg(min_key)
    )
    keyed_df = wrap_row(docs_df, key=key)
    if has_duplicates(fingerprints_df, "key"):
        dedup_window = Window.partitionBy("key").orderBy(
            to_json(col("row").dropFields("text"))
        )
        keyed_df = keyed_df.withColumn("copy", row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    return unwrap_row(
        keyed_df.join(canonical_keys_df.hint("shuffle_hash"), "key", "left_semi")
    )
