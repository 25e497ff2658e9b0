"""Detect benchmark contamination in documents, including reformatted or lightly edited items.

For each distinct item size, a window slides over the text with a stride of one word. Its SimHash is
looked up block by block in an index of item fingerprints, which returns every item of that size
within the Hamming radius. Candidates are verified by exact weighted Jaccard similarity of shingles.

Shingles are weighted by byte length, so runs of short function words contribute least. A window is
only fingerprinted if it could pass verification: the weighted fraction of its shingles that occur
in the benchmark must reach the similarity threshold. This prefilter has no false negatives.

An edited copy can be at any Hamming distance from its item, so no radius guarantees full recall.
When a text contains enough of an item's shingles but no exact match, windows outside the radius are
pruned using the weight they share with that item, and the rest are verified too.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tremorlake.llm.arrays import expand_ranges, prefix_sums, run_bounds, simhash
from tremorlake.llm.rows import unwrap_row, wrap_row
from tremorlake.llm.tasks import apply_text_udf, sanitize_utf8
from tremorlake.llm.words import split_normalized_words
from tremorlake.sources.storage import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, start: int, end: int, distance: int, similarity: double>>"
_PROBE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class MatchSettings:
    """Matching parameters. A window matches an item at a similarity of at least `min_similarity`.

    `radius`, `blocks` and `index_bytes` only affect performance. The index splits fingerprints into
    `blocks` to find those within `radius` bits. It is sent to every task, so a benchmark with more
    than `index_bytes` of text is processed in multiple passes.
    """

    shingle_words: int = 3
    radius: int = 15
    min_similarity: float = 0.5
    blocks: int = 8
    index_bytes: int = 8 * 2**20


class Match(NamedTuple):
    """A word span `[start, end)` of a text that matches a benchmark item."""

    item_id: int | None
    start: int
    end: int
    distance: int
    similarity: float


def _compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    num_offsets = len(hashes) + 1
    deltas = np.bincount(starts, minlength=num_offsets) - np.bincount(
        ends, minlength=num_offsets
    )
    covered = np.flatnonzero(np.cumsum(deltas))
    starts = np.searchsorted(covered, starts)
    ends = np.searchsorted(covered, ends)
    return simhash(hashes[covered], starts, ends, weights[covered])


class Shingles:
    """Shingle hashes and weights for a batch of texts, with per-text offsets in `bounds`."""

    def __init__(self, texts: pa.Array, size: int):
        words = split_normalized_words(texts)
        starts, self.texts = words.windows(size)
        self.hashes = words.window_hashes(size)[starts]
        self.weights = words.offsets[starts + size] - words.offsets[starts] - size
        self.bounds = np.searchsorted(starts, words.bounds)

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a range."""
        bag, span = Counter(), slice(start, end)
        for shingle, weight in zip(
            self.hashes[span].tolist(), self.weights[span].tolist()
        ):
            bag[shingle] += weight
        return bag

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each range, skipping shingles that no range covers."""
        return _compute_fingerprints(self.hashes, self.weights, starts, ends)


class HammingIndex:
    """Finds all fingerprints of a given group within a Hamming radius, using multi-index hashing.

    Two fingerprints within the radius have at least one block that differs by at most
    `radius // blocks` bits, so each block is indexed under every value within that distance.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, num_blocks: int
    ):
        self.fingerprints = fingerprints
        self.radius = radius
        self.blocks = list(
            pairwise(64 * block // num_blocks for block in range(num_blocks + 1))
        )
        self.tables = []
        for low, high in self.blocks:
            flip_masks = [
                sum(1 << bit for bit in bits)
                for num_flips in range(radius // num_blocks + 1)
                for bits in combinations(range(high - low), num_flips)
            ]
            keys = (
                self._keys(fingerprints, groups, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self.tables.append(
                (keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, groups: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        block = (fingerprints >> low) & ((1 << high - low) - 1)
        return groups << high - low | block.astype(np.int64)

    def search(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return a (query index, fingerprint index, distance) row per pair within the radius."""
        results = [np.zeros((0, 3), np.int64)]
        for (low, high), (keys, postings) in zip(self.blocks, self.tables):
            query_keys = self._keys(fingerprints, groups, low, high)
            bucket_starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - bucket_starts
            for start, end in pairwise(
                run_bounds(np.cumsum(counts) // _PROBE_BATCH_SIZE)
            ):
                entries, queries = expand_ranges(
                    bucket_starts[start:end], counts[start:end]
                )
                queries = queries + start
                candidates = postings[entries]
                distances = np.bitwise_count(
                    fingerprints[queries] ^ self.fingerprints[candidates]
                )
                results.append(
                    np.stack([queries, candidates, distances], 1)[
                        distances <= self.radius
                    ]
                )
        return np.unique(np.vstack(results), axis=0)


class BenchmarkIndex:
    """Search index over the shingles and fingerprints of benchmark items."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self.settings = settings
        self.shingles = Shingles(items["text"].combine_chunks(), settings.shingle_words)
        self.known = pd.Index(np.unique(self.shingles.hashes))
        non_empty = np.flatnonzero(np.diff(self.shingles.bounds))
        self.ids = items["item_id"].take(non_empty).to_pylist()
        self.starts, self.ends = (
            self.shingles.bounds[non_empty],
            self.shingles.bounds[non_empty + 1],
        )
        fingerprints = self.shingles.fingerprints(self.starts, self.ends)
        sizes = self.ends - self.starts
        self.sizes = np.unique(sizes)
        self.index = HammingIndex(fingerprints, sizes, settings.radius, settings.blocks)

        positions, item_indices = expand_ranges(self.starts, sizes)
        self.weights = np.bincount(item_indices, self.shingles.weights[positions])
        order = np.argsort(self.shingles.hashes)
        self.holders, self.held_weights = (
            item_indices[order],
            self.shingles.weights[order],
        )
        self.holder_bounds = run_bounds(self.shingles.hashes[order])

    def _windows(self, shingles: Shingles) -> Iterator[np.ndarray]:
        """Yield (starts, ends, item sizes) batches of windows that could reach `min_similarity`."""
        in_benchmark = self.known.get_indexer(shingles.hashes) >= 0
        cum_margin = prefix_sums(
            shingles.weights * (in_benchmark - self.settings.min_similarity + 1e-6)
        )
        text_starts = shingles.bounds[:-1]
        text_ends = shingles.bounds[1:]
        text_passes = (text_ends > text_starts) & (
            cum_margin[text_ends] >= cum_margin[text_starts]
        )
        batch = []
        for size in self.sizes:
            starts = np.flatnonzero(cum_margin[size:] >= cum_margin[:-size])
            starts = starts[shingles.texts[starts] == shingles.texts[starts + size - 1]]
            starts = np.append(
                starts, text_starts[text_passes & (text_ends - text_starts < size)]
            )
            ends = np.minimum(starts + size, text_ends[shingles.texts[starts]])
            batch.append(np.stack([starts, ends, np.full(len(starts), size)]))
            if (
                size == self.sizes[-1]
                or sum(part.size for part in batch) > _PROBE_BATCH_SIZE
            ):
                yield np.hstack(batch)
                batch = []

    def _sharing(self, shingles: Shingles) -> Iterator[tuple[int, int]]:
        """Yield (text, item) pairs where the item's weighted containment reaches the threshold."""
        shingle_ids = self.known.get_indexer(shingles.hashes)
        for text_idx in np.unique(shingles.texts[shingle_ids >= 0]):
            shared_ids = shingle_ids[
                shingles.bounds[text_idx] : shingles.bounds[text_idx + 1]
            ]
            shared_ids = np.unique(shared_ids[shared_ids >= 0])
            starts = self.holder_bounds[shared_ids]
            entries, _ = expand_ranges(
                starts, self.holder_bounds[shared_ids + 1] - starts
            )
            items, inverse = np.unique(self.holders[entries], return_inverse=True)
            containment = (
                np.bincount(inverse, self.held_weights[entries]) / self.weights[items]
            )
            yield from (
                (text_idx, item_idx)
                for item_idx in items[containment >= self.settings.min_similarity]
            )

    def _distant(self, shingles: Shingles, text_idx: int, item_idx: int) -> np.ndarray:
        """Return (start, end, distance) rows for an item's candidate windows outside the radius."""
        text_start, text_end = shingles.bounds[text_idx : text_idx + 2]
        hashes = shingles.hashes[text_start:text_end]
        weights = shingles.weights[text_start:text_end]
        item_hashes = self.shingles.hashes[self.starts[item_idx] : self.ends[item_idx]]
        size = min(len(item_hashes), len(hashes))
        cum_weights = prefix_sums(weights)
        cum_shared = prefix_sums(weights * np.isin(hashes, item_hashes))
        shared = cum_shared[size:] - cum_shared[:-size]
        upper_bound = shared / (
            cum_weights[size:] - cum_weights[:-size] + self.weights[item_idx] - shared
        )
        starts = np.flatnonzero(upper_bound >= self.settings.min_similarity)
        fingerprints = _compute_fingerprints(hashes, weights, starts, starts + size)
        distances = np.bitwise_count(fingerprints ^ self.index.fingerprints[item_idx])
        windows = np.stack(
            [text_start + starts, text_start + starts + size, distances], 1
        )
        return windows[distances > self.settings.radius]

    def _similarity(self, window_bag: Counter, item_idx: int) -> float:
        item_bag = self.shingles.bag(self.starts[item_idx], self.ends[item_idx])
        intersection = (window_bag & item_bag).total()
        return intersection / (window_bag.total() + item_bag.total() - intersection)

    def matches(self, texts: pa.Array) -> list[list[list[Match]]]:
        """Return, for each text, the best-matching window of every item it contains."""
        shingles = Shingles(texts, self.settings.shingle_words)
        best_matches = [{} for _ in range(len(texts))]

        def has_exact_match(text_idx: int, item_idx: int) -> bool:
            return (
                item_idx in best_matches[text_idx]
                and best_matches[text_idx][item_idx].similarity == 1
            )

        def update_best_match(
            item_idx: int, start: int, end: int, distance: int
        ) -> None:
            text_idx = shingles.texts[start]
            if has_exact_match(text_idx, item_idx):
                return
            best = best_matches[text_idx].get(item_idx)
            similarity = self._similarity(shingles.bag(start, end), item_idx)
            start = start - shingles.bounds[text_idx]
            end = end - shingles.bounds[text_idx]
            is_better = not best or (similarity, -start) > (
                best.similarity,
                -best.start,
            )
            if is_better and similarity >= self.settings.min_similarity:
                end += self.settings.shingle_words - 1
                best_matches[text_idx][item_idx] = Match(
                    self.ids[item_idx], start, end, distance, similarity
                )

        for starts, ends, sizes in self._windows(shingles):
            hits = self.index.search(shingles.fingerprints(starts, ends), sizes)
            # Verify the nearest hits first, so an exact match skips the pair's remaining windows.
            for window, item_idx, distance in hits[
                np.argsort(hits[:, 2], kind="stable")
            ].tolist():
                update_best_match(item_idx, starts[window], ends[window], distance)
        for text_idx, item_idx in self._sharing(shingles):
            if not has_exact_match(text_idx, item_idx):
                for window in self._distant(shingles, text_idx, item_idx).tolist():
                    update_best_match(item_idx, *window)
        return [[list(by_item.values()) for by_item in best_matches]]


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_passes = math.ceil(total_bytes / settings.index_bytes)
    matched = wrap_row(docs, matches=array().cast(_MATCHES_TYPE))
    for pass_idx in range(num_passes):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_idx
        )
        index = BenchmarkIndex(shard.where("text <> ''").toArrow(), settings)
        new_matches = apply_text_udf(
            index.matches, f"found {_MATCHES_TYPE}", sanitize_utf8("row.text")
        )["found"]
        # Materialize previous passes so their indexes aren't serialized into this pass's tasks.
        previous = materialize(matched) if pass_idx else matched
        matched = previous.withColumn(
            "matches", sort_array(concat("matches", new_matches))
        )
    return matched


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add a `matches` column with the best window for each `benchmark` item (item_id, text) found.

    A match holds the `item_id`, the window's word span `[start, end)`, its Hamming `distance` and
    its `similarity`. Ties go to the earliest window. Words are case-insensitive runs of letters and
    digits. Texts are searched in full, and a text shorter than an item is compared as a whole.

    Texts and items that are null or shorter than one shingle never match, and an empty benchmark
    yields no matches. Benchmark items are deduplicated. Documents are processed independently,
    without a shuffle. An existing `matches` column is overwritten.
    """
    return unwrap_row(_match_documents(docs, benchmark, settings), "matches")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows, unchanged, for which `find_benchmark_items` finds no match."""
    return unwrap_row(
        _match_documents(docs, benchmark, settings).where(F.size("matches") == 0)
    )
