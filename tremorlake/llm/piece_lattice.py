"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tremorlake.llm.arrays import run_bounds, flatten_string_bytes


class PieceTrie:
    """Byte trie for matching subword pieces. A leading space anchors a piece to the word start."""

    def __init__(self, pieces: Sequence[bytes]):
        self.size = len(pieces)
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            terminal_nodes.append(node)
        # A node's id is the index of its incoming (parent, byte) transition.
        self.steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions), -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every match, shortest first."""
        matches = []
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        padded = np.append(data, ord(" "))
        while len(starts):
            nodes = self.steps.get_indexer(nodes * 256 + padded[starts + len(matches)])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self.piece_at[nodes]
            match_starts = starts[pieces >= 0]
            matches.append(
                (match_starts, match_starts + len(matches) + 1, pieces[pieces >= 0])
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for one or more words: a node per byte boundary and an edge per piece.

    Edges are grouped by offset within the word and by length. Edges in a group never share a node,
    so each group is processed for all words in one vectorized step. Sums are computed in log space
    to stay numerically stable for words of any length.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, bounds = flatten_string_bytes(pc.binary_join_element_wise("", words, " "))
        starts, ends, pieces = trie.occurrences(data)
        word_indices = np.repeat(np.arange(len(words)), np.diff(bounds))[starts]
        offsets = starts - bounds[word_indices]
        order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max())), kind="stable"
        )
        self.words = word_indices[order]
        self.pieces = pieces[order]
        self.sources, self.targets = (
            starts[order] + self.words,
            ends[order] + self.words,
        )
        group_bounds = run_bounds(offsets[order] << 32 | self.targets - self.sources)
        self.groups = [slice(*group) for group in pairwise(group_bounds)]
        self.first_nodes = bounds[:-1] + np.arange(len(words))
        self.last_nodes = bounds[1:] + np.arange(len(words))

    def _sweep(self, log_probs, start_nodes, sources, targets, groups) -> np.ndarray:
        log_sums = np.full((self.last_nodes[-1] + 1, *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        for group in groups:
            incoming = log_sums.take(sources[group], 0) + log_probs.take(
                self.pieces[group], 0
            )
            log_sums[targets[group]] = np.logaddexp(
                log_sums.take(targets[group], 0), incoming
            )
        return log_sums

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self.first_nodes, self.sources, self.targets, self.groups
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood for each column of piece log probabilities."""
        return self._forward(log_probs)[self.last_nodes]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        forward = self._forward(log_probs)
        backward = self._sweep(
            log_probs,
            self.last_nodes,
            self.targets,
            self.sources,
            reversed(self.groups),
        )
        edge_log_probs = (
            forward[self.sources] + log_probs[self.pieces] + backward[self.targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self.last_nodes][self.words])
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probs)
        )
