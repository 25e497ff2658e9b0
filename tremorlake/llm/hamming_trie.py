"""Hamming distance self-join on 64-bit keys, implemented by traversing binary trie node pairs."""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 2**16


class CompressedTries:
    """Path-compressed binary tries, one per segment of sorted keys.

    Nodes are indices into four arrays: `first` is the position of the node's smallest key, `prefix`
    masks the common prefix of its keys, and `zero` and `one` are its children (-1 for a leaf).
    Consecutive `bounds` delimit a segment, and keys must be distinct within each segment.
    """

    def __init__(self, keys: np.ndarray, bounds: np.ndarray):
        self.keys = keys
        levels, num_nodes = [], 0
        first, last = bounds[:-1], bounds[1:] - 1
        while len(first):
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            branches = np.flatnonzero(suffix_mask)
            num_nodes += len(first)
            children = np.full((2, len(first)), -1)
            children[:, branches] = num_nodes + np.arange(2 * len(branches)).reshape(
                2, -1
            )
            levels.append((first, ~suffix_mask, *children))
            first, last = first[branches], last[branches]
            split = self._first_reaching(
                keys[last] & ~(suffix_mask[branches] >> 1), first, last
            )
            first = np.concatenate([first, split])
            last = np.concatenate([split - 1, last])
        self.first, self.prefix, self.zero, self.one = map(np.concatenate, zip(*levels))

    def _first_reaching(self, targets: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Binary search each target's lower bound, given `keys[low] < targets <= keys[high]`."""
        while (high - low > 1).any():
            mid = (low + high) // 2
            go_left = self.keys[mid] >= targets
            low = np.where(go_left, low, mid)
            high = np.where(go_left, mid, high)
        return high

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions of all same-segment key pairs differing in at most `max_distance` bits.

        Two keys diverge at exactly one branch node, so the traversal starts from the two children
        of every branch. It is depth-first and batched, keeping memory low for any number of pairs.
        """
        min_keys = self.keys[self.first]
        branches = np.flatnonzero(self.zero >= 0)
        stack = [np.stack([self.zero[branches], self.one[branches]])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            distances = np.bitwise_count(
                (min_keys[a] ^ min_keys[b]) & self.prefix[a] & self.prefix[b]
            )
            a, b = pairs[:, distances <= max_distance]
            shallow, deep = np.where(self.prefix[a] <= self.prefix[b], [a, b], [b, a])
            is_leaf_pair = self.zero[shallow] < 0
            yield self.first[shallow[is_leaf_pair]], self.first[deep[is_leaf_pair]]
            shallow = shallow[~is_leaf_pair]
            deep = deep[~is_leaf_pair]
            if len(shallow):
                stack.append(
                    np.hstack([[self.zero[shallow], deep], [self.one[shallow], deep]])
                )
