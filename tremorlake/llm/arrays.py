"""NumPy helpers shared by the executor-side code of several operators."""

import numpy as np
import pyarrow as pa


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return prefix sums with a leading zero: `sums[b] - sums[a]` is the sum of `values[a:b]`."""
    sums = np.zeros(
        len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive `bounds`, which must run from 0 to `len(values)`."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ranges, and the range id of each index."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_ids)) + (starts - prefix_sums(lengths)[:-1])[range_ids],
        range_ids,
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `strings`, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def simhash(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the SimHash of each range of 64-bit hashes, by strict weighted majority per bit."""
    if weights is None:
        totals = ends - starts
    else:
        cum_weights = prefix_sums(weights)
        totals = cum_weights[ends] - cum_weights[starts]
    signed_hashes = hashes.view(np.int64)
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        is_set = (signed_hashes >> bit) & 1
        votes = prefix_sums(is_set if weights is None else is_set * weights)
        fingerprints |= (2 * (votes[ends] - votes[starts]) > totals).astype(
            np.uint64
        ) << bit
    return fingerprints
