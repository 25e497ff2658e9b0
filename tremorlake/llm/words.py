"""Vectorized tokenization of text batches, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tremorlake.llm.arrays import expand_ranges, prefix_sums, flatten_string_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_ASCII_NON_ALNUM_CHARS = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)
_UNICODE_NON_ALNUM_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# The multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    `spaced` is a UTF-8 buffer of all words, each followed by one space. Word `i` starts at byte
    `offsets[i]`, and text `t` spans the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    spaced: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def passage(self, start: int, end: int) -> bytes:
        """Return the words in the non-empty range `[start, end)`, joined by spaces."""
        return self.spaced[self.offsets[start] : self.offsets[end] - 1]

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.spaced)]
        words = pa.Array.from_buffers(pa.large_string(), len(self.offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        vocabulary = pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string())
        return vocabulary, encoded.indices.to_numpy()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each `size`-word n-gram within a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each `size`-word n-gram, ignoring text boundaries."""
        vocabulary, indices = self.encode()
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            indices
        ]
        ngram_size = 1
        while ngram_size < size:
            step = min(ngram_size, size - ngram_size)
            hashes = hashes[:-step] * np.uint64(_STEP) + hashes[step:]
            hashes ^= hashes >> 31
            hashes *= np.uint64(_SCRAMBLE)
            ngram_size += step
        return hashes


def _tokenize(texts: pa.Array, separators: str) -> TokenizedTexts:
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    content, text_bounds = flatten_string_bytes(padded_texts)
    to_spaces = bytes.maketrans(separators.encode(), b" " * len(separators))
    content = np.frombuffer(content.tobytes().translate(to_spaces), np.uint8)
    keep_mask = content != _SPACE
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    keep_mask[ends] = True
    offsets = prefix_sums(ends - starts + 1)
    return TokenizedTexts(
        content[keep_mask].tobytes(), offsets, np.searchsorted(starts, text_bounds)
    )


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Tokenize into `WORD_PATTERN` matches, optionally lowercasing A-Z. Nulls yield no words."""
    return _tokenize(pc.ascii_lower(texts) if lower else texts, string.whitespace)


def split_normalized_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and digits, discarding formatting."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_NON_ALNUM_PATTERN, " ")
    )
    return _tokenize(
        normalized,
        _ASCII_NON_ALNUM_CHARS if digits else _ASCII_NON_ALNUM_CHARS + string.digits,
    )
