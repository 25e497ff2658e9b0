"""Language identification using unigram models over the subword pieces of a public tokenizer.

Each language has its own distribution over the same fixed vocabulary. A text's probability is the
sum over all its segmentations, computed exactly by the forward algorithm. Pieces never cross word
boundaries, so the sum factorizes over words and each distinct word in a chunk is scored once.
An additional uniform background model represents anything not seen in training. Without it, noise
and unknown languages would be assigned to the nearest language with full confidence.

Training uses expectation-maximisation (EM) on the word counts of all labelled documents: tasks
compute expected piece counts, and Spark aggregates them.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tremorlake.llm.arrays import segment_sums
from tremorlake.llm.piece_lattice import Lattice, PieceTrie
from tremorlake.llm.rows import unwrap_row, wrap_row
from tremorlake.llm.tasks import chunks, per_chunk, apply_text_udf
from tremorlake.llm.words import split_normalized_words
from tremorlake.operators.small_tables import collect_bounded
from tremorlake.sources.storage import materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
# Caps the size of the model sent to every task. Exceeding this many labels raises an error.
MAX_LANGUAGES = 256

_CHUNK_BYTES = 8 * 2**20
# Size limit for one lattice: bytes of words times the number of languages scored.
_LATTICE_CELLS = 2**19
# Interpolation weight of the cross-language average, so a loanword can't rule out a language.
_SMOOTHING_WEIGHT = 0.01
# Prior odds of the background model against any one language, set low enough that an isolated
# name or code doesn't outweigh them.
_UNLEARNED_ODDS = 1e-9


def read_pieces(path: str | None = None) -> list[bytes]:
    """Return the lowercased alphabetic pieces of a SentencePiece model, plus all single bytes.

    `path` defaults to `VOCABULARY_FILE` in the directory given by the TOKENIZER_DIR environment
    variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    raw_pieces = tokenizer.id_to_piece(list(range(tokenizer.vocab_size())))
    normalized = (
        piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").lower() for piece in raw_pieces
    )
    pieces = {
        piece.encode() for piece in normalized if piece.removeprefix(" ").isalpha()
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: the log-probability of each piece (rows) in each language (columns)."""

    trie: PieceTrie
    languages: list[str]
    log_pieces: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return natural log-likelihoods by (text, language), with the background model last."""
        uniform = np.full(self.trie.size, -np.log(self.trie.size))
        log_probs = np.column_stack([self.log_pieces, uniform])
        words = split_normalized_words(texts, digits=False)
        unique_words, indices = words.encode()
        word_scores = np.zeros((len(unique_words), log_probs.shape[1]))
        for batch in chunks(unique_words, _LATTICE_CELLS // log_probs.shape[1]):
            word_scores[batch] = Lattice(
                unique_words[batch], self.trie
            ).log_likelihoods(log_probs)
        return np.stack(
            [segment_sums(column[indices], words.bounds) for column in word_scores.T], 1
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top language and its posterior against the rest and the background."""
        labels = pa.array([UNDETERMINED, *self.languages])
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        if self.languages and has_letters.true_count:
            log_likelihoods = self.log_likelihoods(texts.filter(has_letters))
            log_likelihoods[:, -1] += np.log(_UNLEARNED_ODDS)
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            mask = has_letters.to_numpy(zero_copy_only=False)
            label_indices[mask] = log_likelihoods[:, :-1].argmax(axis=1) + 1
            scores[mask] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return labels.take(label_indices), scores


def _count_words(chunk: pa.RecordBatch) -> Iterator[list]:
    for language in chunk["lang"].unique():
        texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
        unique_words, indices = split_normalized_words(texts, digits=False).encode()
        counts = np.bincount(indices, minlength=len(unique_words))
        yield [pa.repeat(language, len(unique_words)), unique_words, counts]


def _run_em_step(
    model: LanguageIdentifier, word_counts: DataFrame
) -> LanguageIdentifier:
    """Run one EM iteration and return the updated model."""

    def compute_expected_counts(chunk: pa.RecordBatch) -> Iterator[list]:
        for language in chunk["lang"].unique():
            language_rows = chunk.filter(pc.equal(chunk["lang"], language))
            language_idx = model.languages.index(language.as_py())
            counts = np.zeros(model.trie.size)
            log_probs = model.log_pieces[:, language_idx].copy()
            for batch in chunks(language_rows["text"], _LATTICE_CELLS // 2):
                lattice = Lattice(language_rows["text"][batch], model.trie)
                counts += lattice.expected_counts(
                    log_probs, language_rows["n"][batch].to_numpy()
                )
            piece_ids = np.flatnonzero(counts)
            yield [piece_ids, np.full(len(piece_ids), language_idx), counts[piece_ids]]

    partial_counts = per_chunk(
        word_counts, compute_expected_counts, "piece int, language int, uses double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros_like(model.log_pieces)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    language_probs = counts / counts.sum(axis=0)
    shared_probs = (
        language_probs.mean(axis=1, keepdims=True) + 1 / model.trie.size
    ) / 2
    smoothed = (
        1 - _SMOOTHING_WEIGHT
    ) * language_probs + _SMOOTHING_WEIGHT * shared_probs
    return LanguageIdentifier(model.trie, model.languages, np.log(smoothed))


def fit_language_identifier(
    docs: DataFrame, vocabulary_path: str | None = None, num_iterations: int = 2
) -> LanguageIdentifier:
    """Fit a model on the `text` of rows with a non-null `lang`, starting from a uniform model.

    Rows are not deduplicated. A language is included if at least one of its texts contains a word.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    partial_counts = per_chunk(
        labelled, _count_words, "lang string, text string, n bigint", _CHUNK_BYTES
    )
    word_counts = materialize(
        partial_counts.groupBy("text", "lang").agg(F.sum("n").alias("n"))
    )
    labels = collect_bounded(
        word_counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    trie = PieceTrie(read_pieces(vocabulary_path))
    uniform = np.full((trie.size, len(labels)), -np.log(trie.size))
    model = LanguageIdentifier(trie, sorted(label for (label,) in labels), uniform)
    for _ in range(num_iterations if labels else 0):
        model = _run_em_step(model, word_counts)
    return model


def _predict_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    prediction = apply_text_udf(
        model.predict, "lang_pred string, score double", chunk_bytes=_CHUNK_BYTES
    )
    return wrap_row(docs, guess=prediction).select("row", "guess.*")


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred` and its probability `score`, based only on each row's full `text`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Noise and unseen languages get the nearest language with a score near 0. Ties
    are broken alphabetically. Rows are processed independently, without a shuffle. Existing
    `lang_pred` and `score` columns are overwritten.
    """
    return unwrap_row(_predict_languages(docs, model), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageIdentifier, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose `identify_languages` score is positive and >= `min_score`."""
    return unwrap_row(
        _predict_languages(docs, model).filter(f"score > 0 AND score >= {min_score}")
    )
