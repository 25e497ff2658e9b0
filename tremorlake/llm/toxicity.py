"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Each document gets a per-word log-likelihood ratio between the two models. Platt scaling, fitted to
the labels, converts that ratio to a probability.

All unigrams and bigrams are counted per class. With raw counts, sampling noise from neutral words
would overwhelm the few discriminative ones. Class counts are therefore smoothed towards the pooled
counts, with stronger shrinkage where the difference between classes is more likely to be noise.

Counts and models are Spark tables that key words, bigrams and texts by 64-bit hashes. The shuffle
data is larger than the input text, so the expensive steps process one hash shard at a time, and
each intermediate table is deleted once the next has been built from it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    rint,
    shiftleft,
    sqrt,
    tanh,
    when,
    xxhash64,
)

from tremorlake.llm.arrays import run_bounds, segment_sums
from tremorlake.llm.rows import unwrap_row, wrap_row
from tremorlake.llm.tasks import CHUNK_BYTES, per_chunk, sent_once, sanitize_utf8
from tremorlake.llm.words import split_normalized_words
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.small_tables import create_local_df
from tremorlake.session import session_settings
from tremorlake.sources.storage import materialize, materialize_by_key, scratch_tables

_CLASSES = ("ordinary", "toxic")
_COUNT_COLUMNS = (*_CLASSES, "ordinary_docs", "toxic_docs")
# Start-of-sequence token, used as the context of a text's first word.
_START_TOKEN_HASH = 0x2545F4914F6CDD1D
# Words that make up at least this fraction of all tokens are broadcast to avoid join skew.
_FREQUENT_SHARE = 2**-19
# Log-ratios are summed in fixed point so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**22
_MAX_FILTER_SLOTS = 2**21
# Number of passes (one hash shard each) for counting words and scoring texts. Neither affects scores.
_COUNTING_PASSES = 2
_SCORING_PASSES = 3
# Every step is materialized, so Spark can safely clean up its shuffle files.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the two models, which always use all words of all labelled documents.

    `discount` is subtracted from every count for smoothing. Up to `lookup_terms` of the most frequent
    words and bigrams are broadcast and the rest are joined; this limit does not affect scores.
    """

    discount: float = 0.75
    lookup_terms: int = 2**19


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return previous-token hashes, token hashes, and the token offsets that delimit each text."""
    words = split_normalized_words(texts)
    tokens = words.window_hashes(1).view(np.int64)
    previous = np.roll(tokens, 1)
    previous[words.bounds[:-1][words.counts > 0]] = _START_TOKEN_HASH
    return previous, tokens, words.bounds


@dataclass(frozen=True)
class TermLookup:
    """The broadcast part of a model: the out-of-vocabulary (OOV) term and the frequent terms.

    `rare_filter` is a single-hash Bloom filter of the remaining keys, used to prune unmatched keys
    before the join.
    """

    unseen: int
    keys: pd.Index
    terms: np.ndarray
    rare_filter: np.ndarray

    def read(self, chunk: pa.RecordBatch) -> Iterator[list]:
        """Yield (digest, key, words, known): a subtotal row per distinct text and a row per join key."""
        chunk = chunk.take(np.unique(chunk["digest"].to_numpy(), return_index=True)[1])
        previous, tokens, bounds = _hash_bigrams(chunk["text"])
        digests = chunk["digest"].to_numpy()
        token_counts = np.diff(bounds)
        token_digests = np.repeat(digests, token_counts)
        subtotals = token_counts * self.unseen
        for keys in (tokens, previous << 1, previous << 1 ^ tokens):
            term_indices = self.keys.get_indexer(keys)
            subtotals += segment_sums(np.append(self.terms, 0)[term_indices], bounds)
            bits = self.rare_filter[keys >> 6 & len(self.rare_filter) - 1] >> (
                keys & 63
            )
            rare_indices = np.flatnonzero((term_indices < 0) & bits)
            yield [
                token_digests[rare_indices],
                keys[rare_indices],
                *np.zeros((2, len(rare_indices)), np.int64),
            ]
        yield [digests, digests, np.maximum(token_counts - 1, 1), subtotals]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `rare` (key, term) is a table in shared storage; other fields have bounded size."""

    lookup: TermLookup
    rare: DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _count_ngrams(share: int, chunk: pa.RecordBatch) -> Iterator[list]:
    """Yield per-class term and document frequencies for the words in hash shard `share`.

    Both unigrams and bigrams are counted. Unigram rows have a null `previous`.
    """
    previous, tokens, bounds = _hash_bigrams(chunk["text"])
    text_indices = np.repeat(np.arange(len(chunk)), np.diff(bounds))
    labels = chunk["label"].to_numpy()
    in_shard = np.flatnonzero(tokens % _COUNTING_PASSES == share)
    previous = previous[in_shard]
    tokens = tokens[in_shard]
    text_indices = text_indices[in_shard]
    for keys in (tokens, previous << 1 ^ tokens):
        codes, unique_keys = pd.factorize(keys)
        positions = np.zeros(len(unique_keys), np.int64)
        positions[codes] = np.arange(len(keys))
        key_text_pairs = np.sort(codes * len(chunk) + text_indices)
        pair_codes, pair_texts = np.divmod(
            key_text_pairs[run_bounds(key_text_pairs)[:-1]], len(chunk)
        )
        term_freq = np.bincount(
            codes * 2 + labels[text_indices], minlength=2 * len(unique_keys)
        )
        doc_freq = np.bincount(
            pair_codes * 2 + labels[pair_texts], minlength=2 * len(unique_keys)
        )
        contexts = (
            pa.nulls(len(positions), pa.int64())
            if keys is tokens
            else previous[positions]
        )
        yield [
            contexts,
            tokens[positions],
            term_freq[::2],
            term_freq[1::2],
            doc_freq[::2],
            doc_freq[1::2],
        ]


def _with_relevance_weight(counts: DataFrame) -> DataFrame:
    """Add `weight`, the posterior probability that an n-gram's document frequency depends on the label.

    The likelihood ratio of dependence to independence is normalized for the document count. The
    prior (the fraction of label-dependent n-grams) is estimated by expectation maximization.
    """
    columns = [col(f"{name}_docs") for name in _CLASSES]
    totals = counts.agg(*map(F.sum, columns)).first()
    doc_freq = sum(columns)
    log_ratio = -log1p(sqrt(doc_freq * (math.pi / 2)))
    for class_freq, total in zip(columns, totals):
        log_ratio += coalesce(
            class_freq * log(class_freq / doc_freq * (sum(totals) / total)), lit(0)
        )

    # A log-ratio of 50 saturates the posterior for any prior, so capping it leaves few bins to collect.
    bins = counts.groupBy(rint(least(log_ratio, lit(50)) * 10) / 10).count()
    bin_values, bin_counts = np.array(sorted(bins.collect())).T
    log_odds = 0.0
    for _ in range(5_000):
        expected_relevant = bin_counts @ _sigmoid(bin_values + log_odds)
        log_odds = math.log(
            (expected_relevant + 1) / (bin_counts.sum() - expected_relevant + 1)
        )
    return counts.withColumn("weight", 1 / (1 + exp(-log_ratio - log_odds)))


def _interpolate_class_count(name: str, lower: Column, discount: float) -> Column:
    """Return a class's smoothed fraction of the pooled count.

    The class gets its own weighted, discounted count plus the fraction `lower` of the remaining mass.
    """
    discounted = {
        label: col("weight") * greatest(col(label) - discount, lit(0))
        for label in _CLASSES
    }
    total = sum(map(col, _CLASSES))
    return (discounted[name] + (total - sum(discounted.values())) * lower) / total


def _join_words(
    bigrams: DataFrame, words: DataFrame, key: str, tokens: int
) -> DataFrame:
    """Join `words` to `bigrams`, broadcasting frequent words (by `uses`) and shuffling the rest."""
    frequent = broadcast(
        words.where(col("uses") >= tokens * _FREQUENT_SHARE).drop("uses")
    )
    rare_joined = bigrams.join(frequent, key, "anti").join(
        words.drop("uses").hint("shuffle_hash"), key
    )
    return bigrams.join(frequent, key).unionByName(rare_joined)


def fit_kneser_ney(
    bigrams: DataFrame,
    weights: DataFrame,
    discount: float,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, dict[str, float]]:
    """Fit both models from `bigrams` (previous, word, ordinary, toxic, weight) and `weights` (word, weight).

    Returns the terms (key, uses, ordinary, toxic) and each class's OOV term. A word's log-probability
    is the OOV term plus up to three others: a word term for its continuation count, a context term
    for the backoff weight, and a bigram term for what the bigram count adds to the backoff.
    """
    frequency = col("ordinary") + col("toxic")
    continuation_counts = bigrams.groupBy("word").agg(
        F.sum(frequency).alias("uses"),
        count("*").alias("shared"),
        *(count_if(col(name) > 0).alias(name) for name in _CLASSES),
    )
    words = store(continuation_counts.join(weights, "word"))
    sums = (F.sum(name).alias(name) for name in ("uses", "shared", *_CLASSES))
    totals = words.agg(count("*").alias("words"), *sums).first()

    # A word's mass in a class is that class's portion of its pooled continuation probability.
    floor = discount * totals.words / (totals.words + 1) / totals.shared
    pooled = (col("shared") - discount) / totals.shared + floor
    prior = {name: totals[name] / (totals.ordinary + totals.toxic) for name in _CLASSES}
    mass = {
        name: pooled * _interpolate_class_count(name, lit(prior[name]), discount)
        for name in _CLASSES
    }
    observed_mass = words.agg(
        *(F.sum(mass[name]).alias(name) for name in _CLASSES)
    ).first()
    class_mass = {name: observed_mass[name] + floor * prior[name] for name in _CLASSES}
    masses = words.select(
        "word", "uses", *(mass[name].alias(f"{name}_mass") for name in _CLASSES)
    )

    def discounted_count(name: str) -> Column:
        lower = col(f"{name}_mass") / (col("ordinary_mass") + col("toxic_mass"))
        return (frequency - discount) * _interpolate_class_count(name, lower, discount)

    def word_term(name: str) -> Column:
        return log(col(f"{name}_mass") / (floor * prior[name])).alias(name)

    def context_term(name: str) -> Column:
        return (-log1p(col(name) / (col("freed") * class_mass[name]))).alias(name)

    def bigram_term(name: str) -> Column:
        return log1p(
            discounted_count(name) / (col("freed") * col(f"{name}_mass"))
        ).alias(name)

    bigrams = _join_words(bigrams, masses, "word", totals.uses)
    contexts = store(
        bigrams.groupBy("previous").agg(
            F.sum(frequency).alias("uses"),
            (count("*") * discount).alias("freed"),
            *(F.sum(discounted_count(name)).alias(name) for name in _CLASSES),
        )
    )
    backoff_mass = contexts.select("previous", "uses", "freed")
    bigram_terms = _join_words(bigrams, backoff_mass, "previous", totals.uses).select(
        expr("shiftleft(previous, 1) ^ word").alias("key"),
        frequency.alias("uses"),
        *map(bigram_term, _CLASSES),
    )
    word_terms = masses.select(
        col("word").alias("key"), "uses", *map(word_term, _CLASSES)
    )
    context_terms = contexts.select(
        shiftleft("previous", 1).alias("key"), "uses", *map(context_term, _CLASSES)
    )
    oov_terms = {
        name: math.log(floor * prior[name] / class_mass[name]) for name in _CLASSES
    }
    return bigram_terms.unionByName(word_terms).unionByName(context_terms), oov_terms


def _compute_log_ratios(
    examples: DataFrame, discount: float, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the toxic-to-ordinary log-ratios (key, uses, term) and the OOV log-ratio, in fixed point."""
    spark = examples.sparkSession
    schema = ", ".join(
        f"{name} bigint" for name in ("previous", "word", *_COUNT_COLUMNS)
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    with scratch_tables(spark) as store:
        with scratch_tables(spark) as store_texts:
            texts = store_texts(examples)
            shards = (
                per_chunk(texts, partial(_count_ngrams, n), schema)
                for n in range(_COUNTING_PASSES)
            )
            counts = store(
                *(shard.groupBy("previous", "word").agg(*sums) for shard in shards)
            )
        if not all(counts.agg(*map(F.sum, _CLASSES)).first()):
            return create_local_df(spark, [], "key bigint, uses bigint, term int"), 0

        weights = _with_relevance_weight(counts.where("previous IS NULL")).select(
            "word", "weight"
        )
        bigrams = _with_relevance_weight(counts.where("previous IS NOT NULL"))
        terms, oov_terms = fit_kneser_ney(bigrams, weights, discount, store)
        log_ratio = rint((col("toxic") - col("ordinary")) * _FIXED_POINT_SCALE).cast(
            "int"
        )
        log_ratios = keep(terms.select("key", "uses", log_ratio.alias("term")))
    return log_ratios, round(
        (oov_terms["toxic"] - oov_terms["ordinary"]) * _FIXED_POINT_SCALE
    )


def _split_terms_by_frequency(
    terms: DataFrame, oov_term: int, lookup_terms: int
) -> ToxicityModel:
    """Build a model with an in-memory lookup for the most frequent terms and a table for the rest."""
    histogram = sorted(terms.groupBy("uses").count().collect(), reverse=True)
    frequencies, bin_counts = np.array(histogram, np.int64).reshape(-1, 2).T
    over_limit = np.cumsum(bin_counts) > lookup_terms
    is_rare = col("uses") <= int(frequencies[over_limit].max(initial=0))
    frequent = terms.where(~is_rare).toArrow()
    rare = terms.where(is_rare).select("key", "term")

    slots = min(
        1 << (int(bin_counts[over_limit].sum()) // 8).bit_length(), _MAX_FILTER_SLOTS
    )
    by_slot = rare.groupBy(expr(f"shiftright(key, 6) & {slots - 1}").alias("slot"))
    # Spark cleans up shuffle files after a write, but not after `toArrow`.
    with scratch_tables(terms.sparkSession) as store:
        bits = expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
        slot_masks = store(by_slot.agg(bits)).toArrow()
    rare_filter = np.zeros(slots, np.int64)
    rare_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    keys = pd.Index(frequent["key"].to_numpy())
    return ToxicityModel(
        TermLookup(oov_term, keys, frequent["term"].to_numpy(), rare_filter), rare
    )


def fit_logistic(
    x: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, using Platt's label smoothing to keep both finite."""
    positives = counts[labels == 1].sum()
    negatives = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features, coefs = np.stack([x, np.ones_like(x)]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, candidate @ features) - targets * (candidate @ features)
        )

    for _ in range(50):
        probs = _sigmoid(coefs @ features)
        hessian = features * (
            counts * probs * (1 - probs)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (counts * (probs - targets)))
        coefs = min((coefs - step / 2**n_halvings for n_halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _fit_platt_scaling(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the model's log-ratios to the example labels."""
    with scratch_tables(examples.sparkSession) as store:
        scored = score_toxicity(store(examples), model, passes=1)
        # Mean log-ratios are bounded by the range of the term table, so there are few bins to collect.
        bins = scored.groupBy(F.round("log_ratio", 3), "label").count().collect()
    return fit_logistic(*np.array(sorted(bins), np.float64).reshape(-1, 3).T)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on all documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Other labels and null IDs are ignored, and examples are deduplicated by (text, label). If either
    class has no examples, all texts get the same score: the smoothed fraction of toxic examples, or
    0.5 if there are no examples at all.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    spark = docs.sparkSession
    with session_settings(spark, _STEP_SETTINGS), scratch_tables(spark) as store:
        labelled = lookup_join(
            docs.select("doc_id", "text"), store(valid_labels.distinct()), ["doc_id"]
        )
        examples = labelled.select("text", "label").distinct()
        terms, oov_term = _compute_log_ratios(examples, settings.discount, store)
        # Calibration must generalize to new texts. A term that occurs only once would be OOV if its
        # example were held out, so exclude such terms to avoid label leakage.
        calibration_model = _split_terms_by_frequency(
            terms.where("uses > 1"), oov_term, settings.lookup_terms
        )
        slope, intercept = _fit_platt_scaling(examples, calibration_model)
        model = _split_terms_by_frequency(terms, oov_term, settings.lookup_terms)
        rare = materialize_by_key(model.rare, "key")
    return replace(model, rare=rare, slope=slope, intercept=intercept)


def _sum_terms(texts: DataFrame, lookup_func: Callable, rare: DataFrame) -> DataFrame:
    """Aggregate the sum of terms (`total`) and the word count (`words`) for each `digest`."""
    schema = "digest bigint, key bigint, words bigint, known bigint"
    lookup_rows = per_chunk(texts, lookup_func, schema)
    joined = lookup_rows.join(rare.hint("shuffle_hash"), "key", "left")
    total = F.sum(when(col("words") > 0, col("known")).otherwise(col("term")))
    return joined.groupBy("digest").agg(
        total.alias("total"), F.sum("words").alias("words")
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passes: int = _SCORING_PASSES
) -> DataFrame:
    """Add `log_ratio` (per-word log-likelihood ratio) and `score` (probability that `text` is toxic).

    Words are case-insensitive runs of letters and digits, and all are scored. Null texts and texts
    without words have a log-ratio of 0. Scoring runs eagerly, one hash shard per pass; more `passes`
    use less disk and give the same scores. `docs` is scanned once per pass and again for the result.
    Existing columns with the same names as the added ones are overwritten.
    """
    digest = xxhash64(sanitize_utf8())
    texts = docs.select(digest.alias("digest"), "text")
    spark = docs.sparkSession
    shard_id = pmod(xxhash64("text"), passes)
    # Duplicate texts scale both sums equally, so the ratio is unaffected.
    log_ratio = (F.sum("total") / F.sum("words") / _FIXED_POINT_SCALE).alias(
        "log_ratio"
    )
    with session_settings(spark, _STEP_SETTINGS), scratch_tables(spark) as store:
        with sent_once(spark, model.lookup.read) as lookup_func:
            shards = (texts.where(shard_id == n) for n in range(passes))
            sums = store(
                *(_sum_terms(shard, lookup_func, model.rare) for shard in shards)
            )
        log_ratios = materialize(sums.groupBy("digest").agg(log_ratio))

    joined = lookup_join(wrap_row(docs, digest=digest), log_ratios, ["digest"], "left")
    score = 0.5 + 0.5 * tanh((model.slope * col("log_ratio") + model.intercept) / 2)
    return unwrap_row(joined.withColumn("score", score), "log_ratio", "score")
