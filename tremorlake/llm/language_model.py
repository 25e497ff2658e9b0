"""Document scoring with a GRU language model trained on the corpus.

Tokens are the ASCII-lowercased words plus one end token per document. The network predicts units
(word classes): each frequent word has its own unit, and every other word maps to a suffix bucket,
whose probability it shares in proportion to its corpus count plus 0.5. The model is therefore a
distribution over a vocabulary of any size, with one out-of-vocabulary slot per suffix bucket.

Spark counts the words and partitions the training documents into rounds and shards. Each shard
trains a replica of the current network, and the averaged parameters initialize the next round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from tremorlake.llm.arrays import prefix_sums, segment_sums, flatten_string_bytes
from tremorlake.llm.gru import Network
from tremorlake.llm.rows import has_duplicates
from tremorlake.llm.tasks import chunks, per_chunk, apply_text_udf
from tremorlake.llm.words import split_words
from tremorlake.sources.storage import materialize

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = ""
_CHUNK_BYTES = 8 * 2**20
# Bytes of text per inference batch, large enough to batch long documents together.
_NETWORK_BYTES = 64 * 2**20
# Minimum relative frequency for the lookup table. Bounds the number of words one task has to rank.
_MIN_LOOKUP_SHARE = 2**-23
# Parameter deltas are summed in fixed point so that the result is independent of summation order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network size and training hyperparameters. Training runs for exactly one epoch.

    The top `network_words` words get their own unit, and the rest share `endings` suffix buckets.
    `width` is the hidden size. A shard holds about `shard_tokens` tokens, processed in `updates`
    windows of `steps` steps. Counts for the `lookup_words` most frequent words are sent to every
    task and the rest are joined; `lookup_words` does not affect scores.
    """

    network_words: int = 2_048
    endings: int = 509
    width: int = 16
    rounds: int = 4
    shard_tokens: int = 1_000_000
    updates: int = 96
    steps: int = 16
    learning_rate: float = 0.03
    seed: int = 42
    lookup_words: int = 2**17

    def __post_init__(self):
        if (
            self.network_words + self.endings > 2**16
            or self.network_words > self.lookup_words
        ):
            raise ValueError(
                "expected at most 65,536 units, and network_words <= lookup_words"
            )


def _hash_endings(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each word's last two bytes into `[0, num_buckets)`. Words must be non-empty."""
    data, bounds = flatten_string_bytes(words)
    last = bounds[1:] - 1
    return (
        data[np.maximum(last - 1, bounds[:-1])] * np.int64(256) + data[last]
    ) % num_buckets


@dataclass(frozen=True)
class Vocabulary:
    """Counts for the end token and the most frequent words, plus the word-to-unit mapping."""

    words: pa.Array
    counts: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if absent) and its unit."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        units = self.ending_units[_hash_endings(words, len(self.ending_units))]
        has_own_unit = (ranks >= 0) & (ranks < len(self.word_units))
        units[has_own_unit] = self.word_units[ranks[has_own_unit]]
        return ranks, units

    def ended(
        self, units: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append the end unit to each text and return the updated units and bounds."""
        return np.insert(units, bounds[1:], self.word_units[0]), bounds + np.arange(
            len(bounds)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` (word, n) is in shared storage; other fields have bounded size."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    unit_mass: np.ndarray
    network: Network


def _count_tokens(chunk: pa.RecordBatch) -> Iterator[list]:
    unique_words, indices = split_words(chunk["text"], lower=True).encode()
    yield [unique_words, np.bincount(indices, minlength=len(unique_words))]
    yield [[_END_TOKEN], [len(chunk)]]


def _sum_counts_by_ending(counts_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Sum the smoothed word counts per suffix bucket."""

    def sum_chunk(chunk: pa.RecordBatch) -> Iterator[list]:
        mass = np.bincount(
            _hash_endings(chunk["text"], num_buckets),
            chunk["n"].to_numpy() + 0.5,
            num_buckets,
        )
        yield [np.arange(num_buckets), mass]

    words_df = counts_df.filter(col("word") != _END_TOKEN).selectExpr(
        "word AS text", "n"
    )
    sums_df = (
        per_chunk(words_df, sum_chunk, "ending int, mass double")
        .groupBy("ending")
        .sum("mass")
    )
    mass = np.zeros(num_buckets)
    for bucket, total in sums_df.collect():
        mass[bucket] = total
    return mass


def _build_vocabulary(
    counts_df: DataFrame,
    num_tokens: int,
    num_docs: int,
    settings: LanguageModelSettings,
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and its smoothed unit counts, numbering units by descending count."""
    # Very long words fall back to the join, which bounds the lookup table in bytes as well as rows.
    short_df = counts_df.filter(octet_length("word").between(1, 64))
    candidates_df = short_df.filter(col("n") >= num_tokens * _MIN_LOOKUP_SHARE)
    top_words = candidates_df.orderBy(desc("n"), "word").limit(
        settings.lookup_words - 1
    )
    top_words = (
        materialize(top_words)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
    )
    word_counts = np.append(num_docs, top_words["n"].to_numpy())

    word_mass = word_counts[: settings.network_words] + 0.5
    word_buckets = _hash_endings(words[1 : len(word_mass)], settings.endings)
    bucket_mass = _sum_counts_by_ending(counts_df, settings.endings) + 0.5
    bucket_mass -= np.bincount(word_buckets, word_mass[1:], settings.endings)
    mass = np.append(word_mass, bucket_mass)
    descending_order = np.argsort(-mass, kind="stable")
    units = np.split(np.argsort(descending_order).astype(np.uint16), [len(word_mass)])
    return Vocabulary(words, word_counts, *units), mass[descending_order]


def assign_training_shards(encoded_df: DataFrame, num_shards: int) -> DataFrame:
    """Assign documents (`order`, `units`) a `shard` and the number of `copies` it trains on.

    Duplicate rows are collapsed and their copies distributed round-robin to avoid shard skew.
    The `units` column is only shuffled for this if duplicates exist.
    """
    if has_duplicates(encoded_df, "order"):
        deduped_df = materialize(encoded_df.groupBy("order", "units").count())
    else:
        deduped_df = encoded_df.withColumn("count", lit(1))
    return deduped_df.selectExpr(
        "*", f"explode(sequence(1, least(count, {num_shards}))) turn"
    ).selectExpr(
        "`order`",
        "units",
        f"(pmod(`order`, {num_shards}) + turn - 1) % {num_shards} AS shard",
        f"(count - turn) div {num_shards} + 1 AS copies",
    )


def _train_round(
    sharded_df: DataFrame,
    network: Network,
    learning_rate: float,
    settings: LanguageModelSettings,
) -> Network:
    """Train one network replica per shard and return their token-weighted average."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        row_indices = np.repeat(np.arange(shard.num_rows), shard["copies"].to_numpy())
        data, _ = flatten_string_bytes(
            shard["units"].take(row_indices).combine_chunks()
        )
        units = np.frombuffer(data.tobytes(), np.uint16)
        replica = network.trained(
            units, settings.updates, settings.steps, learning_rate
        )
        # Append a constant 1 so that the same aggregation also yields the total weight.
        deltas = np.append(replica.parameters - network.parameters, 1.0)
        weighted = np.rint(
            deltas * len(units) / settings.shard_tokens * _FIXED_POINT_SCALE
        )
        return pa.table(
            {"index": np.arange(len(deltas)), "change": weighted.astype(np.int64)}
        )

    deltas_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "index bigint, change bigint"
    )
    sums = deltas_df.groupBy("index").agg(F.sum("change").alias("change")).toArrow()
    sums = sums.sort_by("index")["change"].to_numpy()
    if not sums.any():
        return network
    return network.with_parameters(network.parameters + sums[:-1] / sums[-1])


def fit_language_model(
    docs_df: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Fit a language model on `docs_df`. The result is independent of row order and cluster setup.

    Null texts are treated as empty, and every duplicate row counts. Empty input yields an
    untrained model with a uniform distribution over units.
    """
    chunk_counts_df = per_chunk(
        docs_df.select("text"), _count_tokens, "word string, n bigint", _CHUNK_BYTES
    )
    counts_df = materialize(chunk_counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    is_end = col("word") == _END_TOKEN
    totals = counts_df.agg(
        F.sum("n"), count("*"), F.sum(when(is_end, col("n")))
    ).first()
    num_tokens, num_distinct_tokens, num_docs = (total or 0 for total in totals)
    vocabulary, mass = _build_vocabulary(counts_df, num_tokens, num_docs, settings)
    network_vocab = replace(
        vocabulary, words=vocabulary.words[: settings.network_words]
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, lower=True)
        unique_words, indices = words.encode()
        units, bounds = vocabulary.ended(
            network_vocab.look_up(unique_words)[1][indices], words.bounds
        )
        buffers = [None, pa.py_buffer(bounds * units.itemsize), pa.py_buffer(units)]
        return [pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)]

    shards_per_round = (
        math.ceil(num_tokens / settings.rounds / settings.shard_tokens) or 1
    )
    sort_key = xxhash64(lit(settings.seed), "doc_id", "text")
    encoded_df = materialize(
        docs_df.select(
            sort_key.alias("order"),
            apply_text_udf(encode, "units binary", chunk_bytes=_CHUNK_BYTES)[
                "units"
            ].alias("units"),
        )
    )
    sharded_df = assign_training_shards(encoded_df, shards_per_round * settings.rounds)

    end_unit = int(vocabulary.word_units[0])
    network = Network.from_frequencies(mass, end_unit, settings.width, settings.seed)
    for round_idx in range(settings.rounds):
        round_df = sharded_df.filter(col("shard") % settings.rounds == round_idx)
        lr = settings.learning_rate * (1 - round_idx / settings.rounds)
        network = _train_round(
            round_df.repartition(shards_per_round, "shard"), network, lr, settings
        )
    return LanguageModel(
        counts_df, num_tokens, num_distinct_tokens, vocabulary, mass, network
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` per row.

    `score` is the model's log10 probability of the untruncated text. `base_score` is the unigram
    baseline with add-0.5 smoothing. A null or empty text consists of the end token only. Rows are
    scored independently, so ids may be null or duplicated. Other columns are ignored.
    """
    vocabulary = model.vocabulary
    network = model.network
    log_mass = np.log10(model.unit_mass)

    def compute_token_stats(texts: pa.Array) -> list:
        words = split_words(texts, lower=True)
        unique_words, indices = words.encode()
        ranks, units = vocabulary.look_up(unique_words)
        is_rare = (ranks < 0)[indices]
        n_rare = segment_sums(is_rare, words.bounds)
        # Treat rare words as unseen here; the join below corrects for their actual counts.
        log_counts = np.log10(np.where(ranks < 0, 0, vocabulary.counts[ranks]) + 0.5)[
            indices
        ]
        units, bounds = vocabulary.ended(units[indices], words.bounds)
        return [
            units,
            words.counts + 1,
            words.counts - n_rare + (vocabulary.counts[0] > 0),
            segment_sums(log_counts, words.bounds)
            + math.log10(vocabulary.counts[0] + 0.5),
            segment_sums(log_mass[units], bounds),
            pa.ListArray.from_arrays(
                prefix_sums(n_rare), unique_words.take(indices[is_rare])
            ),
        ]

    def score_batch(texts: pa.Array) -> list:
        *stats, rare_words = zip(
            *(
                compute_token_stats(texts[chunk])
                for chunk in chunks(texts, _CHUNK_BYTES)
            )
        )
        units, n_tokens, n_known, log_counts, log_masses = map(np.concatenate, stats)
        log_probs = network.log_likelihoods(units, prefix_sums(n_tokens)) / math.log(10)
        return [
            n_tokens,
            n_known,
            log_counts,
            log_probs - log_masses,
            pa.concat_arrays(rare_words),
        ]

    schema = "n_tokens bigint, n_known bigint, log_counts double, log_scale double, "
    schema += "rare array<string>"
    partial_df = docs_df.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        apply_text_udf(score_batch, schema, chunk_bytes=_NETWORK_BYTES).alias("read"),
    )
    partial_df = materialize(partial_df.select("row", "doc_id", "read.*"))
    rare_words_df = partial_df.select("row", explode("rare").alias("word"))
    corrections_df = (
        rare_words_df.join(model.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(count("*").alias("n_seen"), F.sum(log10(2 * col("n") + 1)).alias("gain"))
    )
    log_counts = col("log_counts") + coalesce("gain", lit(0))
    log_total = math.log10(model.tokens + 0.5 * (model.distinct_tokens + 1))
    return partial_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_seen", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_scale")).alias("score"),
    )
