"""Test the GRU against reference formulas and numerical gradients, and scores against unigrams."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    tokenize_text,
)
from tremorlake.llm import gru
from tremorlake.llm.gru import Network
from tremorlake.llm.language_model import (
    LanguageModelSettings,
    assign_training_shards,
    fit_language_model,
    score_documents,
)
from tremorlake.llm.queries import language_model_scores
from tremorlake.llm.tables import DOCUMENTS
from tremorlake.session import session_settings

SMALL_MODEL_SETTINGS = LanguageModelSettings(
    network_words=12, endings=1, rounds=2, shard_tokens=1500, steps=8, lookup_words=20
)
REPEATED_PHRASE = "one two three four five six seven"
TRAINING_TEXTS = [
    *[f"{REPEATED_PHRASE} {REPEATED_PHRASE}"] * 200,
    *(generate_text(20, seed) for seed in range(40)),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def network():
    template = Network(np.array([0, 1, 4, 9]), end=2, width=3)
    return template.with_parameters(
        np.random.default_rng(0).normal(0, 0.7, len(template.parameters))
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS), "shard", "units"),
        SMALL_MODEL_SETTINGS,
    )


def reference_log_probability(network, sequence):
    """Compute the log-probability of a sequence one unit at a time."""

    def log_softmax(weights, state):
        logits = weights @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    state, prev_unit, total = np.zeros(network.width), network.end, 0
    for unit in sequence:
        input_proj = (
            network.entry @ network.embedding[prev_unit] + network.bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (network.recurrence @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, prev_unit = network.class_of[unit], unit
        start, end = network.class_bounds[class_id : class_id + 2]
        total += log_softmax(network.classes, state)[class_id]
        total += log_softmax(network.units[start:end], state)[unit - start]
    return total


def reference_base_scores(train_texts, texts):
    """Yield the token count, known-token count and smoothed unigram score of each text."""
    counts = Counter(
        token
        for text in train_texts
        for token in [*tokenize_text(text, lower=True), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*tokenize_text(text, lower=True), None]]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((n + 0.5) / total) for n in freqs
        )


def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_UNITS_AT_ONCE", 8)
    monkeypatch.setattr(gru, "_SEQUENCES_AT_ONCE", 3)
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.choice([0, 1, 3, 4, 5, 8], size), 2] for size in (0, 50, 3, 17, 3, 0, 21)
    ]
    bounds = np.cumsum([0, *map(len, sequences)])
    scores = network.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16), bounds
    )
    assert scores == pytest.approx(
        [reference_log_probability(network, seq) for seq in sequences], rel=1e-4
    )


def test_backpropagation_matches_numerical_gradient(network):
    units = np.array([0, 5, 3, 2, 8, 1, 4, 7, 6, 2], np.uint16)
    positions = np.array([0, 6]) + np.arange(6)[:, None]
    ends = np.array([6, 10])
    state = np.full((3, 2), 0.3, np.float32)
    gradient = network.with_parameters(None)
    network.window(units, positions, ends, state, gradient)

    def compute_loss(delta):
        perturbed = network.with_parameters(network.parameters + delta)
        return -perturbed.window(units, positions, ends, state)[0].sum()

    deltas = 0.01 * np.eye(len(network.parameters))
    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02 for delta in deltas
    ]
    assert gradient.parameters == pytest.approx(numerical_gradient, abs=5e-3)


def test_model_learns_word_order(spark, model):
    texts = [
        f"{REPEATED_PHRASE} {REPEATED_PHRASE}",
        " ".join(sorted(REPEATED_PHRASE.split() * 2)),
    ]
    scored = score_documents(documents(spark, texts), model)
    (_, ordered_base, ordered), (_, shuffled_base, shuffled) = collect_rows(
        scored, "doc_id", "base_score", "score"
    )
    assert ordered_base == pytest.approx(shuffled_base)
    assert ordered > ordered_base + 5 > shuffled + 5


def test_counts_are_exact_for_edge_cases_and_words_outside_lookup(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[210],
        TRAINING_TEXTS[210],
        f"{generate_text(30_000, 99)} never-seen",
    ]
    ids = [None, None, *range(len(texts) - 5), 7, 7, 7]
    scored = score_documents(
        with_conflicting_columns(documents(spark, texts, ids), "row", "score"), model
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(ids, reference_base_scores(TRAINING_TEXTS, texts))
    ]
    assert_rows(scored.drop("score"), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scored, "score"))


def test_untrained_model_matches_unigram_baseline(spark):
    docs = documents(spark, TRAINING_TEXTS[195:])
    settings = LanguageModelSettings(12, 1, rounds=1, learning_rate=0, lookup_words=20)
    scored = score_documents(
        docs, fit_language_model(docs.where("doc_id % 2 = 0"), settings)
    )
    base_scores, scores = zip(*collect_rows(scored, "base_score", "score"))
    assert scores == pytest.approx(base_scores, rel=1e-5)


def test_model_is_independent_of_partitioning(spark, model):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        retrained = fit_language_model(
            documents(spark, TRAINING_TEXTS).repartition(5), SMALL_MODEL_SETTINGS
        )
    assert (retrained.network.parameters == model.network.parameters).all()


def test_heavily_duplicated_row_is_balanced_across_shards(spark):
    encoded = spark.range(1203).selectExpr(
        "if(id < 800, id, -1) AS `order`", "X'0100' AS units"
    )
    shard_sizes = assign_training_shards(encoded, 8).groupBy("shard").sum("copies")
    assert_rows(
        shard_sizes, [(shard, 151 if shard in (7, 0, 1) else 150) for shard in range(8)]
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    scored = score_documents(documents(spark, ["a b"]), model)
    assert collect_rows(scored) == [(0, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5)))]
    assert score_documents(documents(spark, []), model).isEmpty()


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, corpus_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(DOCUMENTS, corpus_dir)
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    train_texts = [text for doc_id, text in texts.items() if not is_held_out[doc_id]]
    train_tokens = sum(len(tokenize_text(text)) + 1 for text in train_texts)
    expected = [
        (doc_id, is_held_out[doc_id], n_tokens, n_known, train_tokens, base_score)
        for doc_id, (n_tokens, n_known, base_score) in zip(
            texts, reference_base_scores(train_texts, texts.values())
        )
    ]
    scored = language_model_scores(spark, corpus_dir)
    assert_rows(scored.drop("score"), expected)
    held_out = scored.where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9
