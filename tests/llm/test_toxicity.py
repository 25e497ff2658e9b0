"""Test Kneser-Ney smoothing against reference values, and the classifier on held-out documents."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tremorlake.llm import toxicity
from tremorlake.llm.queries import toxicity_scores
from tremorlake.llm.tables import DOCUMENTS, LABELS
from tremorlake.llm.toxicity import (
    TermLookup,
    ToxicityModel,
    ToxicitySettings,
    fit_logistic,
    fit_toxicity_model,
    fit_kneser_ney,
    score_toxicity,
)
from tremorlake.operators.small_tables import create_local_df
from tremorlake.sources import storage


def rude(seed):
    """Generate a toxic text containing made-up insults."""
    return (
        f"{generate_text(20, seed)} grumblewort {generate_text(20, -seed)} you snarfle"
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def compute_bigram_probabilities(spark, counts, weight, discount):
    """Compute P(w | v) per class from `counts[class, v, w]`, appending one unseen word."""
    vocab_size = counts.shape[1]
    word_hashes = np.random.default_rng(0).integers(2**60, size=vocab_size + 1).tolist()
    observed_pairs = np.argwhere(counts.sum(axis=0))
    rows = [
        (word_hashes[v], word_hashes[w], *counts[:, v, w].tolist(), weight)
        for v, w in observed_pairs
    ]
    schema = (
        "previous bigint, word bigint, ordinary bigint, toxic bigint, weight double"
    )
    bigrams_df = create_local_df(spark, rows, schema)
    terms_df, unseen_log_probs = fit_kneser_ney(
        bigrams_df, bigrams_df.select("word", "weight").distinct(), discount
    )
    terms = {
        key: np.array(class_terms)
        for key, *class_terms in collect_rows(terms_df, "key", "ordinary", "toxic")
    }

    def compute_probability(v, w):
        keys = (
            word_hashes[w],
            word_hashes[v] << 1,
            word_hashes[v] << 1 ^ word_hashes[w],
        )
        return np.exp(
            sum(terms.get(key, 0) for key in keys)
            + np.array([*unseen_log_probs.values()])
        )

    return np.array(
        [
            [compute_probability(v, w) for v in range(vocab_size + 1)]
            for w in range(vocab_size + 1)
        ]
    ).T


def reference_bigram_probabilities(counts, weight, discount):
    """Compute P(column | row) per class using dense arrays, appending one unseen word."""

    def smooth_class_shares(class_counts, backoff):
        discounted = weight * np.maximum(class_counts - discount, 0)
        total = np.maximum(class_counts.sum(axis=0), 1)
        return (discounted + (total - discounted.sum(axis=0)) * backoff) / total

    counts = np.pad(counts, [(0, 0), (0, 1), (0, 1)])
    pooled_counts = counts.sum(axis=0)
    class_continuations = np.count_nonzero(counts, axis=1)
    continuations = np.count_nonzero(pooled_counts, axis=0)
    unigram_probs = (
        np.maximum(continuations - discount, 0) + discount * (continuations > 0).mean()
    ) / continuations.sum()
    shares = smooth_class_shares(
        class_continuations,
        class_continuations.sum(axis=1, keepdims=True) / class_continuations.sum(),
    )[:, None]
    backoff_mass = discount * np.maximum(
        np.count_nonzero(pooled_counts, axis=1, keepdims=True), 1
    )
    mass = (
        smooth_class_shares(counts, shares) * np.maximum(pooled_counts - discount, 0)
        + backoff_mass * shares * unigram_probs
    )
    return mass / mass.sum(axis=2, keepdims=True)


def test_both_classes_back_off_to_shared_continuation_counts(spark):
    counts = np.array([[[4, 0], [2, 0]], [[1, 3], [0, 0]]])
    shared_probs = (np.array([1.5, 0.5, 0]) + 1 / 3) / 3
    non_toxic = shared_probs * [2 / 3, 1 / 4, 1 / 2]
    toxic = shared_probs * [1 / 3, 3 / 4, 1 / 2]
    mass = np.array(
        [
            [
                [3.75, 2.5 / 24, 0] + non_toxic,
                [1.375, 0, 0] + 0.5 * non_toxic,
                non_toxic,
            ],
            [[0.75, 2.5 * 23 / 24, 0] + toxic, [0.125, 0, 0] + 0.5 * toxic, toxic],
        ]
    )
    expected = mass / mass.sum(axis=2, keepdims=True)
    assert np.allclose(compute_bigram_probabilities(spark, counts, 1.0, 0.5), expected)


@pytest.mark.parametrize(("weight", "frequent_share"), [(0.0, 0), (0.3, 1 / 12)])
def test_probabilities_are_positive_and_sum_to_one_per_context(
    spark, monkeypatch, weight, frequent_share
):
    monkeypatch.setattr(toxicity, "_FREQUENT_SHARE", frequent_share)
    counts = np.random.default_rng(0).poisson(0.1, (2, 12, 12))
    counts[0, 0] += counts.sum(axis=(0, 1)) == 0
    actual = compute_bigram_probabilities(spark, counts, weight, 0.75)
    assert actual.min() > 0 and np.allclose(actual.sum(axis=2), 1)
    assert np.allclose(
        actual, reference_bigram_probabilities(counts, weight, 0.75), atol=0
    )


def test_fit_logistic_recovers_coefficients_from_binned_labels():
    x = np.linspace(-0.1, 0.2, 31)
    positive_rate = 1 / (1 + np.exp(3 - 40 * x))
    coefficients = fit_logistic(
        np.r_[x, x],
        np.repeat([1, 0], 31),
        1e6 * np.r_[positive_rate, 1 - positive_rate],
    )
    assert coefficients == pytest.approx((40, -3), rel=1e-3)


def test_detects_insults_in_any_format_without_flagging_edge_cases(spark):
    texts = [
        *map(rude, range(1, 21)),
        *(generate_text(43, seed) for seed in range(21, 101)),
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [(n, int(n < 20)) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (50, None),
        (51, 7),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(documents(spark, texts), "label"),
        labels(spark, label_rows),
    )

    text_with_toxic_suffix = " ".join(
        [generate_text(10_000, 0), *map(rude, range(1000, 4000))]
    )
    toxic_texts = [
        rude(200),
        rude(200),
        rude(201).upper().replace(" ", "!! "),
        text_with_toxic_suffix,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*toxic_texts, generate_text(43, 202), *EDGE_CASE_TEXTS]),
        "score",
        "verdict",
    )
    _, log_ratios, scores = zip(
        *collect_rows(score_toxicity(docs_df, model), "doc_id", "log_ratio", "score")
    )
    assert min(scores[:4]) > 0.7 and max(scores[4:]) < 0.3
    assert scores[0] == scores[1] and log_ratios[5:8] == (0, 0, 0)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_rare_words_and_common_word_phrases_affect_score_via_lookup_or_join(spark):
    # Made-up insults: a phrase whose words occur in every text, and words unique to one text.
    rare_words = [f"snarfle{n}" for n in range(2_100)] + ["grumblewort" * 7]
    phrases = ["go eat sand"] * 30 + ["sand eat go"] * 170
    texts = [
        f"{generate_text(20, n)} {phrase} {generate_text(20, n + 500)}"
        for n, phrase in enumerate(phrases)
    ]
    texts[0] += " " + " ".join(rare_words)
    labels_df = labels(spark, [(n, int(n < 30)) for n in range(len(texts))])
    eval_texts = [
        f"{generate_text(20, 900)} {phrase} {generate_text(20, 901)}"
        for phrase in (phrases[0], phrases[-1])
    ]
    docs_df = documents(spark, [*eval_texts, "unheard", *rare_words])
    results = []
    for settings in (ToxicitySettings(), ToxicitySettings(lookup_terms=0)):
        model = fit_toxicity_model(documents(spark, texts), labels_df, settings)
        results.append(
            score_toxicity(docs_df, model).toPandas().set_index("doc_id").sort_index()
        )
    lookup_result, join_result = results
    assert lookup_result.score[0] > 0.7 and lookup_result.score[1] < 0.3
    assert (lookup_result.log_ratio[3:] > lookup_result.log_ratio[2]).all()
    assert lookup_result.equals(join_result)


def test_scoring_splits_texts_across_passes_and_persists_only_model_and_log_ratios(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path))
    docs_df = documents(
        spark,
        [*map(rude, range(1, 9)), *(generate_text(43, n) for n in range(9, 30)), None],
    )
    labels_df = labels(spark, [(n, int(n < 8)) for n in range(25)])
    model = fit_toxicity_model(docs_df, labels_df, ToxicitySettings(lookup_terms=50))
    single_pass_rows = collect_rows(
        score_toxicity(docs_df, model, passes=1), "doc_id", "log_ratio", "score"
    )

    shuffle_row_counts = []
    original_per_chunk = toxicity.per_chunk

    def record_row_count(*args):
        df = original_per_chunk(*args)
        shuffle_row_counts.append(df.count())
        return df

    monkeypatch.setattr(toxicity, "per_chunk", record_row_count)
    assert (
        collect_rows(score_toxicity(docs_df, model), "doc_id", "log_ratio", "score")
        == single_pass_rows
    )
    assert len(shuffle_row_counts) == 3 and max(shuffle_row_counts) < 2 / 3 * sum(
        shuffle_row_counts
    )
    persisted_schemas = {
        tuple(pq.read_schema(file).names) for file in tmp_path.rglob("*.parquet")
    }
    assert persisted_schemas == {("key", "term"), ("digest", "log_ratio")}
    assert spark.catalog.listTables(pattern="tremorlake_*") == []


def test_lookup_broadcast_is_reused_across_passes_and_cleaned_up(spark, monkeypatch):
    rare_filter = np.zeros(2**19, np.int64)
    lookup = TermLookup(0, pd.Index([1]), np.zeros(1, np.int32), rare_filter)
    model = ToxicityModel(
        lookup, create_local_df(spark, [(2, 0)], "key bigint, term int")
    )
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    existing_files = set(broadcast_dir.iterdir())
    copies_per_pass = []
    original_per_chunk = toxicity.per_chunk

    def count_lookup_copies():
        new_files = set(broadcast_dir.iterdir()) - existing_files
        return sum(file.stat().st_size for file in new_files) // rare_filter.nbytes

    def record_copy_count(*args):
        df = original_per_chunk(*args)
        copies_per_pass.append(count_lookup_copies())
        return df

    monkeypatch.setattr(toxicity, "per_chunk", record_copy_count)
    scored_df = score_toxicity(documents(spark, [generate_text(9, 1), None]), model)
    assert (copies_per_pass, count_lookup_copies()) == ([1, 1, 1], 0)
    assert collect_rows(scored_df, "score") == [(0.5,), (0.5,)]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs_df = documents(spark, [generate_text(9, 1), generate_text(9, 2), None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, marks))
    )
    assert [value for (value,) in collect_rows(scored_df, "score")] == pytest.approx(
        [score] * 3, abs=1e-6
    )


def test_query_flags_held_out_toxic_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(LABELS, data_dir)
    }
    scored_pdf = toxicity_scores(spark, data_dir).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    flagged_rate = held_out_pdf.groupby(
        held_out_pdf.doc_id.map(true_labels)
    ).predicted.mean()
    assert flagged_rate[1] > 0.85 and flagged_rate[0] < 0.01
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    )


def labelled_scores(spark, data_dir):
    labelled_df = DOCUMENTS.read(spark, data_dir).join(
        LABELS.read(spark, data_dir), "doc_id"
    )
    return (
        toxicity_scores(spark, data_dir)
        .join(labelled_df.drop("text"), "doc_id")
        .toPandas()
    )


def test_small_sample_recall_per_language_at_one_percent_false_positive_rate(
    spark, corpus_dir
):
    # Evaluate on all documents, as this sample holds out only one toxic document for most languages.
    scored_pdf = labelled_scores(spark, corpus_dir)
    scored_pdf["alarm"] = scored_pdf.score > scored_pdf.score[
        scored_pdf.toxic == 0
    ].quantile(0.99)
    recall = scored_pdf[scored_pdf.toxic == 1].groupby("lang").alarm.mean()
    assert (recall[["en", "de", "fr", "es"]] >= 0.5).all()


def test_held_out_toxic_documents_are_flagged_in_every_language(spark, sample_root):
    scored_pdf = labelled_scores(spark, str(sample_root / "sf0.1"))
    recall = (
        scored_pdf[scored_pdf.held_out & (scored_pdf.toxic == 1)]
        .groupby("lang")
        .predicted.mean()
    )
    assert (recall[["en", "de", "fr", "es"]] >= 0.7).all()
