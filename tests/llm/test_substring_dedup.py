"""Tests for substring deduplication, using brute-force n-gram counts as the reference."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    tokenize_text,
)
from tremorlake.llm.queries import repeated_passages
from tremorlake.llm.substring_dedup import remove_repeated_spans
from tremorlake.llm.tables import DOCUMENTS
from tremorlake.llm.words import TokenizedTexts


def brute_force_dedup(ids, texts, k):
    tokenized = [tokenize_text(text) for text in texts]
    ngram_counts = Counter(
        tuple(words[i : i + k])
        for words in tokenized
        for i in range(len(words) - k + 1)
    )
    for doc_id, words in zip(ids, tokenized):
        starts = (
            i
            for i in range(len(words) - k + 1)
            if ngram_counts[tuple(words[i : i + k])] > 1
        )
        removed_positions = {pos for i in starts for pos in range(i, i + k)}
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


@pytest.mark.parametrize("k", [1, 6])
def test_handles_graph_with_branches_and_cycles(spark, k):
    rng = random.Random(k)
    texts = [
        " ".join(rng.choices("abcd", k=rng.randrange(40))) + f" end{n}"
        for n in range(90)
    ]
    texts += ["z " * 30, "x y " * 20, "p q r s t u p q r s t"]
    deduplicated = remove_repeated_spans(documents(spark, texts), k, bucket_bytes=300)
    assert_rows(
        deduplicated.drop("removed"), brute_force_dedup(range(len(texts)), texts, k)
    )


def test_handles_edge_case_duplicate_and_long_rows(spark):
    common_text = generate_text(30, 1)
    long_text = generate_text(120_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *[common_text] * 40,
        replace_words(common_text, 12),
        f"{long_text}\n{common_text.upper()} {common_text}",
    ]
    texts += [generate_text(20, 3), generate_text(20, 3), generate_text(20, 4)]
    ids = [None, None, *range(len(texts) - 5), 777, 777, 777]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "row", "spans", "n_words"
    )
    deduplicated = remove_repeated_spans(docs, 8)
    assert_rows(deduplicated.drop("removed"), brute_force_dedup(ids, texts, 8))
    [(removed_spans,)] = collect_rows(
        deduplicated.filter("kept_text = 'edit12'"), "removed"
    )
    assert removed_spans == [{"start": 0, "end": 12}, {"start": 13, "end": 30}]


def test_resolves_hash_collisions_by_comparing_words(spark, monkeypatch):
    window_hashes = TokenizedTexts.window_hashes
    monkeypatch.setattr(
        TokenizedTexts, "window_hashes", lambda words, k: window_hashes(words, k) * 0
    )
    texts = ["a b c", "d e f", "a b c", "g h i", "j k l", "a b c", "d e g"]
    deduplicated = remove_repeated_spans(documents(spark, texts), 3)
    assert_rows(
        deduplicated.drop("removed"), brute_force_dedup(range(len(texts)), texts, 3)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, []), 5).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_query_matches_sql(spark, repeated_passages, DOCUMENTS, corpus_dir)
