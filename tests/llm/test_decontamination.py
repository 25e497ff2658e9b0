"""Tests for benchmark decontamination, using brute-force window matching as the reference."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tremorlake.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchSettings,
    drop_contaminated,
    find_benchmark_items,
)
from tremorlake.llm.queries import benchmark_contamination
from tremorlake.llm.tables import BENCHMARK, DOCUMENTS
from tremorlake.llm.words import split_normalized_words
from tremorlake.operators.small_tables import create_local_df

BENCHMARK_TEXTS = [generate_text(size, 100 + size) for size in (12, 30, 31, 60)]


def benchmark(spark, rows):
    return create_local_df(spark, rows, BENCHMARK.schema)


def extract_shingles(text):
    words = text.split()
    hashes = split_normalized_words(pa.array([text])).window_hashes(3).tolist()
    return [(" ".join(words[i : i + 3]), bits) for i, bits in enumerate(hashes)]


def compute_weighted_simhash(shingles):
    """Return the weight of each distinct shingle and the weighted SimHash bits."""
    weights, votes = Counter(), np.zeros(64)
    for shingle, bits in shingles:
        weights[shingle] += len(shingle) - 2
        votes += (len(shingle) - 2) * np.array(
            [1 if bits >> n & 1 else -1 for n in range(64)]
        )
    return weights, votes > 0


def find_best_window(text, item):
    """Return the start, end, Hamming distance and similarity of the first best-matching window."""
    text_shingles = extract_shingles(text)
    item_shingles = extract_shingles(item)
    (item_weights, item_bits), windows = compute_weighted_simhash(item_shingles), []
    for i in range(max(len(text_shingles) - len(item_shingles) + 1, 1)):
        weights, bits = compute_weighted_simhash(
            window := text_shingles[i : i + len(item_shingles)]
        )
        similarity = (weights & item_weights).total() / (weights | item_weights).total()
        windows.append((i, i + len(window) + 2, (bits != item_bits).sum(), similarity))
    return max(windows, key=lambda window: window[-1])


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (15, 8), (11, 5)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(12)))
        for _ in range(400)
    ]
    fingerprints = np.array(masks, np.uint64) ^ np.uint64(rng.getrandbits(64))
    groups = np.arange(400) % 2
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    pairs = np.argwhere((distances <= radius) & (groups[:, None] == groups))
    actual = HammingIndex(fingerprints, groups, radius, blocks).search(
        fingerprints, groups
    )
    assert actual.tolist() == [[a, b, distances[a, b]] for a, b in pairs]


def test_window_pruning_preserves_all_matches():
    rng = random.Random(0)
    texts = [
        " ".join(
            [
                generate_text(n % 7, n),
                replace_words(item, *rng.sample(range(30), n % 6)),
                generate_text(n % 5, -n),
            ]
        )
        for n, item in enumerate(BENCHMARK_TEXTS * 8)
    ] + [" ".join(BENCHMARK_TEXTS[1].split()[:size]) for size in (2, 10, 20, 28)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(4), "text": BENCHMARK_TEXTS}), MatchSettings()
    )
    [matches_per_text] = index.matches(pa.array(texts))
    for text, matches in zip(texts, matches_per_text):
        scores = {
            n: find_best_window(text, item)[-1]
            for n, item in enumerate(BENCHMARK_TEXTS)
        }
        expected = {n: score for n, score in scores.items() if score >= 0.5}
        assert {match[0]: match[-1] for match in matches} == pytest.approx(expected)
    assert 20 < sum(map(len, matches_per_text)) < len(texts)


@pytest.mark.parametrize("min_similarity", [0.3, 0.5])
def test_finds_edited_items_beyond_hamming_radius(min_similarity):
    items = [generate_text(15, seed) for seed in range(200, 212)] + [
        " ".join([generate_text(4, 212)] * 4)
    ]
    texts = [
        f"{generate_text(3, n)} {replace_words(item, 6 + n % 3)} end"
        for n, item in enumerate(items * 2)
    ]
    texts += [" ".join(item.split()[:10]) for item in items] + [" ".join(texts[:3] * 2)]
    settings = MatchSettings(min_similarity=min_similarity)
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), settings
    )
    [matches_per_text] = index.matches(pa.array(texts))
    for text, matches in zip(texts, matches_per_text):
        windows = [(n, *find_best_window(text, item)) for n, item in enumerate(items)]
        assert sorted(matches) == [
            window for window in windows if window[-1] >= min_similarity
        ]
    assert any(
        match.distance > settings.radius
        for matches in matches_per_text
        for match in matches
    )


def test_repeated_item_is_verified_once(monkeypatch):
    index = BenchmarkIndex(
        pa.table({"item_id": range(4), "text": BENCHMARK_TEXTS}), MatchSettings()
    )
    monkeypatch.setattr(
        index, "_similarity", similarity_spy := Mock(wraps=index._similarity)
    )
    [[matches]] = index.matches(
        pa.array([" ".join(["quote", *[BENCHMARK_TEXTS[1]] * 500])])
    )
    assert matches == [(1, 1, 31, 0, 1.0)] and similarity_spy.call_count == 1


@pytest.mark.parametrize("index_bytes", [400, 2**20])
def test_finds_items_regardless_of_position_or_formatting(spark, index_bytes):
    reformatted = "!!\n".join(BENCHMARK_TEXTS[0].upper().split())
    texts = [
        f"{generate_text(150_000, 1)} {BENCHMARK_TEXTS[3]}",
        f"Q: {reformatted} A: {BENCHMARK_TEXTS[1]}",
        generate_text(500, 2),
    ]
    items = [
        *enumerate(BENCHMARK_TEXTS),
        (3, BENCHMARK_TEXTS[3]),
        *((9, text) for text in EDGE_CASE_TEXTS[:5]),
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    settings = MatchSettings(index_bytes=index_bytes)
    result = find_benchmark_items(docs, benchmark(spark, items), settings)
    expected = [
        (0, 3, 150_000, 150_060, 0, 1.0),
        (1, 0, 1, 13, 0, 1.0),
        (1, 1, 14, 44, 0, 1.0),
    ]
    assert_rows(result.selectExpr("doc_id", "inline(matches)"), expected)


def test_drops_only_contaminated_rows(spark):
    texts = [
        replace_words(BENCHMARK_TEXTS[3], 20),
        "clean text here",
        "clean text here",
        None,
    ]
    ids = [1, 1, 1, None]
    docs = with_conflicting_columns(documents(spark, texts, ids), "matches", "row")
    decontaminated = drop_contaminated(
        docs, benchmark(spark, [(None, BENCHMARK_TEXTS[3])])
    )
    assert decontaminated.dtypes == docs.dtypes
    assert_rows(decontaminated.select("doc_id", "text"), zip(ids[1:], texts[1:]))
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, enumerate(BENCHMARK_TEXTS))
    ).isEmpty()


def test_query_flags_exactly_the_contaminated_documents(spark, corpus_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalize_text(row) for row in read_table_rows(BENCHMARK, corpus_dir)]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(DOCUMENTS, corpus_dir)
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = benchmark_contamination(spark, corpus_dir)
    assert dict(collect_rows(result, "doc_id", "contaminated")) == expected
    assert any(expected.values()) and "Exchange" not in get_physical_plan(result)
