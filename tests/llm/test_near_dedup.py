"""Test SimHash fingerprints, the trie join and connected components against all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    tokenize_text,
)
from tremorlake.llm.components import find_component_roots
from tremorlake.llm.hamming_trie import CompressedTries
from tremorlake.llm.near_dedup import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tremorlake.llm.queries import near_duplicates
from tremorlake.llm.tables import DOCUMENTS
from tremorlake.operators.small_tables import create_local_df


def fingerprint(text) -> int:
    words = tokenize_text(text, lower=True)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(ids, texts):
    """Return each text's ID, its fingerprint and the lowest ID in its connected component."""
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    roots = np.array(ids)
    while (
        (new_roots := np.where(adjacency, roots, roots.max()).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return list(zip(ids, fingerprints.tolist(), roots.tolist()))


def collect_unsigned_rows(groups):
    return [(doc_id, bits % 2**64, root) for doc_id, bits, root in collect_rows(groups)]


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_search_finds_each_close_pair_within_a_run_once(budget):
    rng = random.Random(budget)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]

    def sample_near_centre():
        return rng.choice(centres) ^ sum(
            1 << n for n in rng.sample(range(64), rng.randrange(6))
        )

    runs = [
        sorted({sample_near_centre() for _ in range(size)}) for size in (1, 1500, 2, 40)
    ]
    keys = np.array(sum(runs, []), np.uint64)
    run_ids = np.repeat(range(4), list(map(len, runs)))
    tries = CompressedTries(keys, np.cumsum([0, *map(len, runs)]))
    actual = [
        sorted(pair) for batch in tries.close_pairs(budget) for pair in zip(*batch)
    ]
    is_close = (np.bitwise_count(keys[:, None] ^ keys) <= budget) & (
        run_ids[:, None] == run_ids
    )
    assert sorted(actual) == np.argwhere(np.triu(is_close, 1)).tolist()


def test_finds_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    pairs = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (999, 100),
    ]
    edges = create_local_df(
        spark, [(max(p), min(p)) for p in pairs], "node bigint, target bigint"
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 300), 999)
    ]
    assert_rows(find_component_roots(edges), expected)


@pytest.mark.usefixtures("large_lookups")
def test_splitting_skewed_subtree_preserves_duplicate_groups(spark):
    base_text = generate_text(250, 1)
    texts = [replace_words(base_text, *range(0, 3 * n, 3)) for n in range(25)]
    texts += [replace_words(base_text, n, 249 - n) for n in range(60)] + [
        base_text
    ] * 40
    texts += [generate_text(50, seed) for seed in range(2, 20)]
    groups = near_duplicate_groups(
        documents(spark, texts), SimHashSettings(task_rows=8)
    )
    expected = brute_force_groups(range(len(texts)), texts)
    assert collect_unsigned_rows(groups) == expected
    assert 18 < len({root for _, _, root in expected}) < 60


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(100_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a b c",
        "A  B\nc",
        "a b c d",
        long_text,
        replace_words(long_text, 99_999),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint", "root")
    assert collect_unsigned_rows(near_duplicate_groups(docs)) == brute_force_groups(
        range(len(texts)), texts
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(300, seed) for seed in range(4))
    ids = [5, 5, 9, None, 5, None, None, 1]
    texts = [a, a, a.upper(), a, b, c, c, d]
    docs = with_conflicting_columns(documents(spark, texts, ids), "key", "copy", "row")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"), [(5, a), (5, b), (None, c), (1, d)]
    )


def test_avoids_sorting_text_when_rows_are_distinct(spark):
    a = generate_text(300, 0)
    b = generate_text(300, 1)
    deduplicated = drop_near_duplicates(
        documents(spark, [a, a, b, None], [2, 1, None, 3])
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        deduplicated
    ) and "Window" not in get_physical_plan(deduplicated)
    assert_rows(deduplicated, [(1, a), (None, b), (3, None)])


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    ids, texts = zip(
        *(
            (row["doc_id"], row["text"])
            for row in read_table_rows(DOCUMENTS, corpus_dir)
        )
    )
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in brute_force_groups(ids, texts)
    ]
    assert_rows(near_duplicates(spark, corpus_dir), expected)
