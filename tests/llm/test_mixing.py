"""Test corpus mixing against hand-computed budgets and sequential prefix selection per leaf."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.llm.corpus import read_table_rows, with_conflicting_columns, tokenize_text
from tremorlake.llm import mixing, recipe
from tremorlake.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_corpus
from tremorlake.llm.queries import source_mixture
from tremorlake.llm.tables import DOCUMENTS
from tremorlake.operators.small_tables import create_local_df

LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1}, default=0),
    MixtureLevel("source"),
]
LEAF_TOKEN_COUNTS = [
    (["web", "a"], 1000),
    (["web", "b"], 50),
    (["web", None], 200),
    (["books", "c"], 150),
]


def corpus(spark, rows):
    return create_local_df(
        spark, rows, "doc_id bigint, text string, domain string, source string"
    )


@pytest.mark.parametrize(
    ("tokens", "epochs", "budgets"),
    [
        pytest.param(120, 1, (30, 30, 30, 30), id="no shortage"),
        pytest.param(400, 1, (125, 50, 125, 100), id="siblings make up for a leaf"),
        pytest.param(1000, 1, (600, 50, 200, 150), id="a domain makes up for another"),
        pytest.param(1000, 2, (325, 100, 325, 250), id="epochs raise the capacity"),
        pytest.param(9999, 2, (2000, 100, 400, 300), id="everything runs out"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, tokens, epochs, budgets
):
    leaves = create_local_df(
        spark,
        [*LEAF_TOKEN_COUNTS, (["spam", "d"], 9)],
        "path array<string>, supply bigint",
    )
    allocations = allocate_leaf_budgets(leaves, LEVELS, tokens, epochs).selectExpr(
        "path[1] AS source", "budget"
    )
    assert_rows(allocations, zip(("a", "b", None, "c"), budgets))


@pytest.mark.usefixtures("large_lookups")
def test_selects_shortest_prefix_across_epochs_that_meets_leaf_budget(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_STEP_BITS", 3)
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 30), "web", "hot" if n % 20 else "rare")
        for n in range(400)
    ]
    docs = with_conflicting_columns(corpus(spark, rows)).repartition(5)
    candidates = docs.selectExpr("*", "explode(sequence(0, 9)) AS epoch").selectExpr(
        "epoch",
        "xxhash64(7, epoch, xxhash64(doc_id, text)) AS turn",
        "doc_id",
        "source",
        "text",
    )
    expected, tokens_by_source = [], Counter()
    for epoch, _, doc_id, source, text in collect_rows(candidates):
        if tokens_by_source[source] < 1000:
            tokens_by_source[source] += len(text.split())
            expected.append((doc_id, epoch))
    assert max(epoch for _, epoch in expected) >= 2
    mixed = mix_corpus(docs, LEVELS, tokens=2000, max_epochs=10, seed=7)
    assert_rows(mixed.select("doc_id", "epoch"), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    included = [(None, "a b", "web", None), (1, "c", "web", "s"), (1, "c", "web", "s")]
    included += [(2, "w\n" * 200_000, "books", "s")]
    excluded = [(3, None, "web", "s"), (4, " ", "web", "blank"), (5, "a", None, "s")]
    docs = with_conflicting_columns(
        corpus(spark, included + excluded), "Epoch", "path", "row", "cut"
    )
    mixed = mix_corpus(docs, LEVELS)
    expected = [
        (doc_id, len(text.split()), 0, "mine") for doc_id, text, _, _ in included
    ]
    assert_rows(mixed.select("doc_id", "n_tokens", "epoch", "path"), expected)


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert mix_corpus(corpus(spark, []), LEVELS).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("source", {"a": -1})


def test_query_meets_domain_weights_without_python_udfs_or_text_shuffle(
    spark, corpus_dir
):
    mixture = source_mixture(spark, corpus_dir)
    tokens_by_domain = dict(collect_rows(mixture.groupBy("domain").sum("n_tokens")))
    corpus_tokens = sum(
        len(tokenize_text(row["text"]))
        for row in read_table_rows(DOCUMENTS, corpus_dir)
    )
    mixture_tokens = sum(tokens_by_domain.values())
    assert 1 <= mixture_tokens / (recipe.MIXTURE_SHARE * corpus_tokens) < 1.15
    shares = {
        domain: count / mixture_tokens for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.03)
    assert not any(
        keyword in get_physical_plan(mixture)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )
