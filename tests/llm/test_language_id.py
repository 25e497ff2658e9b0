"""Test the lattice against exhaustive segmentation and language ID on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tremorlake.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_by_language_score,
)
from tremorlake.llm.piece_lattice import Lattice, PieceTrie
from tremorlake.llm.queries import document_languages
from tremorlake.llm.tables import DOCUMENTS
from tremorlake.operators.small_tables import create_local_df

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab", b"aba", b"bbb"]
WORDS = ["a", "abab", "bbbbaba", "ba"]
SYLLABLES = {"aa": "ba ko mi tu", "bb": "sch ung ver keit"}


def segmentations(content: bytes):
    if not content:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if content.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(content[len(piece) :])
            )


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(200, n, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in (1, 1, 2)
    ]
    rows += [
        (None, generate_text(50, 3)),
        ("wordless", "42"),
        *(("aa", text) for text in EDGE_CASE_TEXTS),
    ]
    return fit_language_identifier(
        with_conflicting_columns(make_labelled_df(spark, rows), "n")
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    assert np.allclose(lattice.log_likelihoods(np.log(probabilities)), np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    counts = [1, 5, 2, 3]
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        word_segmentations = list(segmentations(f" {word}".encode()))
        total = sum(probabilities[piece_ids].prod() for piece_ids in word_segmentations)
        for piece_ids in word_segmentations:
            np.add.at(
                expected, piece_ids, count * probabilities[piece_ids].prod() / total
            )
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    assert np.allclose(
        lattice.expected_counts(np.log(probabilities), np.array(counts)), expected
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array(["a" * 70_000]), PieceTrie(PIECES[:2]))
    assert lattice.log_likelihoods(np.log([0.5, 0.5])) == pytest.approx(
        [70_001 * math.log(0.5)]
    )


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    bilingual_text = f"{generate_text(30_000, 4, SYLLABLES['aa'])} {generate_text(90_000, 5, SYLLABLES['bb'])}"
    texts = [*EDGE_CASE_TEXTS[:4], "KOMI!! TUBA!!", bilingual_text, "地震"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "guess", "lang")
    predicted = collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    _, languages, scores = zip(*predicted)
    assert model.languages == ["aa", "bb"]
    assert (
        languages[:6] == ("und",) * 4 + ("aa", "bb") and languages[6] in model.languages
    )
    assert (
        scores[:6] == pytest.approx([0] * 4 + [1, 1], abs=1e-3)
        and 0.5 <= scores[6] <= 1
    )


def test_rejects_noise_and_unknown_languages_but_allows_loanwords(spark, model):
    unknown_texts = [
        generate_text(30, 6, syllables)
        for syllables in ("hyvä päi tä nen", "да ро ше го", "qz xv jw")
    ]
    loanword_text = (
        f"{generate_text(30, 7, SYLLABLES['aa'])} {generate_text(3, 8, 'qz xv jw')}"
    )
    docs = documents(spark, [*unknown_texts, loanword_text])
    predicted = collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert all(
        lang in model.languages and score < 0.01 for _, lang, score in predicted[:3]
    )
    assert collect_rows(filter_by_language_score(docs, model, 0.5), "text") == [
        (loanword_text,)
    ]


def test_filter_drops_rejected_rows_and_preserves_others(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["komi", "komi", "42", None], [None, None, 1, 2]), "score"
    )
    filtered = filter_by_language_score(docs, model, 0)
    assert filtered.dtypes == docs.dtypes
    assert (
        collect_rows(filtered, "doc_id", "text", "score")
        == [(None, "komi", "mine")] * 2
    )
    assert filter_by_language_score(documents(spark, []), model, 0.5).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([("zz", "same"), ("yy", "same")], ("yy", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    model = fit_language_identifier(make_labelled_df(spark, rows))
    predicted = identify_languages(documents(spark, ["same same same"]), model)
    assert collect_rows(predicted, "lang_pred", "score") == [expected]


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(DOCUMENTS, corpus_dir)
    }
    predicted = document_languages(spark, corpus_dir).toPandas()
    held_out = predicted[predicted.held_out]
    assert (
        sorted(predicted.doc_id) == sorted(labels)
        and 0.25 < predicted.held_out.mean() < 0.4
    )
    assert (held_out.lang_pred == held_out.doc_id.map(labels)).mean() > 0.98
