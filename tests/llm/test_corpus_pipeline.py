"""End-to-end pipeline tests covering a synthetic corpus, empty input and task failures."""

from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import generate_text
from tests.samples import append_input_rows
from tests.test_retries import inject_task_failures
from tremorlake.llm import recipe
from tremorlake.llm.tables import BENCHMARK, DOCUMENTS
from tremorlake.sources.storage import materialize

CLEAN_DOC_IDS = set(range(60))
NO_LANGUAGE = {100, 101, 102}
COPIES = {110, 111}
LEAKS = {120}


@pytest.fixture
def planted_dir(data_dir):
    benchmark_text = generate_text(30, 500)
    texts = {n: generate_text(200, n) for n in CLEAN_DOC_IDS}
    texts |= {100: None, 101: "", 102: "12 34", 110: texts[1], 111: texts[2].upper()}
    texts |= {120: f"{generate_text(100, 120)} {benchmark_text}"}
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "en" if n % 9 else None,
            "source": f"src{n % 20}",
        }
        for n, text in texts.items()
    ]
    append_input_rows(data_dir, DOCUMENTS, [*rows, rows[3]])
    append_input_rows(data_dir, BENCHMARK, [{"item_id": 1, "text": benchmark_text}])
    return data_dir


def test_stages_produce_expected_output_despite_task_failures(spark, planted_dir):
    conflicting_columns = (
        f"'mine' AS {name}" for name in ("score", "matches", "epoch", "row")
    )
    docs = DOCUMENTS.read(spark, planted_dir).selectExpr("*", *conflicting_columns)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, inject_task_failures(docs), planted_dir))
        results.append(docs)
    assert [result.dtypes for result in results[:-1]] == [input_dtypes] * 4

    identified, deduplicated, decontaminated, mixed, sharded = (
        [doc_id for (doc_id,) in collect_rows(result, "doc_id")] for result in results
    )
    assert identified == sorted([3, *CLEAN_DOC_IDS, *COPIES, *LEAKS])
    assert deduplicated == sorted(CLEAN_DOC_IDS | LEAKS) and decontaminated == sorted(
        CLEAN_DOC_IDS
    )
    assert (
        set(mixed) < CLEAN_DOC_IDS and max(map(mixed.count, mixed)) == recipe.MAX_EPOCHS
    )
    assert sharded == mixed and set(collect_rows(docs, "epoch")) == {("mine",)}
    baseline = corpus_pipeline.run(spark, planted_dir)
    assert collect_rows(baseline, "doc_id", "shard") == collect_rows(
        docs, "doc_id", "shard"
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    first_stage = Mock(wraps=lambda spark, docs, sf_dir: docs.filter("doc_id >= 110"))

    def run_with_filter(condition):
        stages = [
            ("first", first_stage),
            ("second", lambda spark, docs, sf_dir: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, planted_dir, str(tmp_path / "work"))

    with pytest.raises(Exception, match="the cluster is gone"):
        run_with_filter("isnull(assert_true(doc_id < 120, 'the cluster is gone'))")
    assert collect_rows(run_with_filter("doc_id < 120"), "doc_id") == [(110,), (111,)]
    assert first_stage.call_count == 1


def test_handles_empty_corpus(spark, data_dir):
    append_input_rows(data_dir, DOCUMENTS, [])
    append_input_rows(data_dir, BENCHMARK, [])
    result = corpus_pipeline.run(spark, data_dir)
    assert result.isEmpty() and result.columns[-2:] == ["slot", "shard"]
