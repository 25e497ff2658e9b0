"""Tests for running corpus queries from the command line."""

import runpy
import sys

from tests.llm.corpus import read_table_rows
from tremorlake import cli
from tremorlake.llm.tables import PAGES


def test_command_saves_full_result(spark, corpus_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "verdicts")
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    arguments = ["url_verdicts", "--data-dir", corpus_dir, "--save", output_path]
    monkeypatch.setattr(sys, "argv", ["tremorlake.llm", *arguments])
    runpy.run_module("tremorlake.llm", run_name="__main__")
    assert spark.read.parquet(output_path).count() == len(
        read_table_rows(PAGES, corpus_dir)
    )
