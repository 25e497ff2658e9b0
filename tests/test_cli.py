"""Test the CLI and the maintenance commands."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tremorlake import cli
from tremorlake.jobs.maintenance import compact_tables, warehouse_sql
from tremorlake.jobs.predictions import predictions_upsert
from tremorlake.streaming.live import live_stream_job

DIRECTORY_ARGS = ["--data-dir", "in", "--output-dir", "out"]


def test_runs_job_with_options_and_saves_result(
    spark, sample_root, tmp_path, monkeypatch, capsys, caplog
):
    caplog.set_level("INFO", "tremorlake")
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    data_dir = str(sample_root / "sf0.001")
    output_path = str(tmp_path / "result")
    cli.main(
        ["network_hotspots", "--data-dir", data_dir, "--k", "3", "--save", output_path]
    )
    assert "total_events" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 3


def test_streaming_command_defaults_to_processing_time_trigger():
    args = cli.build_parser().parse_args(["live_stream_job", *DIRECTORY_ARGS])
    assert (args.job, args.trigger) == (live_stream_job, "30 seconds")


def test_date_based_command_requires_run_date():
    parser = cli.build_parser()
    args = parser.parse_args(
        ["waveform_expiry", *DIRECTORY_ARGS, "--run-date", "2025-02-01"]
    )
    assert args.run_date == date(2025, 2, 1)
    with pytest.raises(SystemExit):
        parser.parse_args(["waveform_expiry", *DIRECTORY_ARGS])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []


def test_warehouse_can_be_compacted_and_queried(spark, odd_dir, warehouse):
    for _ in range(2):
        row_count = predictions_upsert(spark, odd_dir, warehouse.root).count()
    assert_rows(compact_tables(spark, warehouse.root), [("predictions", row_count)])
    count_df = warehouse_sql(
        spark, warehouse.root, "SELECT count(*) AS n FROM Predictions"
    )
    assert_rows(count_df, [(row_count,)])
