"""Tests for evaluating the magnitude model on held-out data."""

import math

import pytest

from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.samples import append_input_rows
from tremorlake.ml.features import (
    load_archived_features,
    train_test_split,
    assign_split,
)
from tremorlake.sources.warehouse import Warehouse


def assert_accurate(predictions):
    rmse, r2, mae = brute_force.accuracy(
        predictions.actual_mag, predictions.predicted_mag
    )
    assert rmse < 0.60 and r2 > 0.70 and mae < 0.45


@pytest.fixture
def usable(spark):
    return brute_force.valid_earthquakes(brute_force.archive())


@pytest.fixture(scope="module")
def model_warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("model")))


def test_split_groups_reports_by_event_regardless_of_row_order(spark, odd_dir, usable):
    split_df = train_test_split(spark, odd_dir)
    split_pdf = split_df.toPandas()
    assert sorted(split_pdf.report_id) == sorted(usable.report_id)
    groups = split_pdf.groupby(
        split_pdf.event_id.fillna(split_pdf.report_id.astype(str))
    ).side
    assert groups.nunique().max() == 1
    assert abs((groups.first() == "test").sum() - 0.2 * len(groups)) <= 2 * math.sqrt(
        len(groups)
    )
    shuffled_df = assign_split(load_archived_features(spark, odd_dir).repartition(7))
    assert_rows(shuffled_df.select(split_df.columns), collect_rows(split_df))


def test_reports_with_null_event_id_are_split_independently(spark):
    reports_df = spark.range(2000).selectExpr(
        "id AS report_id", "string(NULL) AS event_id"
    )
    assert assign_split(reports_df).where("side = 'test'").count() == pytest.approx(
        400, abs=90
    )
