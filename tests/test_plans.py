"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.compare import get_physical_plan
from tremorlake.cli import find_jobs


@pytest.fixture(scope="module")
def plans(spark, odd_dir):
    """Return each read-only query's plan, skipping iterative queries that execute when built."""
    return {
        name: get_physical_plan(job(spark, odd_dir))
        for name, job in find_jobs().items()
        if ".plans." in job.__module__
        and name not in ("zone_refit", "anomaly_clipping")
    }


def count_shuffles(plan):
    """Count the shuffles in a plan, excluding one that only sorts the final aggregated result."""
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    return operators.count("Exchange") - (
        operators[-4:-1] == ["HashAggregate", "Exchange", "Sort"]
    )


def get_scanned_columns(plan):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {column.partition(":")[0] for column in schema.split(",")}


@pytest.mark.parametrize(
    "step", ["CartesianProduct", "NestedLoop", "Python", "collect_list"]
)
def test_queries_avoid_cross_joins_python_udfs_and_collect_list(plans, step):
    assert [name for name, plan in plans.items() if step in plan] == []


def test_deduplication_applies_partial_window_limit_before_shuffle(plans):
    dedup_plans = {name: plan for name, plan in plans.items() if "AS _rank#" in plan}
    assert len(dedup_plans) >= 8
    for name, plan in dedup_plans.items():
        assert plan.count("AS _rank#") == plan.count("row_number(), 1, Partial"), name


def test_scans_use_predicate_pushdown_and_column_pruning(plans):
    measurement_columns = {"event_type", "mag", "latitude", "longitude", "depth_km"}
    assert get_scanned_columns(plans["depth_band_counts"]) == measurement_columns
    versioned_columns = {*measurement_columns, "event_id", "updated_ms", "report_id"}
    assert get_scanned_columns(plans["magnitude_frequency"]) == versioned_columns
    assert "payload" not in get_scanned_columns(plans["topic_partition_status"])
    assert re.search(r"PushedFilters: .*event_type,earthquake", plans["depth_profile"])
    assert re.search(
        r"PushedFilters: .*EqualTo\(tsunami,1\)", plans["tsunami_by_network"]
    )
    assert re.search(r"PushedFilters: .*feed,2.5_day", plans["waveform_request_keys"])


@pytest.mark.parametrize(
    "name", ["message_parse", "message_significance", "etl_stage_counts"]
)
def test_payload_is_parsed_once(plans, name):
    assert plans[name].count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("feed_flatten", 0),
        ("top_significant", 0),
        ("network_anomalies", 0),
        ("band_total_enrich", 1),
        ("depth_profile", 1),
        ("zone_profile", 1),
        ("feed_catalog_reconcile", 1),
        ("event_version_history", 2),
    ],
)
def test_shuffle_count_is_within_limit(plans, name, most):
    assert count_shuffles(plans[name]) <= most
