"""Test aftershock windows on hand-computed boundary cases, and dense swarms against all-pairs SQL."""

import math
import random
import re

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
)
from tests.samples import append_input_rows, make_input_df, make_quake, reports
from tremorlake.duckdb_sql import get_query_sql
from tremorlake.jobs import aftershocks
from tremorlake.jobs.aftershocks import DECLUSTERED, aftershock_sequences, decluster
from tremorlake.jobs.sequence_laws import aftershock_decay, declustered_b_value
from tremorlake.operators.chains import chain_ends
from tremorlake.session import session_settings
from tremorlake.sources.inputs import QUAKE_REPORTS

# Time window for magnitude 5. Its distance window is 39.99 km, or 0.3597 degrees at the equator.
MAG_5_WINDOW_MS = math.floor(10 ** (0.5409 * 5 - 0.547) * 86_400_000)


def make_shock(event_id, mag, time_ms, longitude, latitude=0.0):
    return make_quake(
        event_id, mag, time_ms=time_ms, longitude=longitude, latitude=latitude
    )


def test_decluster_resolves_parents_chains_and_window_boundaries(spark, warehouse):
    shocks = [
        make_shock("main", 5.0, 0, 179.9),
        make_shock("twin", 5.0, 0, 179.9),
        make_shock("across", 5.0, 1, -179.75),
        make_shock("onward", 4.0, 2, -179.45),
        make_shock("last", 1.0, 3, -179.2),
        make_shock("in time", 1.0, MAG_5_WINDOW_MS, 179.6),
        make_shock("too late", 2.0, MAG_5_WINDOW_MS + 1, 179.6),
        make_shock("too far", 1.0, 5, 179.53),
        make_shock("off the globe", 9.0, -1, 180.1),
        make_shock("timeless", 9.0, None, 179.9),
    ]
    sequences_df = decluster(
        make_input_df(spark, QUAKE_REPORTS, reports(*shocks, shocks[0])), warehouse
    )
    assert collect_rows(sequences_df.drop("mag", "time_ms")) == [
        ("across", "main", "main", 1, 5),
        ("in time", "main", "main", 1, 5),
        ("last", "onward", "main", 3, 5),
        ("main", None, "main", 0, 5),
        ("onward", "across", "main", 2, 5),
        ("too far", None, "too far", 0, 1),
        ("too late", None, "too late", 0, 1),
        ("twin", None, "twin", 0, 1),
    ]
    stored_ids = collect_rows(warehouse.read(DECLUSTERED), "event_id")
    assert stored_ids == [("main",), ("too far",), ("too late",), ("twin",)]


@pytest.mark.usefixtures("large_lookups")
def test_finds_all_parents_when_swarm_exceeds_cell_leader_limit(
    spark, data_dir, warehouse
):
    rng = random.Random(0)
    shocks = [
        make_shock(
            f"{min_lat}/{n}",
            mag,
            rng.randrange(10**9),
            rng.uniform(-max_lon, max_lon),
            latitude,
        )
        for min_lat, max_lon in [(0, 0.5), (89.5, 180)]
        for n in range(400)
        for mag, latitude in [
            (round(rng.expovariate(1.5) - 0.5, 1), min_lat + rng.random() / 2)
        ]
    ]
    append_input_rows(
        data_dir,
        QUAKE_REPORTS,
        reports(*shocks, make_shock("absurd", 99.0, 9 * 10**8, 50.0)),
    )
    sequences_df = decluster(QUAKE_REPORTS.read(spark, data_dir), warehouse, leaders=1)
    assert not spark.read.parquet(warehouse.path("staging/doubtful_children")).isEmpty()
    assert_matches_sql(sequences_df, get_query_sql(aftershock_sequences), data_dir)


def test_resolved_swarm_is_not_searched_on_finer_grids(
    spark, monkeypatch, data_dir, warehouse
):
    monkeypatch.setattr(aftershocks, "FIRST_PASS_EVENTS", 1, raising=False)
    rng = random.Random(0)
    shocks = [
        make_shock(
            f"{name}/{n}",
            mag,
            rng.randrange(1, 10**9),
            min_lon + rng.random() * lon_span,
            latitude,
        )
        for name, min_lon, lon_span in [("settled", 0.0, 0.2), ("scattered", 0.5, 4.0)]
        for n in range(300)
        for mag in [min(round(rng.expovariate(1.0) - 0.5, 1), 5.0)]
        for latitude in [rng.random() / 5 + (40 if name == "settled" else 0)]
    ]
    mainshocks = [
        make_shock("north", 7.0, 0, 0.0, 40.0),
        make_shock("south", 7.0, 10**8, 0.5),
    ]
    append_input_rows(data_dir, QUAKE_REPORTS, reports(*mainshocks, *shocks))
    sequences_df = decluster(QUAKE_REPORTS.read(spark, data_dir), warehouse, leaders=2)
    assert_matches_sql(sequences_df, get_query_sql(aftershock_sequences), data_dir)
    candidates_df = spark.read.parquet(warehouse.path("staging/leading_shocks"))
    swarms_df = candidates_df.selectExpr(
        "substring_index(parent.event_id, '/', 1) AS swarm"
    ).distinct()
    assert collect_rows(swarms_df) == [("scattered",)]


def test_plans_avoid_sort_aggregate_on_pairs_and_sort_merge_join_on_event_id(
    spark, monkeypatch, warehouse
):
    plans = []

    def capture_plans(write_fn):
        def wrapper(target, df):
            plans.append(get_physical_plan(df))
            return write_fn(target, df)

        return wrapper

    for method in ("stage", "overwrite"):
        monkeypatch.setattr(
            warehouse, method, capture_plans(getattr(warehouse, method))
        )
    shocks = reports(make_shock("main", 5.0, 0, 0.0), make_shock("after", 1.0, 1, 0.1))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(
            get_physical_plan(
                decluster(make_input_df(spark, QUAKE_REPORTS, shocks), warehouse)
            )
        )
    pairing_plans = [plan for plan in plans if "ASIN" in plan]
    assert pairing_plans and not any("SortAggregate" in plan for plan in pairing_plans)
    assert not any(
        re.search(r"SortMergeJoin\s+Left keys.*event_id", plan) for plan in plans
    )


def test_tie_breaking_is_deterministic_across_partitions(spark, data_dir, warehouse):
    rng = random.Random(0)
    shocks = [
        make_shock(
            f"{prefix}{n}", rng.choice([-0.0, 0.0, 1.0]), rng.randrange(4), rng.random()
        )
        for prefix in "aZ\uff5e\U0001f30b"
        for n in range(50)
    ]
    append_input_rows(data_dir, QUAKE_REPORTS, reports(*shocks))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sequences_df = decluster(
            QUAKE_REPORTS.read(spark, data_dir), warehouse, leaders=3
        )
    assert_matches_sql(sequences_df, get_query_sql(aftershock_sequences), data_dir)


def test_aftershocks_increase_b_value_of_full_catalog(spark, data_dir):
    mainshocks = [
        make_shock("main", 5.0, 0, 0.0),
        *(make_shock(f"m{n}", 4.0, 0, 10.0 * n) for n in range(1, 10)),
    ]
    aftershock_events = [make_shock(f"a{n}", 4.0, 1000, 0.1) for n in range(90)]
    append_input_rows(
        data_dir,
        QUAKE_REPORTS,
        reports(*mainshocks, *aftershock_events, *aftershock_events),
    )
    expected = [
        ("aftershocks", 4.0, 90, 1, None, None),
        ("all", 4.0, 100, 2, 10.0, 2.0),
        ("mainshocks", 4.0, 10, 2, 5.0, 1.0),
    ]
    assert_rows(declustered_b_value(spark, data_dir), expected)


def test_chain_traversal_skips_leaf_events(spark, monkeypatch, data_dir):
    edge_counts = []

    def record_edge_count(edges_df, child_col, parent_col):
        edge_counts.append(edges_df.count())
        return chain_ends(edges_df, child_col, parent_col)

    monkeypatch.setattr(aftershocks, "chain_ends", record_edge_count)
    chain_events = [make_shock(f"link{n}", 5.0, n, 0.3 * n) for n in range(3)]
    leaf_events = [make_shock(f"leaf{n}", 4.0, 1000, 0.9) for n in range(100)]
    append_input_rows(data_dir, QUAKE_REPORTS, reports(*chain_events, *leaf_events))
    event_counts = collect_rows(
        declustered_b_value(spark, data_dir), "catalog", "events"
    )
    assert event_counts == [("aftershocks", 102), ("all", 103), ("mainshocks", 1)]
    assert edge_counts == [2]


def test_decay_exponent_is_one_for_decaying_rate_and_zero_for_constant_rate(
    spark, data_dir
):
    mainshocks = [
        make_shock("a", 6.9, 0, 0.0),
        make_shock("b", 6.0, 7, 20.0),
        make_shock("c", 5.0, 0, 40.0),
    ]
    decaying_events = [
        make_shock(f"{lon}/{n}", 2.0, 3000 * 2**n, lon)
        for lon in (0.0, 20.0)
        for n in range(6)
    ]
    constant_rate_events = [
        make_shock(f"c{n}", 2.0, 1024 * n + 1, 40.0) for n in range(1, 16)
    ]
    append_input_rows(
        data_dir,
        QUAKE_REPORTS,
        reports(
            *mainshocks,
            *decaying_events,
            *constant_rate_events,
            make_shock("lone", 6.5, 0, 90.0),
        ),
    )
    assert_rows(
        aftershock_decay(spark, data_dir), [(5, 1, 15, 4, 0.0), (6, 2, 12, 6, 1.0)]
    )
