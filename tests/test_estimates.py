"""Test that approximate counts and quantiles stay within their error bounds."""

import pandas as pd
import pytest

from tests import brute_force
from tests.compare import collect_rows
from tremorlake.plans import estimates

RANK_ERROR = 0.005


def assert_quantile(values: pd.Series, estimate: float, probability: float):
    assert estimate in values.to_numpy()
    assert (values < estimate).mean() <= probability + RANK_ERROR
    assert (values <= estimate).mean() >= probability - RANK_ERROR


def test_distinct_events_per_day_and_trailing_month(spark, odd_dir):
    reports_pdf = brute_force.archive()
    reports_pdf["day"] = brute_force.parse_timestamps(reports_pdf.ingested_at).dt.floor(
        "D"
    )
    reports_pdf = reports_pdf.dropna(subset=["event_id", "day"])
    expected = [
        (
            day.date(),
            len(day_pdf),
            day_pdf.event_id.nunique(),
            reports_pdf[
                reports_pdf.day.between(day - pd.Timedelta(days=29), day)
            ].event_id.nunique(),
        )
        for day, day_pdf in reports_pdf.groupby("day")
    ]
    assert collect_rows(estimates.approx_distinct_events(spark, odd_dir)) == expected


def test_estimates_ignore_duplicates_and_row_order_above_sketch_capacity(spark):
    reports_df = spark.range(150_000).selectExpr(
        "'ev' || id AS event_id",
        "'2024-03-0' || (1 + id % 2) || 'T10:00:00' AS ingested_at",
    )
    with_duplicates_df = reports_df.union(
        reports_df.where("event_id LIKE '%7'")
    ).repartition(7)
    counts = collect_rows(
        estimates.estimate_distinct_events_by_day(reports_df),
        "events_30d",
        "events_day",
    )
    assert counts == collect_rows(
        estimates.estimate_distinct_events_by_day(with_duplicates_df),
        "events_30d",
        "events_day",
    )
    assert sum(counts, ()) == pytest.approx((75_000, 75_000, 150_000, 75_000), rel=0.05)


def test_magnitude_quantiles_per_network(spark, odd_dir):
    mags_by_network = (
        brute_force.valid_earthquakes(brute_force.archive()).groupby("net").mag
    )
    rows = collect_rows(estimates.approx_magnitude_quantiles(spark, odd_dir))
    assert [row[:2] for row in rows] == list(mags_by_network.size().items())
    for net, _, *quantiles in rows:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(mags_by_network.get_group(net), estimate, probability)


def test_quantiles_stay_within_error_bound_after_merging_summaries(spark):
    events_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'aa' AS net", "id / 2e5 AS mag"
    )
    [(_, _, *quantiles)] = collect_rows(
        estimates.estimate_magnitude_quantiles(events_df)
    )
    assert quantiles == pytest.approx([0.5, 0.9, 0.99], abs=RANK_ERROR)


def test_first_report_ingest_delay_per_network(spark, odd_dir):
    reports_pdf = brute_force.archive().fillna({"net": "unknown"})
    reports_pdf["arrival"] = brute_force.parse_timestamps(reports_pdf.ingested_at)
    earliest_pdf = (
        reports_pdf.dropna(subset=["event_id", "time_ms", "arrival"])
        .sort_values(["arrival", "report_id"])
        .drop_duplicates("event_id")
    )
    delays_by_network = (
        earliest_pdf.arrival.astype("int64") // 10**6 - earliest_pdf.time_ms
    ).groupby(earliest_pdf.net)
    rows = collect_rows(estimates.approx_ingest_delay(spark, odd_dir))
    expected_counts = [
        (net, len(delays), (delays > 900_000).sum())
        for net, delays in delays_by_network
    ]
    assert [row[:3] for row in rows] == expected_counts
    for net, _, _, *quantiles in rows:
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_quantile(delays_by_network.get_group(net), estimate, probability)
