"""Tests for predefined zones and k-means clusters against brute-force reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.brute_force import POINT_COLUMNS
from tests.compare import assert_rows, collect_rows
from tests.samples import make_input_df, make_quake, reports
from tremorlake.ml import clustering
from tremorlake.operators import skew
from tremorlake.operators.skew import weighted_rows
from tremorlake.plans.anomalies import anomaly_clipping
from tremorlake.plans.earthquakes import archived_clean_events, clean_events
from tremorlake.plans.zones import zone_refit, zone_silhouette
from tremorlake.session import session_settings
from tremorlake.sources.inputs import QUAKE_REPORTS
from tremorlake.sources.warehouse import Warehouse


@pytest.fixture
def zoned(spark):
    events = brute_force.valid_earthquakes(brute_force.archive())
    return events.assign(
        zone_id=brute_force.nearest_centre_indices(
            events[POINT_COLUMNS], brute_force.zone_anchor_points()
        )
    )


@pytest.fixture(scope="module")
def clustered_warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("clustering")))


@pytest.fixture(scope="module")
def clustered(spark, odd_dir, clustered_warehouse):
    return clustering.zone_clustering_job(
        spark, odd_dir, clustered_warehouse.root
    ).toPandas()


def test_silhouette_scores_match_pairwise_reference(spark, odd_dir, zoned):
    zoned["score"] = brute_force.silhouette_scores(zoned[POINT_COLUMNS], zoned.zone_id)
    scores_by_zone = zoned.groupby("zone_id").score
    expected = [
        (zone, len(scores), scores.mean(), zoned.score.mean())
        for zone, scores in scores_by_zone
    ]
    assert_rows(zone_silhouette(spark, odd_dir), expected)


def test_zone_refit_matches_reference_kmeans(spark, odd_dir, zoned):
    points = zoned[POINT_COLUMNS].to_numpy()
    centroids = brute_force.zone_anchor_points()
    for _ in range(20):
        labels = brute_force.nearest_centre_indices(points, centroids)
        for zone in set(labels):
            centroids[zone] = points[labels == zone].mean(axis=0)
    labels = brute_force.nearest_centre_indices(points, centroids)
    expected = [
        (
            zone,
            *centroid,
            (labels == zone).sum(),
            ((points[labels == zone] - centroid) ** 2).sum(),
        )
        for zone, centroid in enumerate(centroids)
    ]
    assert_rows(zone_refit(spark, odd_dir), expected)


def test_anomaly_clipping_matches_iterative_outlier_removal(spark, odd_dir, zoned):
    expected, remaining = [], zoned
    for pass_no in range(1, 6):
        thresholds = brute_force.anomaly_thresholds(remaining, "zone_id")
        anomalies = remaining.assign(pass_no=pass_no, limit=thresholds)[
            remaining.mag > thresholds
        ]
        output_rows = anomalies[
            ["report_id", "event_id", "zone_id", "mag", "pass_no", "limit"]
        ]
        expected += output_rows.itertuples(index=False)
        remaining = remaining.drop(anomalies.index)
    assert {row.pass_no for row in expected} == {1, 2, 3, 4, 5}
    assert_rows(anomaly_clipping(spark, odd_dir), expected)


def test_clustering_job_assigns_all_events_to_eight_clusters(
    clustered, clustered_warehouse, zoned
):
    assert sorted(clustered.report_id) == sorted(zoned.report_id)
    assert set(clustered.cluster_id) == set(range(8))
    centroids = clustered.groupby("cluster_id")[POINT_COLUMNS].mean()
    assert (
        brute_force.nearest_centre_indices(clustered[POINT_COLUMNS], centroids)
        == clustered.cluster_id
    ).all()

    silhouette = brute_force.silhouette_scores(
        clustered[POINT_COLUMNS], clustered.cluster_id
    ).mean()
    report_row = clustered_warehouse.report("clustering", "silhouette").first()
    assert silhouette > 0.40
    assert report_row.overall_silhouette == pytest.approx(silhouette)


def test_anomalies_exceed_cluster_threshold(
    spark, odd_dir, clustered, clustered_warehouse
):
    events = clustered.assign(
        limit=brute_force.anomaly_thresholds(clustered, "cluster_id")
    )
    assert (events.is_anomaly == (events.mag > events.limit)).all()
    anomalies = events[events.is_anomaly].sort_values(
        ["mag", "report_id"], ascending=[False, True]
    )
    assert_rows(
        clustered_warehouse.report("clustering", "anomaly_count"), [(len(anomalies),)]
    )
    top_anomalies_df = clustering.cluster_top_anomalies(spark, odd_dir)
    expected = anomalies[["report_id", "mag", "limit"]].head(10).itertuples(index=False)
    assert_rows(
        top_anomalies_df.select("report_id", "magnitude", "threshold"), expected
    )


def test_cluster_profile_matches_member_aggregates(spark, odd_dir, clustered):
    profile = (
        clustering.cluster_profile(spark, odd_dir).toPandas().sort_values("cluster_id")
    )
    members = clustered.groupby("cluster_id")
    assert list(profile.n_events) == list(members.size())
    assert list(profile.max_mag) == list(members.mag.max())
    for profile_col, source_col, decimals in [
        ("avg_mag", "mag", 3),
        ("avg_depth_km", "depth_km", 1),
        ("centroid_lat", "latitude", 2),
        ("centroid_lon", "longitude", 2),
    ]:
        assert np.allclose(
            profile[profile_col], members[source_col].mean(), 0, 0.50001 * 10**-decimals
        )


def test_cluster_events_are_counted_by_depth_band(spark, odd_dir, clustered):
    sizes = clustered.groupby(["cluster_id", "depth_band"]).size()
    expected = [(*key, size) for key, size in sizes.items()]
    assert_rows(clustering.cluster_band_counts(spark, odd_dir), expected)


def test_sweep_selects_k_with_highest_silhouette(spark, odd_dir, clustered):
    sweep = (
        clustering.cluster_count_sweep(spark, odd_dir)
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    assert list(sweep.index) == [4, 6, 8, 10, 12]
    assert set(sweep.n_events) == {len(clustered)}
    assert list(sweep.index[sweep.chosen]) == [sweep.silhouette.idxmax()]
    assert sweep.cost[12] < sweep.cost[4]

    residuals = clustered[POINT_COLUMNS] - clustered.groupby("cluster_id")[
        POINT_COLUMNS
    ].transform("mean")
    scores = brute_force.silhouette_scores(
        clustered[POINT_COLUMNS], clustered.cluster_id
    )
    assert sweep.cost[8] == pytest.approx((residuals**2).to_numpy().sum())
    assert sweep.silhouette[8] == pytest.approx(scores.mean())


def test_sphere_clustering_assigns_events_to_nearest_centroid(spark, odd_dir):
    events = clustering.sphere_clustering(spark, odd_dir).toPandas()
    current_events = brute_force.valid_earthquakes(
        brute_force.current(brute_force.archive())
    )
    assert sorted(events.event_id) == sorted(
        current_events.event_id[current_events.latitude.abs() <= 90]
    )

    lat_rad = np.radians(events.latitude)
    lon_rad = np.radians(events.longitude)
    points = np.c_[
        np.cos(lat_rad) * np.cos(lon_rad),
        np.cos(lat_rad) * np.sin(lon_rad),
        np.sin(lat_rad),
    ]
    centroids = events[["centre_x", "centre_y", "centre_z"]]
    assigned_sq_distances = ((points - centroids.to_numpy()) ** 2).sum(axis=1)
    all_sq_distances = brute_force.squared_distances(
        points, centroids.drop_duplicates()
    )
    assert np.allclose(assigned_sq_distances, all_sq_distances.min(axis=1))
    assert assigned_sq_distances.sum() < ((points - points.mean(axis=0)) ** 2).sum() / 4


def test_sphere_clustering_does_not_split_clusters_at_antimeridian(spark):
    quakes = [make_quake(str(lon), longitude=lon) for lon in (179.5, -179.5, 1.0, 2.0)]
    events_df = make_input_df(spark, QUAKE_REPORTS, reports(*quakes))
    cluster_by_lon = dict(
        collect_rows(
            clustering.cluster_events_on_sphere(events_df, k=2),
            "longitude",
            "cluster_id",
        )
    )
    assert (
        cluster_by_lon[179.5]
        == cluster_by_lon[-179.5]
        != cluster_by_lon[1.0]
        == cluster_by_lon[2.0]
    )


def test_centroids_are_weighted_by_duplicate_count(spark):
    quakes = [make_quake(depth_km=0.0)] * 9 + [make_quake(depth_km=100.0)]
    events_df = clean_events(
        make_input_df(
            spark, QUAKE_REPORTS, reports(*quakes, make_quake(depth_km=9000.0))
        )
    )
    with weighted_rows(events_df, ["depth_km"]) as points_df:
        centroids = clustering.fit_centroids(points_df, ["depth_km"], k=2)
    assert sorted(centroids.values()) == [pytest.approx((10.0,)), (9000.0,)]


def test_centroids_are_independent_of_parallelism(spark, odd_dir):
    events_df = archived_clean_events(spark, odd_dir)
    centroids_by_run = []
    for num_partitions in (1, 4, 13):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            with weighted_rows(
                events_df.repartition(num_partitions), POINT_COLUMNS
            ) as points_df:
                centroids_by_run.append(
                    list(clustering.fit_centroids(points_df, k=12).values())
                )
    assert np.allclose(centroids_by_run[0], centroids_by_run[1]) and np.allclose(
        centroids_by_run[0], centroids_by_run[2]
    )


def test_training_partitions_depend_on_row_count_not_parallelism(spark, monkeypatch):
    monkeypatch.setattr(skew, "TRAINING_PARTITION_ROWS", 100)
    events_df = spark.range(3000).selectExpr("double(id % 1000) AS depth_km")

    def collect_with_partition_ids(settings):
        with session_settings(spark, settings), weighted_rows(
            events_df, ["depth_km"]
        ) as points_df:
            assert points_df.storageLevel.useMemory
            return collect_rows(
                points_df.select(spark_partition_id(), "depth_km", "weight")
            )

    serial_rows, parallel_rows = (
        collect_with_partition_ids({"spark.sql.shuffle.partitions": num_partitions})
        for num_partitions in ("1", "13")
    )
    assert serial_rows == parallel_rows and {
        partition_id for partition_id, _, _ in parallel_rows
    } == set(range(10))
    assert sorted(row[1:] for row in parallel_rows) == [
        (depth, 3) for depth in range(1000)
    ]
    assert {
        partition_id
        for partition_id, _, _ in collect_with_partition_ids(
            {skew.TRAINING_PARTITIONS_SETTING: "2"}
        )
    } == {0, 1}


def test_sweep_scans_events_once_and_clustering_job_four_times(
    spark, odd_dir, warehouse
):
    scan_count = spark.sparkContext.accumulator(0)

    def record_scan(batches):
        scan_count.add(1)
        yield from batches

    events_df = archived_clean_events(spark, odd_dir).coalesce(1)
    instrumented_df = events_df.mapInArrow(record_scan, events_df.schema)
    clustering.compare_zone_counts(instrumented_df, (2, 3)).collect()
    assert scan_count.value == 1
    clustering.run_clustering(instrumented_df, warehouse)
    assert scan_count.value == 1 + 4
