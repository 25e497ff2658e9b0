"""K-means clustering of earthquakes into tectonic zones, with per-zone anomaly detection."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    get,
    lit,
    row_number,
    stddev_samp,
    struct,
)

from tremorlake.functions.geometry import Point, to_unit_sphere
from tremorlake.ml.features import SEED
from tremorlake.operators.centres import (
    compute_cluster_silhouettes,
    with_nearest_centroid,
)
from tremorlake.operators.outliers import DEFAULT_DEVIATIONS, exceeds, flag_outliers
from tremorlake.operators.skew import weighted_rows
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans.earthquakes import archived_clean_events, get_current_earthquakes
from tremorlake.plans.reports import TOP_N_ROWS
from tremorlake.plans.zones import (
    MAX_ITERATIONS,
    ZONE_FEATURES,
    count_zone_bands,
    build_profile_aggregates,
    profile_zones,
)
from tremorlake.session import map_concurrently, run_concurrently
from tremorlake.sources.datasets import CLUSTERED_EVENTS
from tremorlake.sources.inputs import QUAKE_REPORTS
from tremorlake.sources.storage import materialize, observe_metrics
from tremorlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ZONES = 8
CANDIDATE_ZONE_COUNTS = (4, 6, 8, 10, 12)


def fit_centroids(
    points_df: DataFrame,
    features: Sequence[str] = ZONE_FEATURES,
    k: int = ZONES,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[int, Point]:
    """Fit `k` k-means centroids to `weighted_rows` output, or fewer if there are too few points."""
    if points_df.isEmpty():
        return {}
    kmeans = KMeans(
        featuresCol="point", weightCol="weight", k=k, maxIter=max_iterations, seed=seed
    )
    model = kmeans.fit(points_df.withColumn("point", array_to_vector(array(*features))))
    return {
        cluster_id: tuple(centroid.tolist())
        for cluster_id, centroid in enumerate(model.clusterCenters())
    }


def with_cluster(
    df: DataFrame,
    centroids: Mapping[int, Point],
    features: Sequence[str] = ZONE_FEATURES,
) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid and the `squared_distance` to it."""
    assigned_df = with_nearest_centroid(df, features, centroids, "cluster_id")
    return assigned_df.withColumn("cluster_id", col("cluster_id").cast("int"))


def cluster_events(events_df: DataFrame, k: int = ZONES) -> DataFrame:
    """Cluster events by position, depth and magnitude, adding a `cluster_id` to each."""
    with weighted_rows(events_df, ZONE_FEATURES) as points_df:
        return with_cluster(events_df, fit_centroids(points_df, k=k))


def strongest_anomalies(flagged_df: DataFrame, top_n: int = TOP_N_ROWS) -> DataFrame:
    """Return the highest-magnitude anomalies among clustered events flagged by `flag_outliers`."""
    anomalies_df = flagged_df.filter("is_anomaly").selectExpr(
        "report_id",
        "event_id",
        "mag AS magnitude",
        "cluster_id",
        "round(mean, 3) AS cluster_mean",
        "threshold",
        "latitude",
        "longitude",
        "depth_band",
    )
    return anomalies_df.orderBy(desc("magnitude"), "report_id").limit(top_n)


def _aggregate_clusters(clustered_df: DataFrame) -> DataFrame:
    """Aggregate by cluster and depth band, plus a subtotal row per cluster with a null band."""
    grouping_sets = [["cluster_id"], ["cluster_id", "depth_band"]]
    mean_columns = {
        "avg_mag": "mag",
        "avg_depth_km": "depth_km",
        "centroid_lat": "latitude",
        "centroid_lon": "longitude",
    }
    return clustered_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        struct(
            *(expr.alias(name) for name, expr in build_profile_aggregates().items())
        ).alias("shown"),
        struct(
            *(avg(column).alias(name) for name, column in mean_columns.items())
        ).alias("exact"),
        (avg("mag") + DEFAULT_DEVIATIONS * stddev_samp("mag")).alias("threshold"),
    )


def run_clustering(events_df: DataFrame, warehouse: Warehouse, k: int = ZONES) -> int:
    """Overwrite the clustered events dataset, save its reports and return its row count.

    The events are scanned four times: to build the weighted points, aggregate the clusters, write
    the output and find the strongest anomalies.
    """
    with weighted_rows(events_df, ZONE_FEATURES) as points_df:
        centroids = fit_centroids(points_df, k=k)
        clustered_df = with_cluster(events_df, centroids)
        clustered_points_df = with_cluster(points_df, centroids)
        scores_df, stats_df = run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage(
                "zone_fit",
                compute_cluster_silhouettes(
                    clustered_points_df, "cluster_id", ZONE_FEATURES
                ),
            ),
            lambda: warehouse.stage("zone_tally", _aggregate_clusters(clustered_df)),
        )
    zones_df = stats_df.filter("depth_band IS NULL")
    bands_df = stats_df.filter("depth_band IS NOT NULL")
    thresholds_df = broadcast(
        zones_df.selectExpr("cluster_id", "exact.avg_mag AS mean", "threshold")
    )
    flagged_df = clustered_df.join(thresholds_df, "cluster_id", "left").withColumn(
        "is_anomaly", exceeds("mag")
    )
    count_exprs = (
        F.expr(f"count_if(is_anomaly AND cluster_id = {cluster_id})")
        for cluster_id in range(k)
    )
    observed_df, observation = observe_metrics(
        flagged_df, anomalies=array(*count_exprs)
    )
    rows_written = warehouse.overwrite(CLUSTERED_EVENTS, observed_df)

    anomaly_counts = list(observation.get["anomalies"]) if rows_written else [0]
    zone_anomaly_count = (
        get(lit(anomaly_counts), "cluster_id").cast("bigint").alias("anomalies")
    )
    band_counts_df = bands_df.selectExpr(
        "cluster_id", "depth_band", "shown.n_events AS event_count"
    )
    reports = {
        "silhouette": scores_df,
        "summary": scores_df.agg(F.max("overall_silhouette").alias("silhouette")),
        "profile": zones_df.select("cluster_id", "shown.*").orderBy(
            desc("avg_mag"), "cluster_id"
        ),
        "zones": zones_df.select(
            "cluster_id", "shown.n_events", "exact.*", "threshold", zone_anomaly_count
        ),
        "band_counts": band_counts_df.orderBy("cluster_id", "depth_band"),
        "anomaly_count": create_local_df(
            warehouse.spark, [(sum(anomaly_counts),)], "anomalies bigint"
        ),
        "strongest_anomalies": strongest_anomalies(flagged_df),
    }
    warehouse.save_reports("clustering", reports)
    log.info("Clustered %d events", rows_written)
    return rows_written


def compare_zone_counts(events_df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute the cost and silhouette for each `k`, marking the best silhouette as `chosen`.

    The events are scanned once; fitting and scoring both reuse the cached weighted points.
    """
    spark = events_df.sparkSession

    def evaluate_k(k: int) -> tuple:
        clustered_df = with_cluster(points_df, fit_centroids(points_df, k=k))
        event_count, cost = clustered_df.selectExpr(
            "sum(weight)", "sum(weight * squared_distance)"
        ).first()
        scores_df = compute_cluster_silhouettes(
            clustered_df, "cluster_id", ZONE_FEATURES
        )
        return (
            k,
            event_count or 0,
            cost or 0.0,
            scores_df.agg(F.max("overall_silhouette")).first()[0],
        )

    schema = "k int, n_events bigint, cost double, silhouette double"
    with weighted_rows(events_df, ZONE_FEATURES) as points_df:
        results_df = create_local_df(
            spark, map_concurrently(spark, evaluate_k, k_values), schema
        )
    rank_window = Window.orderBy(desc_nulls_last("silhouette"), "k")
    return results_df.withColumn("chosen", row_number().over(rank_window) == 1)


def cluster_events_on_sphere(events_df: DataFrame, k: int = ZONES) -> DataFrame:
    """Cluster events on the unit sphere and return each with its `cluster_id` and centroid.

    The projection keeps points on either side of the antimeridian close. Depth is ignored.
    """
    axes = to_unit_sphere()
    positions_df = events_df.filter("abs(latitude) <= 90").select(
        "event_id", "latitude", "longitude"
    )
    points_df = materialize(positions_df).withColumns(axes)
    with weighted_rows(points_df, list(axes)) as weighted_df:
        centroids = fit_centroids(weighted_df, list(axes), k)
    centroids_df = create_local_df(
        events_df.sparkSession,
        [(cluster_id, *centroid) for cluster_id, centroid in centroids.items()],
        "cluster_id int, centre_x double, centre_y double, centre_z double",
    )
    clustered_df = with_cluster(points_df, centroids, list(axes)).join(
        broadcast(centroids_df), "cluster_id"
    )
    return clustered_df.select(*positions_df.columns, *centroids_df.columns)


def zone_clustering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = ZONES
) -> DataFrame:
    """Cluster events into zones, flag magnitude anomalies, then save and return the events.

    Each clean event gets a `cluster_id`, and `is_anomaly` if its magnitude is more than two
    standard deviations above the cluster mean. Reports are saved under `reports/clustering`.
    """
    warehouse = Warehouse(spark, output_dir)
    run_clustering(archived_clean_events(spark, data_dir), warehouse, k)
    return warehouse.read(CLUSTERED_EVENTS)


def cluster_profile(spark: SparkSession, data_dir: str, k: int = ZONES) -> DataFrame:
    """Summarize each cluster's size, magnitudes, depth and centroid."""
    return profile_zones(
        cluster_events(archived_clean_events(spark, data_dir), k), "cluster_id"
    )


def cluster_band_counts(
    spark: SparkSession, data_dir: str, k: int = ZONES
) -> DataFrame:
    """Count earthquakes by cluster and depth band."""
    return count_zone_bands(
        cluster_events(archived_clean_events(spark, data_dir), k), "cluster_id"
    )


def cluster_top_anomalies(
    spark: SparkSession, data_dir: str, k: int = ZONES
) -> DataFrame:
    """Return the ten strongest earthquakes that are magnitude outliers within their cluster.

    Each row includes the cluster's mean magnitude and anomaly threshold.
    """
    clustered_df = cluster_events(archived_clean_events(spark, data_dir), k)
    return strongest_anomalies(flag_outliers(clustered_df, "cluster_id", "mag"))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate zone counts by cost and silhouette to validate the default of eight.

    Cost is the sum of squared distances to the nearest centroid. It nearly always decreases with
    more zones, so the silhouette determines which row is `chosen`.
    """
    return compare_zone_counts(
        archived_clean_events(spark, data_dir), CANDIDATE_ZONE_COUNTS
    )


def sphere_clustering(spark: SparkSession, data_dir: str, k: int = ZONES) -> DataFrame:
    """Cluster earthquakes on the unit sphere, so that zones can span the antimeridian.

    Returns each current earthquake with its cluster and the centroid's x, y and z coordinates.
    """
    return cluster_events_on_sphere(
        get_current_earthquakes(QUAKE_REPORTS.read(spark, data_dir)), k
    )
