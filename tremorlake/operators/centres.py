"""Cluster assignment, k-means refinement and silhouette scoring for small sets of centroids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, lit, when

from tremorlake.functions.geometry import Point, point_sql, squared_distance_sql
from tremorlake.operators.skew import weighted_rows
from tremorlake.operators.small_tables import collect_bounded

# Centroids are inlined as query plan literals, which is fastest only when there are few of them.
MAX_CENTROIDS = 1000


def collect_centroids(
    centroids_df: DataFrame, id_column: str, features: Sequence[str]
) -> dict[int, Point]:
    """Collect a small centroid table into a mapping from id to coordinates."""
    rows = collect_bounded(
        centroids_df.select(id_column, *features), MAX_CENTROIDS, "centres"
    )
    return {row[0]: tuple(row[1:]) for row in sorted(rows)}


def with_nearest_centroid(
    df: DataFrame,
    features: Sequence[str],
    centroids: Mapping[int, Point],
    id_column: str,
) -> DataFrame:
    """Add the id of each row's nearest centroid and the `squared_distance` to it.

    Features must not be null. Ties resolve to the lowest id. The centroids are inlined in the query
    plan, so this needs no join or shuffle and also works on streaming DataFrames.
    """
    if not centroids:
        null_exprs = (
            f"bigint(NULL) AS {id_column}",
            "double(NULL) AS squared_distance",
        )
        return df.selectExpr("*", *null_exprs)

    ids = sorted(centroids)
    coordinate_exprs, distance_exprs = [], []
    for index, centroid_id in enumerate(ids):
        names = [f"_centre_{index}_{axis}" for axis in range(len(features))]
        coordinate_exprs += [
            f"{literal} AS {name}"
            for literal, name in zip(point_sql(centroids[centroid_id]), names)
        ]
        distance_exprs.append(squared_distance_sql(features, names))
    ids_sql = ", ".join(f"{centroid_id}L" for centroid_id in ids)
    nearest_id_sql = f"get(array({ids_sql}), int(array_position(_distances, array_min(_distances))) - 1)"
    return (
        # Using a generator keeps the coordinates out of the generated code, so all iterations
        # share one compiled class instead of each warming up its own.
        df.selectExpr("*", f"inline(array(struct({', '.join(coordinate_exprs)})))")
        .selectExpr(*df.columns, f"array({', '.join(distance_exprs)}) AS _distances")
        .selectExpr(
            *df.columns,
            # Keep the id non-nullable, or a join on it would recompute all distances in a filter.
            f"coalesce({nearest_id_sql}, {ids[0]}L) AS {id_column}",
            "array_min(_distances) AS squared_distance",
        )
    )


def refine_centroids(
    df: DataFrame,
    features: Sequence[str],
    centroids: Mapping[int, Point],
    max_iterations: int,
) -> dict[int, Point]:
    """Run Lloyd's k-means from the given centroids, preserving ids. Empty clusters are unchanged.

    MLlib's DataFrame API doesn't accept initial centroids. Rows are deduplicated into weighted
    points once; each iteration is then a single aggregation that returns one row per centroid.
    """
    centroids = dict(centroids)
    weight = col("weight")
    weighted_means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name) for name in features
    ]
    with weighted_rows(df, features) as points_df:
        for _ in range(max_iterations):
            grouped_points = with_nearest_centroid(
                points_df, features, centroids, "id"
            ).groupBy("id")
            new_centroids = centroids | collect_centroids(
                grouped_points.agg(*weighted_means), "id", features
            )
            if new_centroids == centroids:
                break
            centroids = new_centroids
    return centroids


def _compute_row_silhouettes(
    df: DataFrame,
    cluster_column: str,
    features: Sequence[str],
    cluster_stats: Sequence[Row],
) -> DataFrame:
    """Compute each row's `score` from its mean intra-cluster and nearest-cluster distances."""
    distance_exprs = []
    intra_cluster_cases = []
    inter_cluster_exprs = []
    for index, stats in enumerate(cluster_stats):
        centroid_distance = squared_distance_sql(features, point_sql(stats.centre))
        distance_column = f"_to_{index}"
        distance_exprs.append(
            f"{centroid_distance} + {stats.spread!r}D AS {distance_column}"
        )
        is_own_cluster = f"`{cluster_column}` = {stats[cluster_column]}"
        mean_excluding_self = (
            f"{distance_column} * try_divide({stats.size}D, {stats.size - 1}D)"
        )
        intra_cluster_cases.append(f"WHEN {is_own_cluster} THEN {mean_excluding_self}")
        inter_cluster_exprs.append(f"if({is_own_cluster}, NULL, {distance_column})")
    within_sql = f"CASE {' '.join(intra_cluster_cases)} END"
    nearest_sql = f"least({', '.join(inter_cluster_exprs)})"
    score_sql = "coalesce(try_divide(nearest - within, greatest(nearest, within)), 0)"
    return (
        df.selectExpr(cluster_column, "weight", *distance_exprs)
        .selectExpr(
            cluster_column,
            "weight",
            f"{within_sql} AS within",
            f"{nearest_sql} AS nearest",
        )
        .selectExpr(cluster_column, "weight", f"{score_sql} AS score")
    )


def compute_cluster_silhouettes(
    df: DataFrame, cluster_column: str, features: Sequence[str]
) -> DataFrame:
    """Compute `n_events` and mean `silhouette` per cluster, plus the `overall_silhouette`.

    Distances are squared Euclidean. A row's mean squared distance to a cluster's members equals
    its squared distance to their centroid plus their variance, so exact scores for all rows take
    two passes and no pairwise comparisons. Singleton clusters score 0. With only one cluster, the
    silhouette is undefined and the scores are null. An optional `weight` column gives the number
    of observations each row represents.
    """
    if "weight" not in df.columns:
        df = df.withColumn("weight", lit(1))
    weight = col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    feature_columns = list(map(col, features))
    all_points_equal = least(
        *(F.min(x) == F.max(x) for x in feature_columns), lit(True)
    )
    variance = sum(
        weighted_mean(x * x) - weighted_mean(x) ** 2 for x in feature_columns
    )
    stats_df = df.groupBy(cluster_column).agg(
        F.sum(weight).alias("size"),
        array(*map(weighted_mean, feature_columns)).alias("centre"),
        when(all_points_equal, 0.0).otherwise(F.abs(variance)).alias("spread"),
    )
    cluster_stats = collect_bounded(stats_df, MAX_CENTROIDS, "clusters")
    if len(cluster_stats) < 2:
        scored_df = df.selectExpr(cluster_column, "weight", "double(NULL) AS score")
    else:
        scored_df = _compute_row_silhouettes(
            df, cluster_column, features, cluster_stats
        )
    global_window = Window.partitionBy()
    overall_score = F.sum("total").over(global_window) / F.sum("n_events").over(
        global_window
    )
    return (
        scored_df.groupBy(cluster_column)
        .agg(
            F.sum(weight).alias("n_events"), F.sum(weight * col("score")).alias("total")
        )
        .select(
            cluster_column,
            "n_events",
            expr("total / n_events AS silhouette"),
            overall_score.alias("overall_silhouette"),
        )
    )
