"""Build dashboard panels from the latest saved model, clustering and validation reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake.jobs.validation import validate_archive
from tremorlake.ml.clustering import run_clustering
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.session import run_concurrently
from tremorlake.sources.warehouse import Warehouse

_SCHEMA = "panel string, item string, measure string, value double"
_ZONE_MEASURES = ("n_events", "avg_mag", "avg_depth_km", "centroid_lat", "centroid_lon")
_ACCURACY_MEASURES = ("training_rows AS train_rows", "test_rows", "rmse", "r2", "mae")
_ANOMALY_MEASURES = ("magnitude AS mag", "cluster_id")
# Each entry is (panel, source job, source report, item SQL expression, measure SQL expressions).
_PANEL_SOURCES = (
    ("summary", "magnitude_model", "accuracy", "'all'", _ACCURACY_MEASURES),
    ("summary", "clustering", "summary", "'all'", ("silhouette",)),
    ("features", "magnitude_model", "importances", "feature", ("importance",)),
    (
        "zones",
        "clustering",
        "zones",
        "cluster_id",
        (*_ZONE_MEASURES, "threshold", "anomalies"),
    ),
    ("anomalies", "clustering", "strongest_anomalies", "report_id", _ANOMALY_MEASURES),
    ("checks", "validation", "checks", "check_id", ("passed",)),
)


def _unpivot_measures(
    panel: str, report: DataFrame, item_expr: str, measures: Sequence[str]
) -> DataFrame:
    wide = report.selectExpr(f"string({item_expr}) AS item", *measures)
    numeric = wide.withColumns(
        {name: col(name).cast("double") for name in wide.columns[1:]}
    )
    return numeric.unpivot("item", None, "measure", "value").select(lit(panel), "*")


def stored_insights(warehouse: Warehouse) -> DataFrame:
    """Return one `value` per `panel`, `item` and `measure`, skipping jobs that have never run."""
    panel_dfs = (
        _unpivot_measures(panel, warehouse.report(job, report), item_expr, measures)
        for panel, job, report, item_expr, measures in _PANEL_SOURCES
        if warehouse.has_report(job, report)
    )
    return reduce(
        DataFrame.union, panel_dfs, create_local_df(warehouse.spark, [], _SCHEMA)
    )


def refresh_insights(spark: SparkSession, output_dir: str) -> DataFrame:
    """Overwrite the dashboard's model, zone and validation panels and return their values.

    This does not rerun training or validation; values are copied from each job's latest run.
    """
    warehouse = Warehouse(spark, output_dir)
    insights = stored_insights(warehouse)
    is_check = col("panel") == "checks"
    pages = {
        "model_insights/results": insights.filter(~is_check),
        "status/checks": insights.filter(is_check),
    }
    warehouse.save_reports("dashboard", pages)
    return reduce(
        DataFrame.union, (warehouse.report("dashboard", name) for name in pages)
    )


def dashboard_model_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run training, clustering and validation on the archive, then refresh the dashboard.

    Return the values of five panels: `summary` (accuracy and silhouette), `features` (feature
    importances), `zones`, `anomalies` (strongest anomalies) and `checks` (pass/fail status).
    """
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: validate_archive(data_dir, warehouse),
        lambda: run_clustering(archived_clean_events(spark, data_dir), warehouse),
    )
    return refresh_insights(spark, warehouse.root)
