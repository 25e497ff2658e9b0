"""Detect earthquakes with unusually high magnitudes for their network or zone."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.outliers import (
    DEFAULT_DEVIATIONS,
    clip_outliers,
    flag_outliers,
)
from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.plans.zones import load_archived_zoned_events


def network_anomalies(
    spark: SparkSession, data_dir: str, deviations: float = DEFAULT_DEVIATIONS
) -> DataFrame:
    """Flag earthquakes more than two standard deviations above their network's mean magnitude.

    Networks record very different magnitude ranges, so each has its own baseline. Returns the
    flagged reports with their network's mean and sample standard deviation.
    """
    flagged_df = flag_outliers(
        archived_clean_events(spark, data_dir), "net", "mag", deviations
    )
    return flagged_df.filter("is_anomaly").selectExpr(
        "report_id",
        "event_id",
        "net",
        "mag",
        "mean AS mean_mag",
        "std AS std_mag",
        "latitude",
        "longitude",
    )


def anomaly_clipping(
    spark: SparkSession,
    data_dir: str,
    passes: int = 5,
    deviations: float = DEFAULT_DEVIATIONS,
) -> DataFrame:
    """Flag anomalies per zone by iterative sigma clipping, so large outliers don't mask others.

    Returns each flagged report with the number of the pass that flagged it, and that pass's
    threshold.
    """
    events_df = load_archived_zoned_events(spark, data_dir)
    return clip_outliers(events_df, "zone_id", "mag", passes, deviations).selectExpr(
        "report_id", "event_id", "zone_id", "mag", "pass_no AS round_no", "threshold"
    )
