"""Select the earthquakes that trigger alerts and assign their alert levels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tremorlake.defaults import ALERT_MIN_MAG
from tremorlake.functions.classify import ALERT_LEVELS
from tremorlake.functions.times import utc_date
from tremorlake.operators.keyed import filter_not_null

# Message fields included in alerts, in addition to those common to all monitored earthquakes.
ALERT_FIELDS = ("event_id", "place", "latitude", "longitude")


def with_alert_level(df: DataFrame, min_mag: float = ALERT_MIN_MAG) -> DataFrame:
    """Filter to rows with a magnitude of at least `min_mag` and add `alert_level`."""
    return df.filter(col("mag") >= min_mag).withColumn(
        "alert_level", ALERT_LEVELS.label("mag")
    )


def build_alerts(
    earthquakes_df: DataFrame, min_mag: float = ALERT_MIN_MAG
) -> DataFrame:
    """Build rows for the alerts table from a batch or stream of monitored earthquakes.

    The event id and a valid timestamp form the alert's key, so rows missing either are dropped.
    """
    valid_df = filter_not_null(
        with_alert_level(earthquakes_df, min_mag), ["event_id", "event_ts"]
    )
    alerts_df = valid_df.withColumn("alert_date", utc_date("event_ts"))
    return alerts_df.withColumnRenamed("event_ts", "alert_time")
