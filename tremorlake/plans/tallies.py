"""Mergeable aggregates of clean events, from which every grouped report is derived.

The aggregates hold counts, min/max values and exact sums. They can be rolled up by any of their
dimensions, so a job scans the events once and computes all its reports from a few thousand rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hour

from tremorlake.functions.decimals import exact_sum, rounded_ratio
from tremorlake.functions.times import is_blank, parse_timestamp_ntz

_SUM_COLUMNS = ("mag", "depth_km", "gap", "rms")


def aggregate_events(events: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate events by the given dimensions. Catalyst prunes unused measures."""
    return events.groupBy(*dimensions).agg(
        count("*").alias("events"),
        F.min("mag").alias("min_mag"),
        F.max("mag").alias("max_mag"),
        F.sum("tsunami_flag").alias("tsunami_events"),
        *(exact_sum(name).alias(f"sum_{name}") for name in _SUM_COLUMNS),
    )


def aggregate_events_by_time(events: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate events with `event_date` and `hour_of_day` (UTC) available as dimensions.

    Events with a blank timestamp are excluded. Unparseable timestamps are grouped under null.
    """
    event_time = parse_timestamp_ntz("time_iso")
    events_with_time = events.filter(~is_blank("time_iso")).withColumns(
        {"event_date": event_time.cast("date"), "hour_of_day": hour(event_time)}
    )
    return aggregate_events(events_with_time, *dimensions)


def total_events(alias: str) -> Column:
    """Return the total event count over pre-aggregated rows."""
    return F.sum("events").alias(alias)


def strongest(alias: str = "max_mag") -> Column:
    """Return the maximum magnitude over pre-aggregated rows."""
    return F.max("max_mag").alias(alias)


def mean_from_aggregates(measure: str, scale: int, alias: str) -> Column:
    """Return a measure's exact mean over pre-aggregated rows, rounded to `scale` decimal places."""
    return rounded_ratio(F.sum(f"sum_{measure}"), F.sum("events"), scale).alias(alias)
