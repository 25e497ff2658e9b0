"""Sliding-window statistics per depth band, and an audit of late data dropped by the watermark."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, unix_seconds, window

from tremorlake.defaults import WATERMARK_DELAY, WINDOW_LENGTH, WINDOW_SLIDE
from tremorlake.functions.decimals import rounded_mean
from tremorlake.functions.times import (
    format_interval,
    period_start,
    utc_date,
    whole_seconds,
)
from tremorlake.operators.keyed import filter_not_null
from tremorlake.plans.earthquakes import (
    decode_live_earthquakes,
    get_monitored_earthquakes,
)
from tremorlake.sources.inputs import EVENT_MESSAGES, QUAKE_REPORTS
from tremorlake.sources.storage import materialize


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding-window settings: duration (`length`), `slide` and watermark delay (`lateness`)."""

    length: timedelta = WINDOW_LENGTH
    slide: timedelta = WINDOW_SLIDE
    lateness: timedelta = WATERMARK_DELAY

    def __post_init__(self) -> None:
        if self.length % self.slide:
            raise ValueError("the window length must be a multiple of the slide")

    def containing(self, time_col: str) -> Column:
        """Return the `window` grouping column, with one value per window containing `time_col`."""
        return window(
            time_col, format_interval(self.length), format_interval(self.slide)
        )


def window_statistics(
    quakes: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Aggregate monitored earthquakes by window and depth band, in batch or streaming mode."""
    aggregates = {
        "event_count": count("*"),
        "max_mag": F.max("mag"),
        "avg_mag": rounded_mean("mag", 2),
        "avg_depth": rounded_mean("depth_km", 2),
        "tsunami_count": F.sum("tsunami_flag"),
    }
    return (
        quakes.groupBy("depth_band", windows.containing("event_ts"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .selectExpr(
            "depth_band AS region_code",
            "window.start AS window_start",
            "window.end AS window_end",
            *aggregates,
        )
    )


def _max_event_time_before_slot(arrivals: DataFrame) -> DataFrame:
    """Return, for each slot, the maximum event time across all preceding slots.

    The running maximum is computed within each day and then across days, to avoid sorting all
    slots in a single task.
    """

    def preceding_max(*partition_by: str, order_by: str) -> Column:
        window_spec = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.max("latest").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    slot_max = arrivals.groupBy("sent_date", "slot").agg(
        F.max("latest").alias("latest")
    )
    daily_max = arrivals.groupBy("sent_date").agg(F.max("latest").alias("latest"))
    return (
        slot_max.select(
            "sent_date",
            "slot",
            preceding_max("sent_date", order_by="slot").alias("today"),
        )
        .join(
            daily_max.select(
                "sent_date", preceding_max(order_by="sent_date").alias("past")
            ),
            "sent_date",
        )
        .select("slot", greatest("today", "past").alias("latest_before"))
    )


def count_late_messages(
    quakes: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
    slot_seconds: int = 30,
) -> DataFrame:
    """Count messages per send date that would be dropped from none, some or all of their windows.

    Each slot simulates one micro-batch of the streaming job. Messages in the same slot and slide
    interval belong to the same windows, so they are pre-aggregated.
    """
    slide_seconds = whole_seconds(windows.slide)
    arrivals = materialize(
        filter_not_null(quakes, ["event_ts"])
        .groupBy(
            utc_date("sent_at").alias("sent_date"),
            period_start("sent_at", slot_seconds).alias("slot"),
            period_start("event_ts", slide_seconds).alias("slide_start"),
        )
        .agg(count("*").alias("messages"), F.max("event_ts").alias("latest"))
    )
    num_windows = windows.length // windows.slide
    watermark = unix_seconds("latest_before") - whole_seconds(windows.lateness)
    window_ends = [
        unix_seconds("slide_start") + slide_seconds * (n + 1)
        for n in range(num_windows)
    ]
    missed_windows = sum(
        (end <= watermark).eqNullSafe(True).cast("int") for end in window_ends
    )
    return (
        arrivals.join(_max_event_time_before_slot(arrivals), "slot")
        .withColumn("missed", missed_windows)
        .groupBy("sent_date")
        .agg(
            F.sum("messages").alias("messages"),
            F.expr("sum(if(missed = 0, messages, 0)) AS on_time"),
            F.expr(
                f"sum(if(missed > 0 AND missed < {num_windows}, messages, 0)) AS half_lost"
            ),
            F.expr(f"sum(if(missed = {num_windows}, messages, 0)) AS lost"),
        )
    )


def window_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sliding-window statistics from the full archive, without a watermark.

    The aggregates match those of the streaming job, so both outputs can be shown as one series.
    """
    return window_statistics(
        get_monitored_earthquakes(QUAKE_REPORTS.read(spark, data_dir))
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per day that the watermark drops from the streaming window statistics.

    Each message belongs to two windows and is dropped from neither (`on_time`), one (`half_lost`)
    or both (`lost`).
    """
    return count_late_messages(
        decode_live_earthquakes(EVENT_MESSAGES.read(spark, data_dir))
    )
