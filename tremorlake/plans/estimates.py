"""Approximate distinct counts and quantiles, shuffling compact sketches instead of rows."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    when,
    xxhash64,
)

from tremorlake.defaults import WATERMARK_DELAY
from tremorlake.functions.columns import evaluate_once
from tremorlake.functions.times import parse_date, parse_instant
from tremorlake.operators.keyed import first_per_key, filter_not_null
from tremorlake.plans.earthquakes import archived_clean_events, network
from tremorlake.sources.inputs import QUAKE_REPORTS

# Sketches of 2**14 hashes: exact up to that many events, with a 0.8% standard error beyond.
SKETCH_BITS = 14
# Bounds the relative rank error of a quantile to 1 / 2000.
QUANTILE_ACCURACY = 2000
# Number of tasks that merge each day's per-partition sketches.
_MERGE_TASKS_PER_DAY = 32


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_distinct_events_by_day(
    reports: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count reports and estimate daily and rolling distinct events per ingestion date.

    The rolling count is a union of daily sketches over `window_days`, so each report is read once.
    A theta sketch depends only on the set of ids, so duplicates and row order don't affect it.
    """
    dated = reports.select(
        "event_id", evaluate_once(parse_date("ingested_at")).alias("day")
    )
    # Hash the ids first: the sketch would otherwise skip the empty string, which is a valid id.
    id_sketch = theta_sketch_agg(xxhash64("event_id"), SKETCH_BITS)
    merged_sketch = theta_union_agg("sketch", SKETCH_BITS)
    daily_sketches = (
        filter_not_null(dated, ["event_id", "day"])
        .withColumn("shard", spark_partition_id() % _MERGE_TASKS_PER_DAY)
        .groupBy("day", "shard")
        .agg(count("*").alias("n"), id_sketch.alias("sketch"))
        .groupBy("day")
        .agg(F.sum("n").alias("n"), merged_sketch.alias("sketch"))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("ingest_date"))
        .agg(
            F.max(when(is_same_day, col("n"))).alias("reports"),
            F.max(when(is_same_day, theta_sketch_estimate("sketch"))).alias(
                "events_day"
            ),
            theta_sketch_estimate(merged_sketch).alias(f"events_{window_days}d"),
        )
        .filter("reports IS NOT NULL")
    )


def estimate_magnitude_quantiles(events: DataFrame) -> DataFrame:
    """Count events and estimate the median, 90th and 99th percentile magnitude per network."""
    quantiles = _approx_quantile_columns(
        "mag", {"mag_p50": 0.5, "mag_p90": 0.9, "mag_p99": 0.99}
    )
    return events.groupBy("net").agg(count("*").alias("n"), *quantiles)


def estimate_ingest_delays(
    reports: DataFrame, max_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Estimate first-ingestion delay quantiles and count events over `max_delay` per network."""
    arrivals = reports.withColumn("at", evaluate_once(parse_instant("ingested_at")))
    first_arrivals = first_per_key(
        filter_not_null(arrivals, ["event_id", "time_ms", "at"]),
        ["event_id"],
        ["at", "report_id"],
    )
    return (
        first_arrivals.withColumn("delay", unix_millis("at") - col("time_ms"))
        .groupBy(network())
        .agg(
            count("*").alias("n"),
            count_if(col("delay") > max_delay // timedelta(milliseconds=1)).alias(
                "over_limit"
            ),
            *_approx_quantile_columns(
                "delay", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct events ingested per day and over a rolling 30-day window.

    Pollers resend a month of events, so the exact `reports` count is a poor proxy for the number
    of events. The estimates have a standard error below one percent.
    """
    return estimate_distinct_events_by_day(QUAKE_REPORTS.read(spark, data_dir))


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's median, 90th and 99th percentile magnitude.

    Each quantile is a magnitude the network reported, with a relative rank error of at most 1/2000.
    """
    return estimate_magnitude_quantiles(archived_clean_events(spark, data_dir))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay per network, to help evaluate the watermark delay.

    Delay is measured in milliseconds from event time to earliest ingestion, and can be negative
    due to clock skew. The counts are exact and the quantiles approximate.
    """
    return estimate_ingest_delays(QUAKE_REPORTS.read(spark, data_dir))
