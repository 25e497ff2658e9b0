"""Streaming daily totals per depth band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import ALERT_MIN_MAG, TRIGGER_INTERVAL
from tremorlake.functions.times import utc_date
from tremorlake.operators.keyed import filter_not_null
from tremorlake.plans.earthquakes import decode_live_earthquakes
from tremorlake.sources.datasets import DAILY_TOTALS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.runtime import (
    BACKLOG,
    await_all_queries,
    start_upsert_stream,
    get_period_state_settings,
)


def start_daily_totals(
    records: DataFrame, warehouse: Warehouse, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that upserts daily totals, with no watermark so late messages are counted.

    The running totals are held in streaming state (three rows per day) and upserted as absolute
    values, so replaying a micro-batch is idempotent.
    """
    totals = (
        filter_not_null(decode_live_earthquakes(records), ["event_ts"])
        .groupBy(utc_date("event_ts").alias("event_date"), "depth_band")
        .agg(
            count("*").alias("event_count"),
            F.max("mag").alias("max_mag"),
            count_if(col("mag") >= ALERT_MIN_MAG).alias("alert_count"),
        )
    )
    state_settings = get_period_state_settings(warehouse.spark)
    return start_upsert_stream(
        totals, warehouse, DAILY_TOTALS, trigger, state_settings, output_mode="update"
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Stream daily totals per depth band and return the table. Totals persist across restarts."""
    warehouse = Warehouse(spark, output_dir)
    records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
    await_all_queries(start_daily_totals(records, warehouse, trigger))
    return warehouse.table(DAILY_TOTALS).read()
