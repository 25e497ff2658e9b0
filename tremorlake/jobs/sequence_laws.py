"""Aftershock sequence statistics: Gutenberg-Richter b-value bias and Omori decay rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, regr_slope

from tremorlake.jobs.aftershocks import aftershock_sequences
from tremorlake.operators.joins import lookup_join
from tremorlake.plans.seismicity import fit_gutenberg_richter
from tremorlake.sources.warehouse import Warehouse


def fit_omori(sequences: DataFrame) -> DataFrame:
    """Fit the Omori exponent in `rate = k / delay ** p_value` per integer mainshock magnitude.

    Sequences of the same magnitude are stacked and counted in log2 time bins, so the regression
    uses a few dozen rows regardless of sequence length. Empty bins are excluded.
    """
    mainshocks = sequences.filter("generation = 0 AND sequence_events > 1").selectExpr(
        "mainshock_id", "floor(mag) AS mainshock_mag", "double(time_ms) AS main_ms"
    )
    delay_bin = floor(log2(col("time_ms") - col("main_ms"))).alias("doublings")
    log_rate = log2("count") - col("doublings")
    return (
        lookup_join(sequences.filter("generation > 0"), mainshocks, ["mainshock_id"])
        .groupBy("mainshock_mag", delay_bin)
        .count()
        .groupBy("mainshock_mag")
        .agg(
            F.sum("count").alias("aftershocks"),
            count("*").cast("int").alias("bins"),
            (-regr_slope(log_rate, col("doublings"))).alias("p_value"),
        )
        .join(
            mainshocks.groupBy("mainshock_mag").agg(count("*").alias("sequences")),
            "mainshock_mag",
        )
        .select("mainshock_mag", "sequences", "aftershocks", "bins", "p_value")
    )


def declustered_b_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the Gutenberg-Richter law separately for mainshocks, aftershocks and all events.

    Hazard estimates assume independent earthquakes, so they need the mainshock fit. Each `catalog`
    is fitted from its own modal bin upward; one with fewer than two bins to fit has no `b_value`.
    """
    sequences = aftershock_sequences(spark, data_dir, output_dir)
    catalogs = "explode(array('all', if(generation = 0, 'mainshocks', 'aftershocks'))) AS catalog"
    return fit_gutenberg_richter(sequences.selectExpr(catalogs, "mag"), "catalog")


def aftershock_decay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the aftershock count and decay exponent for each mainshock magnitude.

    Omori's law predicts a `p_value` near 1. A value near 0 means a constant rate, indicating that
    the windows captured background seismicity. Mainshocks without aftershocks are excluded.
    """
    warehouse = Warehouse(spark, output_dir)
    sequences = aftershock_sequences(spark, data_dir, warehouse.root)
    return fit_omori(warehouse.stage("sequences", sequences))
