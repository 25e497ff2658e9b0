"""Evaluation of the magnitude predictions logged by scoring runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from tremorlake.functions.classify import DEPTH_BANDS, MAGNITUDE_CLASSES
from tremorlake.operators.accuracy import judge_accuracy, regression_metrics
from tremorlake.operators.keyed import last_per_key, filter_not_null
from tremorlake.sources.datasets import PREDICTIONS
from tremorlake.sources.inputs import SCORING_LOG


def enrich_predictions(predictions: DataFrame) -> DataFrame:
    """Add the absolute `prediction_error` and the `depth_band` to each prediction."""
    abs_error = F.abs(col("actual_mag") - col("predicted_mag"))
    depth_band = DEPTH_BANDS.label("depth_km")
    return predictions.withColumns(
        {"prediction_error": abs_error, "depth_band": depth_band}
    )


def profile_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics by depth band and magnitude class on each event's latest prediction."""
    latest = last_per_key(
        filter_not_null(predictions, PREDICTIONS.key),
        PREDICTIONS.key,
        PREDICTIONS.version,
    )
    error = col("predicted_mag") - col("actual_mag")
    return (
        filter_not_null(latest, ["actual_mag", "predicted_mag", "depth_km"])
        .groupBy(
            DEPTH_BANDS.label("depth_km").alias("depth_band"),
            MAGNITUDE_CLASSES.label("actual_mag").alias("mag_class"),
        )
        .agg(
            count("*").alias("n"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            F.max(F.abs(error)).alias("max_error"),
        )
    )


def evaluate_models(predictions: DataFrame) -> DataFrame:
    """Compute each model's regression metrics and pass/fail results over all its predictions."""
    return judge_accuracy(regression_metrics(predictions, ["model_tag"]))


def prediction_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's logged predictions against the accuracy thresholds.

    Returns one row per model with RMSE, R-squared, MAE and a pass/fail result for each. A metric
    that can't be computed fails its check.
    """
    return evaluate_models(SCORING_LOG.read(spark, data_dir))


def prediction_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the errors of logged predictions by depth band and magnitude class.

    Only each event's latest prediction is used. A positive `bias` means that predictions are too
    high.
    """
    return profile_errors(SCORING_LOG.read(spark, data_dir))
