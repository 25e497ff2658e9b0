"""Load the predictions table, which holds the latest prediction for each event."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans.predictions import enrich_predictions
from tremorlake.sources.datasets import PREDICTIONS
from tremorlake.sources.inputs import SCORING_LOG
from tremorlake.sources.warehouse import Warehouse


def store_predictions(scores: DataFrame, warehouse: Warehouse) -> None:
    """Upsert scored rows, dropping those without an ID. Older runs never overwrite newer ones."""
    warehouse.table(PREDICTIONS).upsert(enrich_predictions(scores))


def predictions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logged scoring runs into the predictions table and return the table.

    The latest prediction for each event is chosen by prediction time, not by log order.
    """
    warehouse = Warehouse(spark, output_dir)
    store_predictions(SCORING_LOG.read(spark, data_dir), warehouse)
    return warehouse.table(PREDICTIONS).read().drop("score_id")
