"""Predict the magnitude of live earthquakes with the saved model."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tremorlake.defaults import TRIGGER_INTERVAL
from tremorlake.ml.features import FEATURES, load_archived_features, prepare_features
from tremorlake.ml.forest import MagnitudeModel, NothingToLearnError
from tremorlake.operators.keyed import last_per_key, filter_not_null
from tremorlake.plans.earthquakes import CLEAN_FIELDS, get_valid_earthquakes
from tremorlake.plans.predictions import enrich_predictions
from tremorlake.schemas import ARRIVAL_ORDER
from tremorlake.sources.datasets import LIVE_PREDICTIONS
from tremorlake.sources.inputs import EVENT_MESSAGES
from tremorlake.sources.messages import decode_records
from tremorlake.sources.warehouse import Warehouse
from tremorlake.streaming.runtime import BACKLOG, await_all_queries, start_upsert_stream


def start_scoring(
    records: DataFrame, warehouse: Warehouse, trigger: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that upserts live predictions using the model saved in the warehouse."""
    model = MagnitudeModel.load(warehouse)
    quakes = prepare_features(
        get_valid_earthquakes(decode_records(records, CLEAN_FIELDS))
    )
    features = filter_not_null(quakes, ["event_id"]).selectExpr(
        "event_id", "mag AS actual_mag", *FEATURES, *ARRIVAL_ORDER
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # Score only each event's latest message in the batch, since the upsert discards the rest.
        predictions = model.predict(last_per_key(batch_df, ["event_id"], ARRIVAL_ORDER))
        return enrich_predictions(predictions).withColumn(
            "predicted_at", current_timestamp()
        )

    return start_upsert_stream(
        features, warehouse, LIVE_PREDICTIONS, trigger, prepare=score_batch
    )


def stream_magnitude_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: str = BACKLOG,
    files_per_batch: int = 0,
) -> DataFrame:
    """Score live earthquakes with the saved model and return each event's latest prediction.

    If the warehouse has no model, one is trained on the archive first. If the archive contains no
    earthquakes, scoring is skipped and the topic is left unconsumed for a later run.
    """
    warehouse = Warehouse(spark, output_dir)
    with suppress(NothingToLearnError):
        if not MagnitudeModel.is_saved(warehouse):
            MagnitudeModel.train(load_archived_features(spark, data_dir)).save(
                warehouse
            )
        records = EVENT_MESSAGES.stream(spark, data_dir, files_per_batch)
        await_all_queries(start_scoring(records, warehouse, trigger))
    output_cols = (
        "event_id",
        "sent_at",
        "actual_mag",
        "predicted_mag",
        "prediction_error",
    )
    return warehouse.table(LIVE_PREDICTIONS).read().select(*output_cols)
