"""Jobs downstream of the ETL. Each can run independently and reads only the ETL's stored output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.defaults import RUN_DATE
from tremorlake.jobs.analytics import run_reports
from tremorlake.jobs.etl import stored_clean_events
from tremorlake.jobs.events_table import load_events, verify_events
from tremorlake.ml.clustering import ZONES, run_clustering
from tremorlake.ml.magnitude import run_model_job
from tremorlake.plans.alerts import ALERT_FIELDS, build_alerts
from tremorlake.plans.earthquakes import (
    decode_live_earthquakes,
    get_monitored_earthquakes,
)
from tremorlake.sources.datasets import ALERTS
from tremorlake.sources.etl_store import EtlStore
from tremorlake.sources.warehouse import Warehouse


def load_new_events(warehouse: Warehouse, run_date: date = RUN_DATE) -> int:
    """Incrementally upsert new clean events into the events table and return its row count."""

    def load(after_run: int) -> None:
        load_events(stored_clean_events(warehouse, after_run), warehouse, run_date)

    EtlStore(warehouse).hand_over("events_table", load)
    return verify_events(warehouse)


def upsert_new_alerts(warehouse: Warehouse) -> int:
    """Upsert alerts from unprocessed records into the alerts table and return its row count.

    Alerts need no position or depth, so records quarantined for missing either are included.
    """
    store = EtlStore(warehouse)
    table = warehouse.table(ALERTS)

    def upsert(after_run: int) -> None:
        located = store.earthquakes(after_run).withColumn(
            "event_type", lit("earthquake")
        )
        unlocated = store.quarantine(after_run).filter(
            "reason IN ('no_position', 'no_depth')"
        )
        quakes = get_monitored_earthquakes(located).unionByName(
            decode_live_earthquakes(unlocated.drop("event_id"), *ALERT_FIELDS),
            allowMissingColumns=True,
        )
        table.upsert(build_alerts(quakes))

    store.hand_over("alerts", upsert)
    return table.read().count()


def load_stored_events(
    spark: SparkSession, output_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the ETL's new clean events into the events table; return row counts by depth band."""
    warehouse = Warehouse(spark, output_dir)
    load_new_events(warehouse, run_date)
    return warehouse.report("events_table", "band_counts")


def report_on_stored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build the seven standard reports from the ETL's clean events and return their digest."""
    warehouse = Warehouse(spark, output_dir)
    run_reports(stored_clean_events(warehouse), warehouse)
    return warehouse.report("analytics", "digest")


def train_on_stored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Train the magnitude model on the ETL's clean events, save it and return its accuracy.

    Missing measurements are imputed with the model's own defaults, as when it scores live events.
    """
    warehouse = Warehouse(spark, output_dir)
    run_model_job(EtlStore(warehouse).earthquakes(), warehouse)
    return warehouse.report("magnitude_model", "accuracy")


def cluster_stored_events(
    spark: SparkSession, output_dir: str, k: int = ZONES
) -> DataFrame:
    """Cluster the ETL's clean events into zones, store the zones and return their profile."""
    warehouse = Warehouse(spark, output_dir)
    run_clustering(stored_clean_events(warehouse), warehouse, k)
    return warehouse.report("clustering", "profile")
