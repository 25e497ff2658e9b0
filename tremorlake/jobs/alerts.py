"""Batch backfill of the alerts table, for periods that the streaming job didn't cover."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.defaults import ALERT_MIN_MAG
from tremorlake.plans.alerts import build_alerts
from tremorlake.plans.earthquakes import (
    with_archive_arrival_order,
    get_monitored_earthquakes,
)
from tremorlake.sources.datasets import ALERTS
from tremorlake.sources.inputs import QUAKE_REPORTS
from tremorlake.sources.warehouse import Warehouse


def backfill_alerts(
    reports: DataFrame, warehouse: Warehouse, min_mag: float = ALERT_MIN_MAG
) -> None:
    """Upsert alerts from archived reports, never overwriting rows from the streaming job."""
    warehouse.table(ALERTS).upsert(
        build_alerts(
            get_monitored_earthquakes(with_archive_arrival_order(reports)), min_mag
        )
    )


def stored_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts table without its version-ordering columns."""
    return warehouse.table(ALERTS).read().drop(*ALERTS.version)


def alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_mag: float = ALERT_MIN_MAG,
) -> DataFrame:
    """Backfill the alerts table from the archive and return the table.

    Alerts are keyed by event and time, and the last report per key is kept. A revised time
    therefore adds an alert, and a magnitude revised below the threshold doesn't delete one.
    """
    warehouse = Warehouse(spark, output_dir)
    backfill_alerts(QUAKE_REPORTS.read(spark, data_dir), warehouse, min_mag)
    return stored_alerts(warehouse)
