"""Run sixteen validation checks on the topic, the clean events, the tables and the model.

Each check evaluates a rule against one metric. If the metric can't be computed, the check fails
with the error and a null value; it never passes by default or blocks the other checks.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from tremorlake.defaults import MIN_VOLUME, RUN_DATE
from tremorlake.functions.classify import DEPTH_BANDS
from tremorlake.functions.times import parse_timestamp_ntz
from tremorlake.jobs.alerts import backfill_alerts
from tremorlake.jobs.etl import stored_clean_events
from tremorlake.jobs.events_table import load_events
from tremorlake.jobs.predictions import store_predictions
from tremorlake.ml.features import load_archived_features, prepare_features
from tremorlake.ml.forest import MagnitudeModel
from tremorlake.ml.magnitude import train_and_evaluate
from tremorlake.operators.accuracy import AccuracyLimits, regression_metrics
from tremorlake.operators.small_tables import create_local_df
from tremorlake.plans.earthquakes import archived_clean_events
from tremorlake.session import map_concurrently
from tremorlake.sources.datasets import ALERTS, EVENTS, PREDICTIONS
from tremorlake.sources.inputs import EVENT_MESSAGES, QUAKE_REPORTS, SCORING_LOG
from tremorlake.sources.keyed_table import TableSpec
from tremorlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RELOAD_ROWS = 100
# Row limit of the reports used by the network and hourly checks.
REPORT_LINES = 5
_RESULT_SCHEMA = (
    "check_id string, description string, value double, passed boolean, error string"
)

Measures = dict[str, float | None]
# Inputs are opened lazily inside their checks, because opening an input can also fail.
Reader = Callable[[], DataFrame]


@dataclass(frozen=True)
class Check:
    """A validation rule for one metric. The rule also receives its probe's other metrics."""

    check_id: str
    description: str
    measure: str
    rule: Callable[[float, Measures], bool] = lambda value, _: value > 0


@dataclass(frozen=True)
class Probe:
    """A metrics query and the checks evaluated against its result."""

    take: Callable[[], Measures]
    checks: Sequence[Check]


def _topic_probe(read_records: Reader) -> Probe:
    checks = [Check("V1", "The topic has messages", "rows")]
    return Probe(lambda: {"rows": read_records().count()}, checks)


def _table_probe(warehouse: Warehouse, spec: TableSpec, check_id: str) -> Probe:
    return Probe(
        lambda: {"rows": warehouse.table(spec).read().count()},
        [Check(check_id, f"The {spec.name} table has rows", "rows")],
    )


def _events_probe(read_events: Reader, min_volume: int) -> Probe:
    """Build a probe for event integrity and five report row counts, using one grouped count."""

    def compute_metrics() -> Measures:
        hour = F.hour(parse_timestamp_ntz("time_iso")).alias("hour")
        null_mag = isnull("mag").alias("void")
        grouped = read_events().groupBy(
            "net", "mag_class", "depth_band", "tsunami_flag", hour, null_mag
        )
        metrics = grouped.agg(count("*").alias("n")).selectExpr(
            "zeroifnull(sum(n)) AS rows",
            "zeroifnull(sum(n) FILTER (WHERE void)) AS no_mag",
            f"zeroifnull(sum(n) FILTER (WHERE depth_band IN {DEPTH_BANDS.labels})) AS banded",
            f"least(count(DISTINCT net), {REPORT_LINES}) AS networks",
            "count(DISTINCT mag_class) AS classes",
            "count(DISTINCT depth_band) AS bands",
            f"least(count(DISTINCT hour), {REPORT_LINES}) AS hours",
            "count(DISTINCT net) FILTER (WHERE tsunami_flag = 1) AS tsunami",
        )
        return metrics.first().asDict()

    checks = [
        Check("V2", "No clean event lacks a magnitude", "no_mag", lambda n, _: n == 0),
        Check(
            "V3",
            "The depth bands hold all events",
            "banded",
            lambda n, m: n == m["rows"],
        ),
        Check(
            "V10",
            f"There are over {min_volume} events",
            "rows",
            lambda n, _: n > min_volume,
        ),
        Check("V9a", "The top networks report has lines", "networks"),
        Check("V9b", "The magnitude class report has lines", "classes"),
        Check("V9c", "The depth band report has lines", "bands"),
        Check("V9d", "The hourly report has lines", "hours"),
        Check("V9e", "The tsunami report has lines", "tsunami"),
    ]
    return Probe(compute_metrics, checks)


def _accuracy_probe(warehouse: Warehouse, limits: AccuracyLimits) -> Probe:
    checks = [
        Check(
            "V7a",
            f"RMSE is below {limits.max_rmse}",
            "rmse",
            lambda x, _: x < limits.max_rmse,
        ),
        Check(
            "V7b",
            f"R-squared is above {limits.min_r2}",
            "r2",
            lambda x, _: x > limits.min_r2,
        ),
        Check(
            "V7c",
            f"MAE is below {limits.max_mae}",
            "mae",
            lambda x, _: x < limits.max_mae,
        ),
    ]
    table = warehouse.table(PREDICTIONS)
    return Probe(lambda: regression_metrics(table.read()).first().asDict(), checks)


def _reload_probe(read_events: Reader, warehouse: Warehouse) -> Probe:
    def compute_metrics() -> Measures:
        scored = MagnitudeModel.load(warehouse).predict(
            prepare_features(read_events()).limit(RELOAD_ROWS)
        )
        return (
            scored.selectExpr("count_if(NOT isnan(predicted_mag)) AS scored")
            .first()
            .asDict()
        )

    description = f"The saved model loads and scores {RELOAD_ROWS} events"
    return Probe(
        compute_metrics,
        [Check("V8", description, "scored", lambda n, _: n == RELOAD_ROWS)],
    )


def _run_probe(probe: Probe) -> list[tuple]:
    try:
        metrics, error = probe.take(), None
    except Exception as exc:
        metrics, error = {}, f"{type(exc).__name__}: {exc}".splitlines()[0]
        log.warning(
            "Can't measure %s: %s", [check.check_id for check in probe.checks], error
        )
    results = []
    for check in probe.checks:
        value = metrics.get(check.measure)
        passed = value is not None and check.rule(value, metrics)
        results.append((check.check_id, check.description, value, passed, error))
    return results


def validate(
    read_records: Reader,
    read_events: Reader,
    warehouse: Warehouse,
    limits: AccuracyLimits = AccuracyLimits(),
    min_volume: int = MIN_VOLUME,
) -> int:
    """Run all checks, save the `checks` and `summary` reports, and return how many passed."""
    probes = [
        _topic_probe(read_records),
        _events_probe(read_events, min_volume),
        _table_probe(warehouse, EVENTS, "V4"),
        _table_probe(warehouse, PREDICTIONS, "V5"),
        _table_probe(warehouse, ALERTS, "V6"),
        _accuracy_probe(warehouse, limits),
        _reload_probe(read_events, warehouse),
    ]
    probe_results = map_concurrently(warehouse.spark, _run_probe, probes)
    checks = create_local_df(warehouse.spark, chain(*probe_results), _RESULT_SCHEMA)
    summary = checks.selectExpr(
        "count(*) AS checks",
        "count_if(passed) AS passed",
        "count_if(NOT passed) AS failed",
        "100 * count_if(passed) / count(*) AS pass_rate",
    )
    warehouse.save_reports("validation", {"checks": checks, "summary": summary})
    _, passed, failed, pass_rate = summary.first()
    log.info("%d checks passed and %d failed: %.1f%%", passed, failed, pass_rate)
    return passed


def validate_archive(
    data_dir: str, warehouse: Warehouse, run_date: date = RUN_DATE
) -> int:
    """Build three tables and the model from `data_dir`, then `validate` them using its archive.

    A failed build step is logged and skipped, so its checks fail while the others still run.
    """
    spark = warehouse.spark
    build_steps = {
        "model": lambda: train_and_evaluate(
            load_archived_features(spark, data_dir), warehouse
        ),
        "events": lambda: load_events(
            archived_clean_events(spark, data_dir), warehouse, run_date
        ),
        "alerts": lambda: backfill_alerts(
            QUAKE_REPORTS.read(spark, data_dir), warehouse
        ),
        "predictions": lambda: store_predictions(
            SCORING_LOG.read(spark, data_dir), warehouse
        ),
    }

    def run_build_step(name: str) -> None:
        try:
            build_steps[name]()
        except Exception:
            log.exception("Can't build the %s", name)

    map_concurrently(spark, run_build_step, build_steps)
    read_records = partial(EVENT_MESSAGES.read, spark, data_dir)
    return validate(
        read_records, partial(archived_clean_events, spark, data_dir), warehouse
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the sixteen checks on a warehouse and return each check's value and pass/fail status.

    If `output_dir` is given, that warehouse is validated as is, using the clean events in its ETL
    store. Otherwise, a new warehouse is built from the archive in `data_dir` to verify that the
    data would produce a healthy system.
    """
    warehouse = Warehouse(spark, output_dir)
    if output_dir is None:
        validate_archive(data_dir, warehouse, run_date)
    else:
        read_records = partial(EVENT_MESSAGES.read, spark, data_dir)
        validate(read_records, partial(stored_clean_events, warehouse), warehouse)
    return warehouse.report("validation", "checks").select(
        "check_id", "value", "passed"
    )
