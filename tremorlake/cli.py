"""Command-line interface that exposes each job as a subcommand and its parameters as options.

Jobs are discovered automatically: any public function in `JOB_PACKAGES` that takes `spark` followed
by `data_dir` or `output_dir` and is annotated to return a DataFrame becomes a subcommand.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tremorlake.defaults import TRIGGER_INTERVAL
from tremorlake.session import build_session
from tremorlake.streaming.runtime import BACKLOG

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("jobs", "streaming", "ml", "plans")
# Options shared across jobs. Unlike the Python API, the CLI requires an explicit output directory
# and run date, and streaming jobs run indefinitely by default.
_SHARED_OPTIONS = {
    "data_dir": {"required": True, "help": "the folder of the input tables"},
    "output_dir": {"required": True, "help": "the warehouse folder"},
    "run_date": {"required": True, "type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "files_per_batch": {
        "type": int,
        "default": 0,
        "help": "the most files in a batch; 0 for all",
    },
    "trigger": {
        "default": TRIGGER_INTERVAL,
        "help": f"the time between batches (%(default)s), or '{BACKLOG}' to catch up and stop",
    },
}


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in (["spark", "data_dir"], ["spark", "output_dir"])
        and signature.return_annotation is DataFrame
    )


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {name: function for name, function in functions if _is_job(function)}


def find_jobs() -> dict[str, Job]:
    """Return all jobs in `JOB_PACKAGES`, keyed and sorted by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.name in _SHARED_OPTIONS:
        return _SHARED_OPTIONS[parameter.name]
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in `JOB_PACKAGES`."""
    parser = argparse.ArgumentParser("tremorlake", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (20)"
        )
        subparser.add_argument(
            "--save", help="a new Parquet folder for the whole result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, num_rows, result_dir = (args.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(f"tremorlake {job.__name__}")
    result_df = job(spark, **args)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(num_rows, truncate=False)
