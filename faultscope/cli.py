"""Find out from request logs which service instances an incident affected."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from faultscope import plans
from faultscope.plans.ingest import run_report_from_files
from faultscope.plans.report import run_report
from faultscope.runtime import session_builder
from faultscope.settings import DEFAULTS, Settings
from faultscope.sinks.datasets import FILE_FORMATS, publish
from faultscope.sinks.table import list_expired_folders
from faultscope.sources.csv_tables import read_csv
from faultscope.sources.tables import read_parquet
from faultscope.streaming.band_alerts import BandAlertsJob
from faultscope.streaming.live import LIVE_JOBS, start_live_job

_REPORT_RUNNERS = {
    "parquet": run_report,
    "csv": run_report_from_files,
    "trusted-csv": partial(run_report, read=read_csv),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`faultscope.plans` that take ``data_dir``, by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(function).parameters
            ):
                jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", help="score every instance and publish the report"
    )
    report_parser.set_defaults(command=_report)
    report_parser.add_argument("--simple", required=True, help="the Simple request log")
    report_parser.add_argument("--pfe", required=True, help="the PFE request log")
    report_parser.add_argument(
        "--work-state", required=True, help="the daily usage indicators"
    )
    report_parser.add_argument(
        "--customers", required=True, help="the register of instances"
    )
    report_parser.add_argument(
        "--output", required=True, help="the folder to publish in"
    )
    report_parser.add_argument(
        "--input-format",
        choices=_REPORT_RUNNERS,
        default="parquet",
        help="csv quarantines unreadable lines; trusted-csv is faster and stops at the first",
    )
    report_parser.add_argument(
        "--output-format", choices=FILE_FORMATS, default="parquet"
    )
    _add_settings_arguments(report_parser)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job", choices=discover_batch_jobs(), metavar="JOB", help="see the jobs command"
    )
    run_parser.add_argument("--data", required=True, help="the folder of tables")
    run_parser.add_argument(
        "--output", required=True, help="the folder for the result and job state"
    )
    _add_settings_arguments(run_parser)

    bands_parser = subparsers.add_parser(
        "store-bands", help="give the band_alerts stream a day's bands"
    )
    bands_parser.set_defaults(command=_store_bands)
    bands_parser.add_argument(
        "--log", required=True, help="the Simple request log, as Parquet"
    )
    bands_parser.add_argument("--output", required=True, help="the stream's folder")
    _add_settings_arguments(bands_parser)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a job's tables current from arriving files"
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("job", choices=LIVE_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, nargs="+", help="where Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for tables and progress"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop once caught up"
    )

    expired_parser = subparsers.add_parser(
        "expired", help="list the folders that tables no longer read"
    )
    expired_parser.set_defaults(command=_list_expired)
    expired_parser.add_argument(
        "--output", required=True, help="the folder of a job or stream"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add_option = partial(parser.add_argument, default=argparse.SUPPRESS)
    add_option("--by-dc", action="store_true", help="score per datacenter")
    add_option(
        "--percentile", type=int, help=f"of latency; default: {DEFAULTS.percentile}"
    )
    add_option("--band-sigmas", type=float, help=f"default: {DEFAULTS.band_sigmas}")
    add_option("--incident-day", type=date.fromisoformat, help="default: a log's last")
    add_option("--strict-days", action="store_true", help="stop on a day not compared")


def _get_settings_overrides(options: argparse.Namespace) -> dict[str, Any]:
    setting_names = {field.name for field in fields(Settings)}
    return {
        name: value for name, value in vars(options).items() if name in setting_names
    }


def _report(options: argparse.Namespace) -> None:
    settings = Settings(**_get_settings_overrides(options))
    input_paths = (options.simple, options.pfe, options.work_state, options.customers)
    published_version = _REPORT_RUNNERS[options.input_format](
        session_builder().getOrCreate(),
        *input_paths,
        options.output,
        settings,
        options.output_format,
    )
    print(published_version.path)


def _run(options: argparse.Namespace) -> None:
    job = discover_batch_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = _get_settings_overrides(options)
    if "settings" in parameters:
        job_kwargs = {"settings": Settings(**job_kwargs)}
    if "incident_days" in parameters and "incident_day" in job_kwargs:
        job_kwargs["incident_days"] = [job_kwargs.pop("incident_day")]
    if "output_dir" in parameters:
        job_kwargs["output_dir"] = f"{options.output}/stored"
    for name in job_kwargs.keys() - parameters.keys():
        raise SystemExit(f"{options.job} does not take --{name.replace('_', '-')}")
    result = job(session_builder().getOrCreate(), options.data, **job_kwargs)
    published_version = publish({options.job: result}, f"{options.output}/result")
    print(f"{published_version.path}/{options.job}")


def _store_bands(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    settings = Settings(**_get_settings_overrides(options))
    log_df = read_parquet(spark, options.log, "simple_log")
    BandAlertsJob(spark, options.output).store_bands(log_df, settings.require_merged())


def _stream(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    start_live_job(
        spark, options.job, options.inbox, options.output, options.every
    ).awaitTermination()


def _list_expired(options: argparse.Namespace) -> None:
    for folder in list_expired_folders(session_builder().getOrCreate(), options.output):
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_batch_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
