"""Command-line interface: ``python -m tillstream <command> --help``.

Each command's options are generated from the signature of its job class or function. DataFrame
parameters are passed as paths to Parquet tables.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import (
    air,
    catalogue,
    csv_feeds,
    customers,
    event_time,
    handover,
    ingest,
    serving,
    topics,
    words,
)
from tillstream.jobs.base import StreamingJob
from tillstream.models import forecast
from tillstream.operators import (
    air_readings,
    baskets,
    csv_files,
    lateness,
    offsets,
    outliers,
    progress,
    rows,
)
from tillstream.operators.words import tokenize
from tillstream.session import build_session
from tillstream.sources.blocks import restore_files
from tillstream.sources.files import read_documents
from tillstream.streaming import state
from tillstream.streaming.monitor import read_event_log

_JOB_MODULES = (
    csv_feeds,
    ingest,
    words,
    topics,
    event_time,
    customers,
    serving,
    catalogue,
    handover,
    air,
)

STREAMING_JOBS: dict[str, type[StreamingJob]] = {
    job.default_name().replace("_", "-"): job
    for module in _JOB_MODULES
    for job in vars(module).values()
    if inspect.isclass(job)
    and issubclass(job, StreamingJob)
    and job.__module__ == module.__name__
}

BATCH_JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "file-manifest": csv_files.file_manifest,
    "compact-json-lines": ingest.compact_json_lines,
    "to-pairs": rows.to_pairs,
    "tokenize": tokenize,
    "offset-gaps": offsets.offset_gaps,
    "consumer-lag": offsets.consumer_lag,
    "group-positions": offsets.group_positions,
    "estimate-key-counts": topics.estimate_key_counts,
    "delay-tradeoff": lateness.delay_tradeoff,
    "arrival-delay-quantiles": lateness.arrival_delay_quantiles,
    "keyed-values": serving.keyed_values,
    "state-sizes": state.state_sizes,
    "state-balance": state.state_balance,
    "read-state": state.read_state,
    "state-changes": state.state_changes,
    "save-history-totals": handover.save_history_totals,
    "save-invoice-state": handover.save_invoice_state,
    "save-state-before": handover.save_state_before,
    "restore-files": restore_files,
    "read-event-log": read_event_log,
    "batch-progress": progress.batch_progress,
    "progress-reports": progress.progress_reports,
    "run-history": progress.run_history,
    "clipped-prices": outliers.clipped_prices,
    "frequent-sets": baskets.frequent_sets,
    "forecast-week": forecast.forecast_week,
    "learn-segments": customers.learn_segments,
    "assign-segments": customers.assign_segments,
    "read-documents": read_documents,
    "load-measurements": air.load_measurements,
    "check-documents": air.check_documents,
    "daily-city-averages": air_readings.daily_city_averages,
    "sliding-sensor-means": air_readings.sliding_sensor_means,
    "pollution-episodes": air_readings.pollution_episodes,
    "station-clusters": air_readings.station_clusters,
    "learn-fine-particles": air.learn_fine_particles,
}

COMMANDS = STREAMING_JOBS | BATCH_JOBS

_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def _get_parameter_types(parameter: inspect.Parameter) -> tuple[type, ...]:
    """Return the members of a union, the element type of a sequence, or otherwise the annotated type itself."""
    return typing.get_args(parameter.annotation) or (parameter.annotation,)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = _get_parameter_types(parameter)[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, str)}
    )
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if arg_type is DataFrame:
        kwargs["metavar"] = "PARQUET_PATH"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Run a streaming or batch job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--until-idle",
                action="store_true",
                help="stop once the input is used up",
            )
            subparser.add_argument(
                "--result",
                action="store_true",
                help="read the result so far; do not run",
            )
            subparser.add_argument(
                "--superseded",
                action="store_true",
                help="list folders that may go; do not run",
            )
        subparser.add_argument(
            "--save-to", metavar="PATH", help="write the result to a new Parquet table"
        )
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    return (
        spark.read.parquet(value)
        if value and DataFrame in _get_parameter_types(parameter)
        else value
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)

    spark = build_session(f"tillstream {args.command}")
    job = COMMANDS[args.command]
    parameters = inspect.signature(job).parameters
    result = job(
        **{
            name: _resolve_argument(spark, parameter, args)
            for name, parameter in parameters.items()
        }
    )
    if isinstance(result, StreamingJob):
        if args.superseded:
            print(*result.superseded(), sep="\n")
        elif args.until_idle:
            result.run_until_idle()
        elif not args.result:
            result.start().wait()
        result = result.result() if args.result or args.save_to else None

    if result is not None and args.save_to:
        result.write.parquet(args.save_to)
    elif result is not None:
        result.show(truncate=False)
