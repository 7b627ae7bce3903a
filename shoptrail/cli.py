"""Command-line interface: ``run`` executes a batch job on a directory of tables; ``follow`` runs a streaming job."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import get_all_jobs
from shoptrail.runtime import build_session
from shoptrail.sources.files import write_files
from shoptrail.sources.tables import SCHEMAS
from shoptrail.streaming.feeds import read_stream
from shoptrail.streaming.job import StreamJob

_OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _get_job_options(target: Callable) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters, which are exposed as CLI options."""
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_parser(subparsers, target: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    summary = description.split("\n")[0].replace("%", "%%")
    parser = subparsers.add_parser(
        target.__name__, help=summary, description=description
    )
    parser.set_defaults(target=target)
    for option in _get_job_options(target):
        option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
        required = option.default is option.empty
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_OPTION_PARSERS[option_type],
            required=required,
            default=option.default,
            help=None if required else "default: %(default)s",
        )
    common = parser.add_argument_group("result and session")
    common.add_argument(
        "--save", metavar="FOLDER", help="store the result here instead of showing it"
    )
    common.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")
    common.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def _iter_concrete_subclasses(base: type) -> Iterator[type]:
    for subclass in base.__subclasses__():
        yield from (
            _iter_concrete_subclasses(subclass)
            if inspect.isabstract(subclass)
            else [subclass]
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail")
    commands = parser.add_subparsers(required=True)

    run_parser = commands.add_parser("run", help="run a job over recorded tables")
    run_parser.set_defaults(command=_run)
    batch_jobs = run_parser.add_subparsers(required=True, metavar="JOB")
    for function in get_all_jobs().values():
        _add_job_parser(batch_jobs, function).add_argument(
            "data_dir", help="the folder that holds the input tables"
        )

    follow_parser = commands.add_parser(
        "follow", help="start or resume a streaming job on live feeds"
    )
    follow_parser.set_defaults(command=_follow)
    stream_jobs = follow_parser.add_subparsers(required=True, metavar="JOB")
    for job_class in _iter_concrete_subclasses(StreamJob):
        job_parser = _add_job_parser(stream_jobs, job_class)
        job_parser.add_argument(
            "folder", help="where the job keeps its progress and its tables"
        )
        job_parser.add_argument(
            "feeds",
            nargs=len(job_class.inputs),
            metavar="feed",
            help=f"for {' and '.join(job_class.inputs)}: a folder, socket://host:port or kafka://servers/topic",
        )
        job_parser.add_argument(
            "--every", help="keep running, with a batch this often, such as '5 seconds'"
        )
        job_parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files that a batch takes from a folder",
        )
    return parser


def _run(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> DataFrame:
    return arguments.target(spark, arguments.data_dir, **options)


def _follow(
    spark: SparkSession, arguments: argparse.Namespace, options: dict
) -> DataFrame:
    job = arguments.target(spark, arguments.folder, **options)
    streams = [
        read_stream(spark, source_uri, SCHEMAS[table], arguments.files_per_batch)
        for source_uri, table in zip(arguments.feeds, job.inputs)
    ]
    job.run(*streams, every=arguments.every)
    return job.result()


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(
        arguments.cores, dict(setting.split("=", 1) for setting in arguments.conf)
    )
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.target)
    }
    result_df = arguments.command(spark, arguments, options)
    if arguments.save:
        write_files(result_df, arguments.save, arguments.format)
    else:
        result_df.printSchema()
        result_df.show(arguments.rows, truncate=False)
