"""Command-line interface: ``python -m shoptrail <job> <source> [options]``, with a flag for each keyword option."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import (
    ads,
    categories,
    models,
    pages,
    products,
    reports,
    streams,
    tasks,
    visitors,
    warehouse,
)
from shoptrail.session import build_session
from shoptrail.sources.targets import open_target

Job = Callable[..., DataFrame | None]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    warehouse,
    categories,
    pages,
    products,
    visitors,
    tasks,
    reports,
    ads,
    streams,
    models,
)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, then print the first rows of its result or save the full result."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig()
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = SparkSession.getActiveSession() or build_session(
        f"shoptrail {args.job}", args.master, hive=args.hive
    )
    result = job(
        spark,
        args.source,
        **{
            option.name: _resolve_option_value(option, args)
            for option in _get_job_options(job)
        },
    )
    if result is None:
        return
    if args.save:
        open_target(spark, args.save).replace(f"{args.job}_result", result)
    else:
        result.show(args.show, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Run a job on a set of stored tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or catalog:<database>"
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_flag(
                        subparser,
                        field.name,
                        field.type,
                        getattr(option.default, field.name),
                    )
            else:
                _add_flag(subparser, option.name, option.annotation, option.default)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--hive", action="store_true", help="keep the catalog in the Hive metastore"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--save",
            metavar="TARGET",
            help="store the result as the table <job>_result instead",
        )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_types = typing.get_args(annotation) or (annotation,)
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(annotation) is Sequence:
        help_text = f"comma-separated; default {','.join(map(str, default))}"
        parser.add_argument(
            flag,
            type=_make_list_parser(value_types[0]),
            default=default,
            help=help_text,
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=value_types[0], required=True)
    else:
        help_text = None if default is None else f"default {default}"
        parser.add_argument(
            flag,
            type=str if str in value_types else value_types[0],
            default=default,
            help=help_text,
        )


def _make_list_parser(item_type: type) -> Callable[[str], list]:
    def comma_list(text: str) -> list:
        return [item_type(item.strip()) for item in text.split(",") if item.strip()]

    return comma_list


def _resolve_option_value(option: inspect.Parameter, args: argparse.Namespace) -> Any:
    if not dataclasses.is_dataclass(option.default):
        return getattr(args, option.name)
    fields = dataclasses.fields(option.default)
    return dataclasses.replace(
        option.default, **{field.name: getattr(args, field.name) for field in fields}
    )
