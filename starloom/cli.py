"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.checks import DataQualityError
from starloom.plans import (
    analytics,
    end_to_end,
    incremental,
    ingest,
    maintenance,
    predictors,
    preparation,
    quality,
    recommendations,
    structure,
    training,
)
from starloom.session import build_session
from starloom.streaming import feed, rating_files, scoring

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        end_to_end,
        ingest,
        preparation,
        quality,
        incremental,
        maintenance,
        analytics,
        structure,
    ),
    *(training, recommendations, predictors, feed, rating_files, scoring),
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("location", help="the input folder, file or pattern")
        for param_name, param_type, default in _get_job_parameters(job):
            _add_option(command, param_name, param_type, default)
        command.add_argument(
            "--save", metavar="PATH", help="a new Parquet table for the result"
        )
        command.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> int:
    """Run one job and return the exit code: 1 on missing input or a data quality failure."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    job = discover_jobs(modules)[args.job]
    job_kwargs = {
        name: _get_option_value(args, name, default)
        for name, _, default in _get_job_parameters(job)
    }
    spark = spark or build_session(f"starloom {args.job}", args.master)
    try:
        result = job(spark, args.location, **job_kwargs)
    except (DataQualityError, FileNotFoundError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=40)
    return 0


def _get_job_parameters(job: Job) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter after the session and input location."""
    hints = get_type_hints(job)
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    return [(param.name, hints[param.name], param.default) for param in optional_params]


def _add_option(
    command: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    """Add a ``--name`` option, or one option per field if the parameter is a dataclass."""
    if dataclasses.is_dataclass(default):
        for field, field_type in get_type_hints(type(default)).items():
            _add_option(command, field, field_type, getattr(default, field))
        return
    if param_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Literal:
        option_kwargs = {"choices": get_args(param_type)}
    elif get_origin(param_type) is tuple:
        option_kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        option_kwargs = {"type": (get_args(param_type) or [param_type])[0]}
    flag = f"--{name.replace('_', '-')}"
    command.add_argument(
        flag, default=default, help="default: %(default)s", **option_kwargs
    )


def _get_option_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if not dataclasses.is_dataclass(default):
        return getattr(args, name)
    fields = {
        field: _get_option_value(args, field, value)
        for field, value in vars(default).items()
    }
    return dataclasses.replace(default, **fields)
