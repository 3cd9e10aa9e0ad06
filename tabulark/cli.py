"""Run a job from the command line. Each job's options are derived from its function signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from tabulark.jobs import all_jobs
from tabulark.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in `argv` and show or write its main result. `jobs` defaults to all registered jobs."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    function = jobs[args.job]
    spark = build_session(f"tabulark {args.job}", args.master)
    result = function(spark, args.data_dir, **_get_job_arguments(function, args))
    if args.result_dir:
        result.write.parquet(args.result_dir)
    else:
        result.show(args.show, truncate=40)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tabulark", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in (jobs or all_jobs()).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir",
            help="the folder with the input tables, as NAME.parquet or NAME.csv",
        )
        subparser.add_argument(
            "--result-dir",
            help="write the main result to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in _job_parameters(function):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _job_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add an option for a number, string, flag or list of them. Other types, such as text encoders, are Python-only."""
    flag = f"--{name.replace('_', '-')}"
    is_required = default is inspect.Parameter.empty
    common_kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": f"default: {default}"}
    )
    value_type = (typing.get_args(annotation) or [annotation])[0]
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif value_type in (int, float, str):
        is_list = typing.get_origin(annotation) is Sequence
        parser.add_argument(
            flag, type=value_type, nargs="+" if is_list else None, **common_kwargs
        )


def _get_job_arguments(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    kwargs = {}
    for parameter in _job_parameters(function):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        elif parameter.name in args:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs
