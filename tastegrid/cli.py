"""Run any job from the command line. A job's keyword-only arguments are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from types import ModuleType

from pyspark.sql import DataFrame

from tastegrid.errors import InputError
from tastegrid.plans import (
    diagnostics,
    evaluation,
    geography,
    ingestion,
    maintenance,
    preparation,
    release,
    serving,
    training,
)
from tastegrid.session import build_session
from tastegrid.sources.dataset import Dataset, ReviewRules
from tastegrid.streaming import ingestion as live_ingestion
from tastegrid.streaming import monitoring as live_monitoring
from tastegrid.streaming import serving as live_serving

BATCH_MODULES = (
    ingestion,
    geography,
    preparation,
    training,
    serving,
    evaluation,
    diagnostics,
    maintenance,
    release,
)
JOB_MODULES = (*BATCH_MODULES, live_ingestion, live_serving, live_monitoring)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are ``spark`` and ``data``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    jobs = find_jobs(modules)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        summary = job.__doc__.partition("\n")[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    args = parser.parse_args(argv)
    if not args.data and not args.table:
        parser.error("name the inputs with --data or --table")
    job = jobs[args.job]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    try:
        kwargs = _build_job_kwargs(job, args)
        data = _build_dataset(args, kwargs.pop("rules"))
        result = job(build_session(args.master), data, **kwargs)
    except InputError as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--data", metavar="FOLDER", help="a folder with <table>.parquet for each input"
    )
    parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        metavar=("NAME", "PATH"),
        help="the path of one input",
    )
    column_kwargs = {
        "nargs": 3,
        "action": "append",
        "metavar": ("TABLE", "NAME", "THEIRS"),
    }
    parser.add_argument(
        "--column", **column_kwargs, help="what an input calls one of its columns"
    )
    parser.add_argument(
        "--multiline-csv",
        action=argparse.BooleanOptionalAction,
        help="CSV cells hold line breaks",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="otherwise print this many rows",
    )
    for name, default in _get_job_defaults(job).items():
        for option, value in (
            asdict(default) if is_dataclass(default) else {name: default}
        ).items():
            flag = f"--{option.replace('_', '-')}"
            if value is inspect.Parameter.empty or value is None:
                parser.add_argument(flag, required=value is not None)
            elif isinstance(value, bool):
                parser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=value
                )
            elif isinstance(value, tuple):
                parser.add_argument(
                    flag,
                    nargs="+",
                    type=type(value[0]) if value else str,
                    default=value,
                )
            else:
                parser.add_argument(
                    flag, type=type(value), default=value, help="default: %(default)s"
                )


def _build_dataset(args: argparse.Namespace, rules: ReviewRules) -> Dataset:
    column_mappings: dict[str, dict[str, str]] = {}
    for table, name, source_name in args.column or ():
        column_mappings.setdefault(table, {})[name] = source_name
    return Dataset(
        args.data, dict(args.table or ()), rules, column_mappings, args.multiline_csv
    )


def _get_job_defaults(job: Callable) -> dict[str, object]:
    params = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in params
        if param.kind is param.KEYWORD_ONLY
    }
    return defaults | {"rules": ReviewRules()}


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    options = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    kwargs = {}
    for name, default in _get_job_defaults(job).items():
        if is_dataclass(default):
            kwargs[name] = type(default)(
                **{field: options[field] for field in asdict(default)}
            )
        else:
            kwargs[name] = options[name]
    return kwargs
