"""Command-line interface: `python -m tillhouse JOB SOURCE [--target FOLDER] [--OPTION VALUE ...]`.

Every public function in the job packages with the signature (spark, source, ...) is exposed as a
subcommand. Its remaining parameters become the subcommand's options.
"""

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tillhouse import models, plans, streaming
from tillhouse.operators.rules import CheckFailed
from tillhouse.plans.loading.jobs import TargetNotEmpty
from tillhouse.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "source",
    ]


def _pairs(value_type: type, text: str) -> dict[str, Any]:
    return {
        key: value_type(value)
        for key, value in (pair.split("=", 1) for pair in text.split(","))
    }


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a parameter's type annotation."""
    param_type = (
        get_args(annotation)[0] if get_origin(annotation) is UnionType else annotation
    )
    if param_type is bool:
        return {"action": BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {"type": get_args(param_type)[0], "nargs": "+"}
    if get_origin(param_type) is Mapping:
        return {
            "type": partial(_pairs, get_args(param_type)[1]),
            "metavar": "NAME=VALUE,...",
        }
    return {"type": _PARSERS.get(param_type, param_type)}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Spark jobs for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="where the input is")
        subparser.add_argument(
            "--output",
            help="write the result to this new folder instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            argparse_kwargs = _get_argparse_kwargs(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, **argparse_kwargs)
            else:
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **argparse_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if a data quality check or empty-target check fails."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    try:
        result_df = job(build_session(), **options)
    except (CheckFailed, TargetNotEmpty) as error:
        print(error, file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=40)
    return 0
