"""Command-line interface: ``python -m tastetape JOB --option value``, with one option per job parameter."""

import argparse
import datetime
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tastetape.registry import discover_jobs
from tastetape.session import build_session

_CONVERTERS = {datetime.date: datetime.date.fromisoformat}


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, using its type annotation and default value."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(param_type) is Sequence:
        (element_type,) = typing.get_args(param_type)
        options = {"nargs": "+", "type": _CONVERTERS.get(element_type, element_type)}
    else:
        options = {"type": _CONVERTERS.get(param_type, param_type)}
    if parameter.default is parameter.empty:
        options["required"] = True
    else:
        options.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument("--" + parameter.name.replace("_", "-"), **options)


def build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tastetape")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in jobs.items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            _add_cli_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="new folder for the result as Parquet; default: show it"
        )
    return parser


def main(argv: Sequence[str] | None = None, package: str = __package__) -> None:
    """Run the job from ``package`` selected by ``argv``, then write or display its result."""
    jobs = discover_jobs(package)
    options = vars(build_parser(jobs).parse_args(argv))
    job_fn = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastetape").setLevel(logging.INFO)
    result = job_fn(build_session(), **options)
    if isinstance(result, DataFrame):
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show(truncate=60)
