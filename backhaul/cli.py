"""Command-line interface: `python -m backhaul [JOB] --input DIR [--output DIR] [job options]`."""

import argparse
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from backhaul.plans import Job, get_all_jobs
from backhaul.session import build_session
from backhaul.sources.outputs import publish

DEFAULT_JOB = "revenue_share"

_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    str: str,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_argument_options(annotation: object) -> dict:
    """Return the `add_argument` options for a parameter's type annotation."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is tuple:
        return {
            "nargs": "+",
            "action": "extend",
            "type": _ARGUMENT_PARSERS[typing.get_args(annotation)[0]],
        }
    return (
        {"type": _ARGUMENT_PARSERS[annotation]}
        if annotation in _ARGUMENT_PARSERS
        else {"type": json.loads, "metavar": "JSON"}
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    if "data_dir" in parameters:
        parser.add_argument(
            "--input", dest="data_dir", required=True, help="the folder of input tables"
        )
    needs_output = (
        "out_dir" in parameters
        and parameters["out_dir"].default is inspect.Parameter.empty
    )
    parser.add_argument(
        "--output", dest="out_dir", required=needs_output, help="the folder to write to"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            options = _get_argument_options(parameter.annotation) | {
                "required": parameter.default is parameter.empty
            }
            help_text = (
                None
                if options["required"]
                else f"default: {parameter.default}".replace("%", "%%")
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=help_text,
                **options,
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    cli_description = "Run a job." if jobs else f"Run a job; by default {DEFAULT_JOB}."
    parser = argparse.ArgumentParser(prog="backhaul", description=cli_description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs(with_commands=True)).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from `jobs`, which defaults to all jobs.

    If `--output` is set and the job doesn't write its own output, publish its result to `<output>/<job>`.
    """
    argv = list(sys.argv[1:] if argv is None else argv)
    if (
        not jobs
        and argv
        and argv[0].startswith("-")
        and argv[0] not in ("-h", "--help")
    ):
        argv.insert(0, DEFAULT_JOB)
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    rows_to_show = arguments.pop("show")
    out_dir = (
        None
        if "out_dir" in inspect.signature(job).parameters
        else arguments.pop("out_dir")
    )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("backhaul").setLevel(logging.INFO)
    result_df = job(build_session(), **arguments)
    if out_dir:
        result_df = publish(result_df, f"{out_dir.rstrip('/')}/{job.__name__}")
    if rows_to_show:
        result_df.show(rows_to_show)
