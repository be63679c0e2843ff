"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from sparkmart.jobs import JOBS, Job
from sparkmart.session import build_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named in `argv`, then print its result or write it as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=40)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the parser's subcommands, options and help from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="sparkmart", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source_dir", help="the folder that holds the source tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argument_options(parameter.annotation),
            )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
    return parser


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    arg_type = get_args(annotation)[0] if get_args(annotation) else annotation
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if arg_type is date else arg_type}
