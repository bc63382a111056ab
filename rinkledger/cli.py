"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from rinkledger.plans.catalog import FILE_JOBS, JOBS
from rinkledger.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS | FILE_JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rinkledger").setLevel(logging.INFO)

    result = jobs[job_name](
        build_session(f"rinkledger {job_name}"), options.pop("input"), **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS | FILE_JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rinkledger", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input",
            help="folder that holds the input tables, or the path of the job's only input",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        _add_job_parameters(subparser, job)
    return parser


def _add_job_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            param_type = (typing.get_args(type_hints[name]) or [type_hints[name]])[0]
            option = f"--{name.replace('_', '-')}"
            option_kwargs = (
                {"action": "store_true"} if param_type is bool else {"type": param_type}
            )
            subparser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
