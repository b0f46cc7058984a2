"""Command-line interface: ``python -m slatewise <job> --data <folder> [options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from slatewise.plans.catalog import COMMANDS
from slatewise.session import start_session
from slatewise.sources.folders import discard_scratch
from slatewise.sources.sinks import write_parquet

_OPTION_TYPES = (str, int, float)


def _add_job_options(parser: argparse.ArgumentParser, job) -> None:
    """Add a CLI option for each keyword argument of the job. ``--output`` is required for jobs that write output."""
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        option_type = next(iter(typing.get_args(hints[name])), hints[name])
        if name == "output":
            parser.add_argument(
                option, required=True, metavar="FOLDER", help="where the job writes"
            )
        elif option_type is bool:
            parser.add_argument(option, action="store_true")
        elif option_type in _OPTION_TYPES:
            parser.add_argument(
                option,
                type=option_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(catalog: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slatewise", description="Run a job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        _add_job_options(job_parser, job)
        job_parser.add_argument(
            "--save", metavar="PATH", help="also store the job's result as Parquet"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print this many rows of the result",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Callable] = COMMANDS
) -> None:
    options = vars(build_parser(catalog).parse_args(argv))
    job_name, save_path, show_rows = (
        options.pop(option) for option in ("job", "save", "show")
    )
    spark = start_session(f"slatewise {job_name}")
    with discard_scratch(spark):
        try:
            result_df = catalog[job_name](spark, **options)
            if save_path:
                result_df = write_parquet(result_df, save_path)
        except (FileNotFoundError, FileExistsError) as error:
            raise SystemExit(f"slatewise {job_name}: {error}") from error
        if show_rows:
            result_df.show(show_rows, truncate=80)
