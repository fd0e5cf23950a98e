"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from railcast.catalog import Job, discover_jobs
from railcast.plans.imports import (
    import_station_file,
    import_stop_files,
    import_training_files,
    import_upload_folder,
)
from railcast.session import build_session

IMPORT_COMMANDS = (
    import_stop_files,
    import_station_file,
    import_training_files,
    import_upload_folder,
)


def _add_command(commands: argparse._SubParsersAction, job: Job) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = commands.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="folder of the input tables")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=is_required,
            type=(
                type(parameter.default)
                if isinstance(parameter.default, (int, float))
                else str
            ),
            default=argparse.SUPPRESS,
            help=None if is_required else f"default: {parameter.default}",
        )
    subparser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def build_parser(commands: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build the argument parser for ``commands``, defaulting to all railway jobs."""
    parser = argparse.ArgumentParser(
        prog="railcast",
        description="Railway punctuality analytics and delay forecasts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in commands or (*IMPORT_COMMANDS, *discover_jobs().values()):
        _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, commands: Sequence[Job] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("railcast").setLevel(logging.INFO)

    job = options.pop("job")
    result_path = options.pop("result")
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()
