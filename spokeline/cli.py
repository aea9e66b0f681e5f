"""Command-line interface: ``python -m spokeline COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from spokeline.catalog import PACKAGES, all_queries, discover_queries
from spokeline.commands import COMMANDS, MODELS, STREAM_JOBS
from spokeline.operators.harmonize import LayoutError
from spokeline.plans.report_run import ReportsFailed
from spokeline.session import build_session
from spokeline.sources.unzip import StorageError

log = logging.getLogger(__name__)

_ARGUMENT_HELP = {
    "archives": "folder of *.zip files",
    "every": 'interval such as "1 minute"; without it, stop when caught up',
    "feed": "Parquet file or folder of feed messages",
    "files": "folder of *.csv files",
    "job": "one of %(choices)s",
    "model": "one of %(choices)s",
    "name": "one of the names that the command 'queries' lists",
    "output": "folder for the Parquet output; where it is optional, the default is to print",
    "quarantine": "folder for the files and lines that can't be loaded",
    "reports": "folder that gets one NAME.csv per report",
    "run_folder": "folder that lets this run resume, without scanning again, after a stop",
    "store": "folder that is kept from one call to the next",
    "table": "folder of a Parquet table with the canonical trip columns",
    "tables": "folder that holds trips_l1.parquet and the other raw tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        _print_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokeline").setLevel(logging.INFO)
    try:
        command(build_session(), **arguments)
    except ReportsFailed as exc:
        log.error("Failed reports: %s", ", ".join(exc.errors))
        return 1
    except (FileExistsError, LayoutError, StorageError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function; keyword-only parameters become options."""
    parser = argparse.ArgumentParser(
        prog="spokeline", description="Bike-share trip analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {"name": all_queries(), "job": STREAM_JOBS, "model": MODELS}
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            is_option = parameter.kind is parameter.KEYWORD_ONLY
            subparser.add_argument(
                (
                    f"--{parameter.name.replace('_', '-')}"
                    if is_option
                    else parameter.name
                ),
                metavar=parameter.name.upper(),
                choices=choices.get(parameter.name),
                help=_ARGUMENT_HELP[parameter.name],
            )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _print_queries() -> None:
    for package in PACKAGES:
        print(package)
        for name, query in discover_queries(package).items():
            print(f"  {name}: {query.__doc__}")
