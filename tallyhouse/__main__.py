"""Command-line entry point: ``python -m tallyhouse JOB DATA_DIR [options]``. Also works with spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from tallyhouse.catalog import discover_jobs, get_job_description
from tallyhouse.session import build_session
from tallyhouse.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, optionally write its full result, and show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    (write_table(result_df, result_dir) if result_dir else result_df).show(
        50, truncate=40
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name, help=get_job_description(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result-dir", help="new folder for the whole result, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.annotation == "bool":
                subparser.add_argument(flag, action="store_true")
            else:
                default = (
                    datetime.now(UTC)
                    if parameter.name == "run_time"
                    else parameter.default
                )
                arg_type = _get_argument_type(parameter.annotation)
                subparser.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
    return parser


def _get_argument_type(annotation: str) -> Callable[[str], Any]:
    converters = {
        "str": str,
        "int": int,
        "date": date.fromisoformat,
        "datetime": _parse_timestamp,
    }
    return converters.get(annotation.removesuffix(" | None"), json.loads)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


if __name__ == "__main__":
    main()
