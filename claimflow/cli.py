"""Command-line interface: ``python -m claimflow JOB --data DIR... [--out DIR] [--set NAME=VALUE ...]``."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from claimflow import plans
from claimflow.session import build_session
from claimflow.sources.parquet import write_table

Job = Callable[..., DataFrame]

EXIT_NOT_PUBLISHED = 3


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the :mod:`claimflow.plans` modules, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    ]
    return {
        name: job
        for module in [
            import_module(f"{plans.__name__}.{name}") for name in module_names
        ]
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_job_options(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, converted according to the job's type hints."""
    hints = typing.get_type_hints(job)
    allowed = list(inspect.signature(job).parameters)[2:]
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in allowed:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(allowed) or 'none'}"
            )
        options[name] = _convert_option(
            raw_value, (typing.get_args(hints[name]) or [hints[name]])[0]
        )
    return options


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.set)
    except (ValueError, TypeError, ArithmeticError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimflow").setLevel(logging.INFO)
    spark = build_session(args.master)
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    if accepts_out_dir and args.out:
        options["out_dir"] = args.out

    result_df = job(spark, args.data, **options)
    if args.result or (args.out and not accepts_out_dir):
        result_df = write_table(result_df, f"{args.result or args.out}/{args.job}")
    result_df.show(args.show, truncate=40)
    publish_blocked = {"published", "check_name"} <= set(
        result_df.columns
    ) and not result_df.first().published
    return EXIT_NOT_PUBLISHED if publish_blocked else 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="claimflow",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=sorted(jobs), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data",
        required=True,
        nargs="+",
        metavar="DIR",
        help="folders to look in for each input",
    )
    parser.add_argument(
        "--out",
        metavar="DIR",
        help="folder for the tables that the job writes, or for its report",
    )
    parser.add_argument(
        "--result",
        metavar="DIR",
        help="also store the rows that the job returns, in DIR/JOB",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    return parser


def _convert_option(text: str, kind: type) -> object:
    if kind is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if kind is date:
        return date.fromisoformat(text)
    if kind is bool:
        return bool(json.loads(text))
    if dataclasses.is_dataclass(kind):
        return kind(**json.loads(text))
    return kind(text)
