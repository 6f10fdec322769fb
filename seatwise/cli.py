"""Command-line interface: ``python -m seatwise`` with ``list``, ``describe JOB`` or ``run JOB --input DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Collection, Sequence
from typing import Any

from seatwise.catalog import (
    STATEFUL_JOBS,
    JOB_MODULES_BY_TOPIC,
    Job,
    Topics,
    build_job_registry,
    discover_jobs,
    get_job_summary,
)
from seatwise.errors import JobError
from seatwise.session import build_session
from seatwise.settings import Settings
from seatwise.sources.files import write_csv, write_parquet
from seatwise.sources.folders import Location
from seatwise.streaming.job import Pacing

# Job parameters with a dedicated CLI flag. All others are passed with --set.
_FLAGS = {
    "input_dir": "--input DIR",
    "output_dir": "--output DIR",
    "settings": "--settings FILE",
    "pacing": "--every INTERVAL, --max-files-per-batch N",
}


def main(
    argv: Sequence[str] | None = None, topics: Topics = JOB_MODULES_BY_TOPIC
) -> None:
    jobs = build_job_registry(topics)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs(topics)
    elif args.command == "describe":
        _describe_job(jobs[args.job])
    else:
        _run_job(jobs[args.job], args, parser)


def _run_job(
    job: Job, args: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    try:
        options = _build_job_options(args)
        inspect.signature(job).bind(None, args.input, **options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    if job in STATEFUL_JOBS and not args.output:
        parser.error(
            f"{args.job} keeps state between runs; name its folder with --output"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("seatwise").setLevel(logging.INFO)
    spark = build_session(args.master)
    target = Location(spark, args.save) if args.save else None
    if target and target.exists():
        parser.error(f"{target.path} exists already")

    try:
        result_df = job(spark, args.input, **options)
    except JobError as error:
        raise SystemExit(f"{args.job}: {error}") from error
    if target is None:
        result_df.show(args.show, truncate=60)
    elif target.path.endswith(".csv"):
        write_csv(result_df, target)
    else:
        write_parquet(result_df, target)


def _build_parser(job_names: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seatwise", description="Account health, churn and expansion analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and its purpose")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its options"
    )
    describe_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="folder of source tables, or the output folder of an earlier run",
    )
    run_parser.add_argument(
        "--output",
        help="folder for the tables, reports and state of a job that stores them",
    )
    run_parser.add_argument(
        "--settings", help="TOML file with rules that differ from the defaults"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, written as TOML",
    )
    run_parser.add_argument(
        "--save",
        help="store the result at this new path: as CSV if it ends in .csv, else as Parquet",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print when not saving",
    )
    run_parser.add_argument(
        "--every",
        help="keep a streaming job running at this interval, such as '10 minutes'",
    )
    run_parser.add_argument(
        "--max-files-per-batch",
        type=int,
        help="limit the micro-batches of a streaming job",
    )
    run_parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    return parser


def _build_job_options(args: argparse.Namespace) -> dict[str, Any]:
    options = tomllib.loads("\n".join(args.set))
    if args.output:
        options["output_dir"] = args.output
    if args.settings:
        options["settings"] = Settings.from_toml(args.settings)
    if args.every or args.max_files_per_batch:
        options["pacing"] = Pacing(args.every, args.max_files_per_batch)
    return options


def _print_jobs(topics: Topics) -> None:
    width = max(map(len, build_job_registry(topics)))
    for topic, modules in topics.items():
        print(topic)
        for module in modules:
            for job in discover_jobs(module):
                print(f"  {job.__name__:<{width}}  {get_job_summary(job)}")


def _describe_job(job: Job) -> None:
    print(f"{inspect.getdoc(job)}\n\nOptions:")
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        print(
            " ",
            _FLAGS.get(
                parameter.name,
                f"--set {parameter.name}=... (default: {parameter.default})",
            ),
        )
