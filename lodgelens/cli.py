"""The command line: ``python -m lodgelens JOB --data-dir FOLDER --output-dir FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from lodgelens.config import DEFAULT_SETTINGS, Settings, load_settings
from lodgelens.jobs import JOBS
from lodgelens.plans.full_run import STAGES, snapshot_full_run
from lodgelens.plans.market import MissingOutputFolder
from lodgelens.session import build_session
from lodgelens.sources.csv_files import write_csv


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--config", help="TOML file of settings")
    common.add_argument(
        "--data-dir", help="folder of the snapshot's tables or CSV files"
    )
    common.add_argument("--output-dir", help="warehouse folder for tables and reports")
    common.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    common.add_argument(
        "--export", metavar="FOLDER", help="write the whole result as CSV"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )

    parser = argparse.ArgumentParser(
        "lodgelens", description="Study a short-stay rental market."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        if job is snapshot_full_run:
            job_parser.add_argument(
                "--stage", choices=STAGES, help="run only this stage, again"
            )
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    settings = load_settings(args.config) if args.config else DEFAULT_SETTINGS
    return replace(
        settings,
        data_dir=args.data_dir or settings.data_dir,
        output_dir=args.output_dir or settings.output_dir,
        scratch_output=False,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _resolve_settings(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if settings.data_dir is None:
        parser.error("give --data-dir, or set data_dir in the configuration")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lodgelens").setLevel(logging.INFO)

    spark = build_session(f"lodgelens {args.job}", args.master)
    options = {"stage": args.stage} if "stage" in args else {}
    try:
        result = JOBS[args.job](spark, settings.data_dir, settings, **options)
    except MissingOutputFolder:
        parser.error(f"{args.job} stores results: give --output-dir, or set output_dir")
    except FileNotFoundError as error:
        parser.exit(1, f"lodgelens: {error}\n")
    if args.export:
        write_csv(result, args.export)
    else:
        result.show(args.rows, truncate=60)
