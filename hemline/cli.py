"""Command-line interface for the daily sync: ``python -m hemline DATA_DIR OUTPUT_DIR``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from hemline.jobs.archive import archive_sources
from hemline.jobs.daily import DAILY_JOBS, SyncError, run_daily_sync
from hemline.jobs.run import Run
from hemline.plans.prices.rules import PriceRules
from hemline.session import build_session
from hemline.settings import PARTNER_ID, today
from hemline.sources.database import DatabaseTable


def _load_database_tables(path: str) -> dict[str, DatabaseTable]:
    table_configs = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: DatabaseTable(**config) for name, config in table_configs.items()}


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in DAILY_JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="hemline",
        description="Run the daily price, stock and marketplace jobs that are still open for a business day.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("data_dir", help="folder of input tables")
    add("output_dir", help="folder for target tables, outbox, quarantine and audit log")
    add(
        "--job",
        action="append",
        default=[],
        choices=DAILY_JOBS,
        metavar="JOB",
        help="run only this job (repeatable)",
    )
    add(
        "--day",
        type=date.fromisoformat,
        default=today(),
        help="business day (default: today at UTC+3)",
    )
    add(
        "--redo",
        action="store_true",
        help="also run jobs that have already succeeded for the day",
    )
    add(
        "--strict",
        action="store_true",
        help="fail a job instead of quarantining its bad input",
    )
    add(
        "--archive",
        action="store_true",
        help="first bring the archive of the dated sources up to date",
    )
    add(
        "--from-archive",
        action="store_true",
        help="read the dated sources from their archive by day",
    )
    add(
        "--case-blind",
        action="store_true",
        help="let the price rules ignore case and trailing spaces",
    )
    add(
        "--merge-size",
        type=int,
        help="most cards in one merge request (default: a whole model)",
    )
    add(
        "--partner-id",
        default=PARTNER_ID,
        help="seller account named in sale-price requests",
    )
    add(
        "--sale-start",
        type=date.fromisoformat,
        help="first day of sales (default: the business day)",
    )
    add(
        "--databases",
        type=_load_database_tables,
        default={},
        metavar="FILE",
        help="JSON file of database tables",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the jobs and return the exit status: 0 if all succeeded, else 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hemline").setLevel(logging.INFO)
    run = Run(
        build_session(),
        args.data_dir,
        args.output_dir,
        business_day=args.day,
        strict=args.strict,
        price_rules=PriceRules(case_blind=args.case_blind),
        merge_size=args.merge_size,
        partner_id=args.partner_id,
        sale_start=args.sale_start,
        databases=args.databases,
        from_archive=args.from_archive,
    )
    if args.archive:
        archive_sources(run)
    try:
        run_daily_sync(run, args.job, args.redo)
    except SyncError:
        return 1
    return 0
