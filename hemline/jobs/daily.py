"""Orchestration of the daily sync: one entry point for seven independent jobs."""

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hemline.jobs.cards import queue_card_merges
from hemline.jobs.discounts import queue_discount_workbooks
from hemline.jobs.funnel import correct_funnel_from_workbooks
from hemline.jobs.prices import load_price_base
from hemline.jobs.run import Job, Run
from hemline.jobs.sales import queue_sale_workbooks
from hemline.jobs.stock import load_store_stock, load_warehouse_stock
from hemline.settings import DEFAULT_DAY

log = logging.getLogger(__name__)

DAILY_JOBS: dict[str, Job] = {
    "price_base_load": load_price_base,
    "warehouse_stock_load": load_warehouse_stock,
    "store_stock_load": load_store_stock,
    "card_merge_requests": queue_card_merges,
    "funnel_workbook_update": correct_funnel_from_workbooks,
    "discount_workbook_requests": queue_discount_workbooks,
    "sale_workbook_requests": queue_sale_workbooks,
}


class SyncError(RuntimeError):
    """Raised after all jobs finish if any failed. ``errors`` maps each failed job's name to its exception."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(f"Failed jobs: {', '.join(errors)}")
        self.errors = errors


def run_jobs_concurrently(run: Run, jobs: Mapping[str, Job]) -> None:
    """Run jobs concurrently. They must write to different tables; a failed job does not stop the others."""
    with_session = inheritable_thread_target(run.spark)
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = {
            name: pool.submit(with_session(job), run) for name, job in jobs.items()
        }
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in errors.items():
        log.error("%s failed for %s", name, run.business_day, exc_info=error)
    if errors:
        raise SyncError(errors)


def run_daily_sync(
    run: Run, job_names: Collection[str] = (), redo: bool = False
) -> list[str]:
    """Run the named jobs (all by default) and return the names of those that ran.

    Jobs that already succeeded for the business day are skipped unless ``redo`` is set, so repeating the call
    resumes an interrupted sync. The jobs write to different tables, so they run concurrently.
    """
    if unknown_jobs := sorted(set(job_names) - set(DAILY_JOBS)):
        raise ValueError(f"Unknown jobs: {', '.join(unknown_jobs)}")
    selected_jobs = [name for name in DAILY_JOBS if name in job_names or not job_names]
    pending_jobs = [
        name
        for name in selected_jobs
        if redo or not run.audit.is_done(name, run.business_day)
    ]
    run_jobs_concurrently(run, {name: DAILY_JOBS[name] for name in pending_jobs})
    return pending_jobs


def daily_sync_run(
    spark: SparkSession, data_dir: str, business_day: date = DEFAULT_DAY, **settings
) -> DataFrame:
    """Run all seven daily jobs and return the audit table, including any failed jobs and their errors."""
    run = Run.for_query(spark, data_dir, business_day, **settings)
    with suppress(SyncError):
        run_daily_sync(run)
    return run.audit.read()
