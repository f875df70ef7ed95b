"""Audit log of job outcomes per business day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hemline.operators.ranking import get_latest_per_key
from hemline.sinks.journal import Journal

_SCHEMA = "job_name string, business_date date, outcome string, row_count bigint, message string, entry_no bigint"


class AuditLog:
    """Stores one JSON record per attempt. Writes run on the driver, so they work even when executors are failing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _journal(self, job_name: str, business_day: date) -> Journal:
        return Journal(self.spark, f"{self.path}/{business_day}/{job_name}")

    def record(
        self,
        job_name: str,
        business_day: date,
        outcome: str,
        row_count: int,
        message: str,
    ) -> None:
        """Record an attempt with an outcome of 'ok' or 'failed'."""
        journal = self._journal(job_name, business_day)
        attempt = {
            "job_name": job_name,
            "business_date": business_day.isoformat(),
            "outcome": outcome,
            "row_count": row_count,
            "message": message,
        }
        journal.add(attempt, after=journal.last())

    def is_done(self, job_name: str, business_day: date) -> bool:
        """Return whether the job's latest attempt for ``business_day`` succeeded."""
        return self._journal(job_name, business_day).last().get("outcome") == "ok"

    def attempts(self) -> DataFrame:
        """Return all attempts, numbered by ``entry_no`` within each job and business day."""
        return (
            self.spark.read.schema(_SCHEMA)
            .option("recursiveFileLookup", True)
            .json(self.path)
        )

    def read(self) -> DataFrame:
        """Return the latest attempt for each job and business day."""
        return get_latest_per_key(
            self.attempts(), ["job_name", "business_date"], ["entry_no"]
        ).drop("entry_no")
