"""Outbox that stores prepared marketplace requests by kind for a separate process to send."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hemline.operators.joins import skew_safe_join
from hemline.sinks.tables import MAX_PENDING, MergeOnReadTable

REQUEST_COLUMNS = (
    "request_ref",
    "request_no",
    "item_count",
    "first_key",
    "last_key",
    "request_body",
)

# Requests that share these keys form a run, which is always replaced as a unit.
_RUN_KEYS = ("business_date", "request_ref")


def _keep_latest_runs(held: DataFrame, added: DataFrame) -> DataFrame:
    """Keep the latest version of each run. Rows with a null ``request_no`` are tombstones for earlier versions."""
    latest_df = added.groupBy(*_RUN_KEYS).agg(F.max("_put_no").alias("_put_no"))
    retained_df = skew_safe_join(
        held, latest_df.drop("_put_no"), _RUN_KEYS, "left_anti", nulls_match=True
    )
    df = retained_df.unionByName(
        skew_safe_join(
            added, latest_df, [*_RUN_KEYS, "_put_no"], "left_semi", nulls_match=True
        )
    )
    return df.dropna(subset="request_no")


class Outbox:
    """Outbox for requests of one kind: 'discount', 'sale' or 'merge'.

    ``request_ref`` identifies the source of a run (a file or a model) and ``request_no`` is the sequence
    number within it. ``first_key`` and ``last_key`` give the range of sheet rows or cards a request covers.
    ``request_id`` is a content hash, so a sender can use it as an idempotency key. Requests that
    must be resent every day include a ``business_date`` in the hashed content.
    """

    def __init__(
        self, spark: SparkSession, path: str, kind: str, max_pending: int = MAX_PENDING
    ):
        self.kind = kind
        self._table = MergeOnReadTable(
            spark, f"{path}/{kind}", _keep_latest_runs, max_pending
        )

    def read(self) -> DataFrame:
        """Return the current requests without duplicates."""
        return self._table.read().dropna(subset="request_no").drop("_put_no", "_origin")

    def put(self, requests_df: DataFrame, covered: DataFrame | None = None) -> int:
        """Write requests, replacing earlier ones with the same ``request_ref``, and return the number written.

        ``covered`` is a single-column DataFrame of other processed refs whose earlier requests are also deleted.
        """
        return self._add(
            requests_df, covered if self._table.exists() else None, None, None
        )

    def replace(
        self, requests_df: DataFrame, origin: str, day: date | None = None
    ) -> int:
        """Like ``put``, but also delete all earlier requests from ``origin`` whose business date matches ``day``."""
        if not self._table.exists():
            return self._add(requests_df, None, origin, day)
        previous_df = self._table.read().filter(
            (F.col("_origin") == origin) & F.col("business_date").eqNullSafe(day)
        )
        return self._add(
            requests_df, previous_df.select("request_ref").distinct(), origin, day
        )

    def _add(
        self,
        df: DataFrame,
        tombstones_df: DataFrame | None,
        origin: str | None,
        day: date | None,
    ) -> int:
        if tombstones_df is not None:
            df = df.unionByName(
                tombstones_df.toDF("request_ref"), allowMissingColumns=True
            )
        business_date = F.lit(day).cast("date")
        observation = Observation()
        hash_input = F.concat_ws(
            "\n",
            F.lit(self.kind),
            business_date,
            "request_ref",
            "request_no",
            "request_body",
        )
        outbox_df = df.select(
            F.sha2(hash_input, 256).alias("request_id"),
            business_date.alias("business_date"),
            *REQUEST_COLUMNS,
            F.lit(origin).cast("string").alias("_origin"),
            F.lit(self._table.version_no()).cast("long").alias("_put_no"),
        )
        self._table.add(
            outbox_df.observe(observation, F.count("request_no").alias("requests"))
        )
        return observation.get["requests"]
