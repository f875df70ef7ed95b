"""SparkSession helpers and the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached plans by bytes, like any other shuffle output.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sync and streaming jobs run the same plans repeatedly; these settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "hemline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying ``overrides`` on top."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_SETTINGS, **(overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def with_settings(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with ``spark``'s configuration plus ``overrides``. Jobs running in ``spark`` are unaffected."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
