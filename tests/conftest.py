"""Shared fixtures for the Spark session and test data directories."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from hemline.jobs.run import Run
from hemline.scratch import SCRATCH_DIR_SETTING
from hemline.session import build_session
from tests.made_up import DAY, EdgeCaseDataGenerator, make_arrow_table, write_tables

pytest.register_assert_rewrite("tests.compare")

OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run the selected cases of a test marked ``side_by_side`` in a thread pool, reporting each separately.

    Query planning dominates the runtime of small Spark queries, so running them concurrently is much faster.
    These tests must not use function-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[OUTCOME] = pool.submit(
                        test_func, **(shared_args | item.callspec.params)
                    )
    pyfuncitem.stash[OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Allow one retry per task, to mimic a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny one-off queries, so limit UI history and JIT optimisation.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("hemline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    if not session.conf.get(SCRATCH_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseDataGenerator(seed=0).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folders(data_root, sample_dir, awkward_dir, empty_dir):
    """Map dataset names to directories, for tests that run on multiple datasets."""
    return {
        "sample": sample_dir,
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def run_over(spark, tmp_path_factory):
    """Return a factory that builds a ``Run`` from input tables. Runs within a test share an output directory."""
    output_dir = str(tmp_path_factory.mktemp("output"))
    return lambda **tables: Run(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables), output_dir, DAY
    )
