"""Shared test fixtures."""

import os

import pytest

from tests.support import SMALL_LIMITS, limits
from voxcohort.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("voxcohort-tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def study_folder():
    """Return the directory containing all study tables (about 500 subjects and 40 recordings)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["whole", "split"])
def either_way(request, spark):
    """Run a test twice: with default limits, and with limits low enough to split even tiny inputs across tasks."""
    with limits(spark, SMALL_LIMITS if request.param == "split" else {}):
        yield request.param
