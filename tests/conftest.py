import os

import pytest

from tallybrook.plans.workspace import Workspace
from tallybrook.session import build_session, local_settings

# The tests run thousands of tiny jobs, so favour fast JIT compilation over optimized code.
SMALL_JOB_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TASK_RETRY_SETTINGS = {"spark.master": "local[4,2]"}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallybrook-tests", local_settings(4) | SMALL_JOB_SETTINGS | TASK_RETRY_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the ``TEST_DATASET`` dataset under ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATASET", "sf0.01")
    )


@pytest.fixture
def work(spark):
    return Workspace(spark, "test")
