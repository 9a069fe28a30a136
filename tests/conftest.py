import os

import pytest

from tests import awkward, builders
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # Allow extra stage retries: the recovery tests lose data far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        # The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("tickloom-tests", "local[4,4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def captures_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the captures sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_capture(captures_folder):
    return f"{captures_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_capture(captures_folder):
    return f"{captures_folder}/sf0.1"


@pytest.fixture(scope="session")
def awkward_capture(tmp_path_factory):
    return builders.write_capture(
        tmp_path_factory.mktemp("awkward capture"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory):
    return builders.write_capture(tmp_path_factory.mktemp("empty"))
