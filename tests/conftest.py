import os
from pathlib import Path

import pytest

from shoptrail.runtime import build_session, default_settings
from tests.odd_rows import edge_case_rows
from tests.shop import write_input_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        local_cores=4,
        settings={
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a half-hour offset with daylight saving to verify that results don't depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a folder of the smallest sample tables, with handwritten edge-case rows added to each."""
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), _sample_data_dir("sf0.001"), **edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes the given rows as input tables and returns their folder."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def no_adaptive(spark):
    """Disable AQE partition coalescing so that small inputs aren't merged into one partition."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
