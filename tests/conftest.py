import os

import pytest

from stemwood.session import build_session, settings_in_force


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Mexico_City",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig):
    return os.path.join(data_root, pytestconfig.getoption("--tables", "sf0.01"))


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast so tiny tables are planned as large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_in_force(spark, settings):
        yield


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder in TEST_DATA_DIR to test against"
    )
