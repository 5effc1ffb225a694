import os
from pathlib import Path

import pytest

from strainline.operators.ordering import GROUP_ROWS_SETTING
from strainline.session import build_session, unless_configured
from tests.building import SMALL_TASK_ROWS, generate_dirty_tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the small sample warehouse."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Write a warehouse of dirty, skewed data in which one subject has over a third of the rows."""
    return write_warehouse(
        tmp_path_factory.mktemp("hostile"), **generate_dirty_tables()
    )


@pytest.fixture(params=["sample", "hostile"])
def warehouse(request) -> str:
    """Parametrize a test over both warehouses, enabling ``small_tasks`` for ``hostile``."""
    if request.param == "hostile":
        request.getfixturevalue("small_tasks")
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an empty directory for a job's input files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def output(tmp_path) -> str:
    """Return a path for a job's output directory."""
    return str(tmp_path / "output")


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task row limit so that groups of a few dozen rows exceed it."""
    with unless_configured(spark, {GROUP_ROWS_SETTING: SMALL_TASK_ROWS}):
        yield
